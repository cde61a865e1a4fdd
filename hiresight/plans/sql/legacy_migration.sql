-- Decoded legacy rows absent from the posting table and from legacy rows with smaller ids.
WITH decoded AS (
    SELECT id, position, country, job_title, job_location, company, job_description, job_url,
        CASE WHEN regexp_full_match(date_posted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(date_posted, '%d/%m/%Y')::DATE END AS date_posted,
        CASE WHEN technical_skills IN ('[]', '{}') THEN []::VARCHAR[]
             WHEN regexp_full_match(technical_skills, '\[(''[^'']*''(, ''[^'']*'')*)?\]')
               THEN string_split(technical_skills[3:-3], ''', ''')
             WHEN regexp_full_match(technical_skills, '\{("[^"]*"(,"[^"]*")*)?\}')
               THEN string_split(technical_skills[3:-3], '","') END AS technical_skills,
        CASE WHEN soft_skills IN ('[]', '{}') THEN []::VARCHAR[]
             WHEN regexp_full_match(soft_skills, '\[(''[^'']*''(, ''[^'']*'')*)?\]')
               THEN string_split(soft_skills[3:-3], ''', ''')
             WHEN regexp_full_match(soft_skills, '\{("[^"]*"(,"[^"]*")*)?\}')
               THEN string_split(soft_skills[3:-3], '","') END AS soft_skills
    FROM legacy_postings
)
SELECT d.* FROM decoded d
WHERE NOT EXISTS (
    SELECT 1 FROM postings p
    WHERE p.position = d.position AND p.country = d.country AND p.job_title = d.job_title
      AND p.job_location = d.job_location AND p.company = d.company
      AND p.date_posted IS NOT DISTINCT FROM d.date_posted
      AND p.job_description = d.job_description AND p.job_url = d.job_url)
  AND NOT EXISTS (
    SELECT 1 FROM decoded e
    WHERE e.id < d.id AND e.position = d.position AND e.country = d.country
      AND e.job_title = d.job_title AND e.job_location = d.job_location AND e.company = d.company
      AND e.date_posted IS NOT DISTINCT FROM d.date_posted
      AND e.job_description = d.job_description AND e.job_url = d.job_url)

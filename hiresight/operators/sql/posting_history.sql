-- Stored postings and decoded legacy postings, every row kept, with their source.
SELECT *, 'store' AS source FROM postings
UNION ALL
SELECT id, position, country, job_title, job_location, company, job_description, job_url,
    CASE WHEN regexp_full_match(date_posted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(date_posted, '%d/%m/%Y')::DATE END,
    CASE WHEN technical_skills IN ('[]', '{}') THEN []::VARCHAR[]
         WHEN regexp_full_match(technical_skills, '\[(''[^'']*''(, ''[^'']*'')*)?\]')
           THEN string_split(technical_skills[3:-3], ''', ''')
         WHEN regexp_full_match(technical_skills, '\{("[^"]*"(,"[^"]*")*)?\}')
           THEN string_split(technical_skills[3:-3], '","') END,
    CASE WHEN soft_skills IN ('[]', '{}') THEN []::VARCHAR[]
         WHEN regexp_full_match(soft_skills, '\[(''[^'']*''(, ''[^'']*'')*)?\]')
           THEN string_split(soft_skills[3:-3], ''', ''')
         WHEN regexp_full_match(soft_skills, '\{("[^"]*"(,"[^"]*")*)?\}')
           THEN string_split(soft_skills[3:-3], '","') END,
    'legacy'
FROM legacy_postings

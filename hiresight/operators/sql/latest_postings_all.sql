-- The six latest relevant postings of every selection.
WITH listed AS (
    SELECT p.*, unnest([p.country, 'All Countries']) AS sel_country
    FROM postings p
    WHERE p.position IN (SELECT position FROM search_terms)
      AND p.country IN (SELECT country FROM sites)
), sel AS (
    SELECT * EXCLUDE (country, sel_country), sel_country AS country, country AS posting_country
    FROM listed
    QUALIFY row_number() OVER (
        PARTITION BY position, sel_country, job_title, job_location, company, job_description, job_url
        ORDER BY id) = 1
), grid AS (
    SELECT t.position, s.country FROM search_terms t,
        (SELECT country FROM sites UNION ALL SELECT 'All Countries') s
)
SELECT position, country,
    CAST(row_number() OVER (PARTITION BY position, country ORDER BY date_posted DESC, id) AS INTEGER) AS rank,
    id, job_title, job_url, company, job_location, date_posted,
    array_to_string(coalesce(technical_skills, []) || coalesce(soft_skills, []), ', ') AS skills_wanted
FROM sel WHERE date_posted <= DATE '2023-05-31' AND contains(job_title, position)
QUALIFY rank <= 6

-- Technical-skill elements per position and day, all countries together.
WITH sel AS (
    SELECT * FROM postings
    WHERE position IN (SELECT position FROM search_terms)
    QUALIFY row_number() OVER (
        PARTITION BY position, job_title, job_location, company, job_description, job_url ORDER BY id) = 1
)
SELECT position, skill, date_posted, count(*) AS n FROM (
    SELECT position, date_posted, unnest(technical_skills) AS skill FROM sel
    WHERE date_posted BETWEEN DATE '2022-06-15' AND DATE '2023-06-01'
) GROUP BY position, skill, date_posted

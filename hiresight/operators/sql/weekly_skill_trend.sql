-- Postings per technical skill, position and Monday-starting week, with the change from the previous listed week.
WITH sel AS (
    SELECT * FROM postings
    WHERE position IN (SELECT position FROM search_terms)
    QUALIFY row_number() OVER (
        PARTITION BY position, job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), counts AS (
    SELECT position, skill, week_start, count(*) AS n FROM (
        SELECT DISTINCT id, position, CAST(date_trunc('week', date_posted) AS DATE) AS week_start,
            unnest(technical_skills) AS skill
        FROM sel WHERE date_posted BETWEEN DATE '2022-06-15' AND DATE '2023-06-01'
    ) GROUP BY ALL
)
SELECT position, skill, week_start, n,
    n - coalesce(lag(n) OVER (PARTITION BY position, skill ORDER BY week_start), 0) AS change
FROM counts

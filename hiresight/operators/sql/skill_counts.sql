-- Stored skill occurrences in one selection.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
)
SELECT kind, skill, count(*) AS n FROM (
    SELECT 'technical' AS kind, unnest(technical_skills) AS skill FROM sel
    UNION ALL
    SELECT 'soft' AS kind, unnest(soft_skills) AS skill FROM sel
) GROUP BY kind, skill

-- Pairs of distinct technical skills held by the same posting, per position.
WITH sel AS (
    SELECT * FROM postings
    WHERE position IN (SELECT position FROM search_terms)
    QUALIFY row_number() OVER (
        PARTITION BY position, job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), el AS (
    SELECT DISTINCT id, position, unnest(technical_skills) AS skill FROM sel
)
SELECT a.position, a.skill AS a, b.skill AS b, count(*) AS n
FROM el a JOIN el b ON a.id = b.id AND a.position = b.position AND a.skill < b.skill
WHERE a.skill IS NOT NULL AND b.skill IS NOT NULL
GROUP BY a.position, a.skill, b.skill

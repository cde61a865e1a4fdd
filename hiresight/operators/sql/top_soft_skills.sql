-- The ten most frequent stored soft skills of one selection; ties by first (id, position).
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), el AS (
    SELECT id, unnest(soft_skills) AS skill, unnest(range(len(soft_skills))) AS pos
    FROM sel WHERE soft_skills IS NOT NULL
), counted AS (
    SELECT skill, count(*) AS n, min(struct_pack(i := id, p := pos)) AS f FROM el GROUP BY skill
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, f.i, f.p) AS INTEGER) AS rank, skill, n
FROM counted QUALIFY rank <= 10

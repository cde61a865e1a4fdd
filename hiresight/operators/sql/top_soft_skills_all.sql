-- The ten most frequent stored soft skills of every selection.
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
), el AS (
    SELECT position, country, id, unnest(soft_skills) AS skill, unnest(range(len(soft_skills))) AS pos
    FROM sel WHERE soft_skills IS NOT NULL
), counted AS (
    SELECT position, country, skill, count(*) AS n, min(struct_pack(i := id, p := pos)) AS f
    FROM el GROUP BY position, country, skill
)
SELECT position, country,
    CAST(row_number() OVER (PARTITION BY position, country ORDER BY n DESC, f.i, f.p) AS INTEGER) AS rank,
    skill, n
FROM counted QUALIFY rank <= 10

-- Stored skill occurrences of every selection.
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
SELECT position, country, kind, skill, count(*) AS n FROM (
    SELECT position, country, 'technical' AS kind, unnest(technical_skills) AS skill FROM sel
    UNION ALL
    SELECT position, country, 'soft' AS kind, unnest(soft_skills) AS skill FROM sel
) GROUP BY position, country, kind, skill

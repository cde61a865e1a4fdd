-- Deduplicated posting counts of all 154 selections.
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
SELECT g.position, g.country, count(s.id) AS n
FROM grid g LEFT JOIN sel s ON s.position = g.position AND s.country = g.country
GROUP BY g.position, g.country

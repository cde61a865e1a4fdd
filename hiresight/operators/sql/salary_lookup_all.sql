-- Stored salary of every selection; empty strings for All Countries.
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
), best AS (
    SELECT position, country, salary, url FROM salaries
    QUALIFY row_number() OVER (PARTITION BY position, country
                               ORDER BY salary NULLS LAST, url NULLS LAST) = 1
)
SELECT g.position, g.country,
    CASE WHEN g.country = 'All Countries' THEN '' ELSE b.salary END AS salary,
    CASE WHEN g.country = 'All Countries' THEN '' ELSE b.url END AS url
FROM grid g LEFT JOIN best b ON b.position = g.position AND b.country = g.country

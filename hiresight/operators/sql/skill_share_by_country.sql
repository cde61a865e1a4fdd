-- Share of each selection's postings holding each technical skill.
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
), totals AS (
    SELECT position, country, count(*) AS total FROM sel
    WHERE country <> 'All Countries' GROUP BY position, country
), holders AS (
    SELECT position, country, skill, count(*) AS n FROM (
        SELECT DISTINCT id, position, country, unnest(technical_skills) AS skill FROM sel
        WHERE country <> 'All Countries'
    ) GROUP BY position, country, skill
)
SELECT position, country, skill, n, total, round(n / total, 6) AS share
FROM holders JOIN totals USING (position, country)

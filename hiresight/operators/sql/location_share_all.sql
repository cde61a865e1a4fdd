-- Top-ten location shares of every selection.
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
), top AS (
    SELECT position, country,
        CAST(row_number() OVER (PARTITION BY position, country ORDER BY count(*) DESC, min(id)) AS INTEGER) AS rank,
        job_location, count(*) AS n
    FROM sel WHERE job_location IS NOT NULL GROUP BY position, country, job_location QUALIFY rank <= 10
), totals AS (SELECT position, country, count(*) AS total FROM sel GROUP BY position, country)
SELECT position, country, rank, job_location, n,
    round(n / total, 6) AS share_of_all,
    round(n / sum(n) OVER (PARTITION BY position, country), 6) AS share_of_top
FROM top JOIN totals USING (position, country)

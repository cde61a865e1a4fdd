-- Per load date and reason, deduplicated mapped cards that fail a check.
WITH searches AS (
    SELECT s.country, t.position, s.country_ord, t.position_ord,
        'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date&fromage=1' AS url
    FROM sites s, search_terms t
), mapped AS (
    SELECT c.*, s.country, s.position, s.country_ord, s.position_ord,
        CAST(timezone('UTC', c.fetched_at) AS DATE) AS load_date
    FROM job_cards c JOIN searches s ON regexp_replace(c.page_url, '&start=[0-9]+', '', 'g') = s.url
), batch AS (
    SELECT DISTINCT load_date, position, country, job_title, job_location, company,
        job_description, job_url FROM mapped
)
SELECT load_date, CASE
        WHEN job_title IS NULL THEN 'job_title is null'
        WHEN job_location IS NULL THEN 'job_location is null'
        WHEN company IS NULL THEN 'company is null'
        WHEN job_description IS NULL THEN 'job_description is null'
        WHEN job_url IS NULL THEN 'job_url is null' END AS reason,
    count(*) AS n
FROM batch
WHERE job_title IS NULL OR job_location IS NULL OR company IS NULL OR job_description IS NULL
   OR job_url IS NULL
GROUP BY ALL

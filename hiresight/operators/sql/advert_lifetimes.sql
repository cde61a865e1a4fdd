-- Every advert of both stores with its rows, searches, and first and last plausible date.
WITH history AS (
    SELECT id, position, country, job_title, job_location, company, job_description, job_url, date_posted
    FROM postings
    UNION ALL
    SELECT id, position, country, job_title, job_location, company, job_description, job_url,
        CASE WHEN regexp_full_match(date_posted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(date_posted, '%d/%m/%Y')::DATE END
    FROM legacy_postings
), dated AS (
    SELECT *, CASE WHEN date_posted BETWEEN DATE '2022-06-15' AND DATE '2023-06-01' THEN date_posted END AS posted
    FROM history
)
SELECT min(id) AS id, job_title, job_location, company, job_url, count(*) AS rows,
    count(DISTINCT (position, country)) AS searches, min(posted) AS first_posted, max(posted) AS last_posted,
    max(posted) - min(posted) AS days
FROM dated GROUP BY job_title, job_location, company, job_description, job_url

-- Daily postings of one selection between 2022-06-15 and the day after 2023-05-31.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
)
SELECT date_posted, count(*) AS n FROM sel
WHERE date_posted BETWEEN DATE '2022-06-15' AND DATE '2023-06-01'
GROUP BY date_posted

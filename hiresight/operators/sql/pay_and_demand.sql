-- Postings per month and currency of the salary figure that held when they were posted.
WITH kept AS (
    SELECT position, country, min(id) AS id FROM postings
    WHERE position IN (SELECT position FROM search_terms) AND country IN (SELECT country FROM sites)
    GROUP BY position, country, job_title, job_location, company, job_description, job_url
), dated AS (
    SELECT p.position, p.country, p.id, p.date_posted FROM postings p JOIN kept USING (position, country, id)
    WHERE p.date_posted BETWEEN DATE '2022-06-15' AND DATE '2023-06-01'
), paid AS (
    SELECT d.*, h.currency, h.salary_value
    FROM dated d ASOF LEFT JOIN (SELECT * FROM salary_history WHERE salary_value IS NOT NULL) h
        ON d.position = h.position AND d.country = h.country AND d.date_posted >= h.as_of
)
SELECT position, country, strftime(date_posted, '%Y-%m') AS month, coalesce(currency, '') AS currency,
    count(*) AS n, avg(salary_value) AS mean_salary
FROM paid GROUP BY ALL

-- Postings and stored salary per position and country; gap: demand without a figure.
WITH counted AS (
    SELECT position, country,
        count(DISTINCT (job_title, job_location, company, job_description, job_url)) AS n
    FROM postings GROUP BY position, country
), stored AS (
    SELECT position, country, min(salary) AS salary FROM salaries GROUP BY position, country
)
SELECT t.position, s.country, coalesce(c.n, 0) AS n, d.salary,
    coalesce(c.n, 0) >= 1 AND coalesce(d.salary, '') = '' AS gap
FROM search_terms t CROSS JOIN sites s
LEFT JOIN counted c ON c.position = t.position AND c.country = s.country
LEFT JOIN stored d ON d.position = t.position AND d.country = s.country

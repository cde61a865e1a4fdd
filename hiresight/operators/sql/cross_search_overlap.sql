-- Distinct postings stored under two configured positions in the same country.
WITH found AS (
    SELECT DISTINCT p.country, p.job_title, p.job_location, p.company, p.job_description, p.job_url,
        p.position, t.position_ord
    FROM postings p JOIN search_terms t USING (position)
)
SELECT a.country, a.position AS first, b.position AS second, count(*) AS n
FROM found a JOIN found b
  ON a.country = b.country AND a.job_title = b.job_title AND a.job_location = b.job_location
 AND a.company = b.company AND a.job_description = b.job_description AND a.job_url = b.job_url
 AND a.position_ord < b.position_ord
GROUP BY a.country, a.position, b.position

-- The ten most frequent company values of one selection; ties by smallest id.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, min(id)) AS INTEGER) AS rank, company, count(*) AS n
FROM sel WHERE company IS NOT NULL GROUP BY company QUALIFY rank <= 10

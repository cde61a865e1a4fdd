-- Top-ten locations of one selection with shares of all rows and of the top ten.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), top AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, min(id)) AS INTEGER) AS rank,
        job_location, count(*) AS n
    FROM sel WHERE job_location IS NOT NULL GROUP BY job_location QUALIFY rank <= 10
)
SELECT rank, job_location, n,
    round(n / (SELECT count(*) FROM sel), 6) AS share_of_all,
    round(n / sum(n) OVER (), 6) AS share_of_top
FROM top

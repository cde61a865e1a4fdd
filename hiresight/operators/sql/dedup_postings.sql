-- One selection's postings without repeats: the lowest id per equal posting.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
)
SELECT * FROM sel

-- Rows repeating an already stored posting, per position, country and company.
SELECT position, country, company, count(*) AS rows,
    count(DISTINCT (job_title, job_location, company, job_description, job_url)) AS distinct_postings,
    count(*) - count(DISTINCT (job_title, job_location, company, job_description, job_url)) AS repeats
FROM postings GROUP BY position, country, company

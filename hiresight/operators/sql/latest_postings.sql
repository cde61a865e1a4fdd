-- The six latest relevant postings of one selection as of 2023-05-31.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY date_posted DESC, id) AS INTEGER) AS rank,
    id, job_title, job_url, company, job_location, date_posted,
    array_to_string(coalesce(technical_skills, []) || coalesce(soft_skills, []), ', ') AS skills_wanted
FROM sel WHERE date_posted <= DATE '2023-05-31' AND contains(job_title, position)
QUALIFY rank <= 6

-- Companies whose names differ only in case and white space, under their most frequent spelling.
WITH named AS (
    SELECT *, trim(regexp_replace(lower(company), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS name FROM postings
), spelled AS (
    SELECT name, company, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, min(id)) AS place
    FROM named GROUP BY name, company
)
SELECT any_value(s.company) AS company, count(DISTINCT n.company) AS spellings,
    count(DISTINCT (n.job_title, n.job_location, n.job_description, n.job_url)) AS postings,
    count(DISTINCT n.position) AS positions, count(DISTINCT n.country) AS countries
FROM named n JOIN spelled s ON s.name = n.name AND s.place = 1
GROUP BY n.name

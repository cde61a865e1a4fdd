-- Postings with missing or implausible dates per position and country.
SELECT position, country, count(*) AS rows,
    count(*) FILTER (WHERE date_posted IS NULL) AS null_date,
    count(*) FILTER (WHERE date_posted < DATE '2022-06-15') AS too_early,
    count(*) FILTER (WHERE date_posted > DATE '2023-06-01') AS too_late,
    count(*) FILTER (WHERE date_posted BETWEEN DATE '2022-06-15' AND DATE '2023-06-01') AS in_range
FROM postings GROUP BY position, country

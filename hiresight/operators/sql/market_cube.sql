-- Distinct postings and companies by position, country and month, with totals at every level.
WITH listed AS (
    SELECT unnest([position, 'All Positions']) AS position, country, company, date_posted,
        (job_title, job_location, company, job_description, job_url) AS advert
    FROM postings
    WHERE position IN (SELECT position FROM search_terms) AND country IN (SELECT country FROM sites)
), by_country AS (
    SELECT * EXCLUDE (country), unnest([country, 'All Countries']) AS country FROM listed
), cells AS (
    SELECT position, country, 'All Months' AS month, company, advert FROM by_country
    UNION ALL
    SELECT position, country, strftime(date_posted, '%Y-%m'), company, advert FROM by_country
    WHERE date_posted BETWEEN DATE '2022-06-15' AND DATE '2023-06-01'
)
SELECT position, country, month, count(DISTINCT advert) AS postings, count(DISTINCT company) AS companies
FROM cells GROUP BY ALL

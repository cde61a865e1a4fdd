-- Distinct (page_url, card_ord, fetched_at) cards per country and UTC hour.
WITH located AS (
    SELECT DISTINCT s.country, c.page_url, c.card_ord, c.fetched_at
    FROM job_cards c
    JOIN sites s ON regexp_extract(c.page_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1) = s.host
)
SELECT country, date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, count(*) AS n
FROM located GROUP BY ALL

-- 2022-07-10's mapped cards, first per load key by (fetched_at, page_url, card_ord).
WITH searches AS (
    SELECT s.country, t.position, s.country_ord, t.position_ord,
        'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date&fromage=1' AS url
    FROM sites s, search_terms t
), mapped AS (
    SELECT c.*, s.country, s.position, s.country_ord, s.position_ord,
        CAST(timezone('UTC', c.fetched_at) AS DATE) AS load_date
    FROM job_cards c JOIN searches s ON regexp_replace(c.page_url, '&start=[0-9]+', '', 'g') = s.url
)
SELECT position, country, fetched_at, page_url, card_ord, job_title, job_location, company,
    job_description, job_url
FROM mapped WHERE load_date = DATE '2022-07-10'
QUALIFY row_number() OVER (
    PARTITION BY position, country, job_title, job_location, company, job_description, job_url
    ORDER BY fetched_at, page_url, card_ord) = 1

-- Ids after the largest stored id for 2022-07-10's accepted cards, in arrival order.
WITH searches AS (
    SELECT s.country, t.position, s.country_ord, t.position_ord,
        'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date&fromage=1' AS url
    FROM sites s, search_terms t
), mapped AS (
    SELECT c.*, s.country, s.position, s.country_ord, s.position_ord,
        CAST(timezone('UTC', c.fetched_at) AS DATE) AS load_date
    FROM job_cards c JOIN searches s ON regexp_replace(c.page_url, '&start=[0-9]+', '', 'g') = s.url
), batch AS (
    SELECT * FROM mapped WHERE load_date = DATE '2022-07-10'
    QUALIFY row_number() OVER (
        PARTITION BY position, country, job_title, job_location, company, job_description, job_url
        ORDER BY fetched_at, page_url, card_ord) = 1
), accepted AS (
    SELECT * FROM batch WHERE job_title IS NOT NULL AND job_location IS NOT NULL
        AND company IS NOT NULL AND job_description IS NOT NULL AND job_url IS NOT NULL
)
SELECT (SELECT coalesce(max(id), 0) FROM postings) + row_number() OVER (
        ORDER BY country_ord, position_ord,
            coalesce(TRY_CAST(regexp_extract(page_url, '&start=([0-9]+)', 1) AS INTEGER), 0),
            card_ord, fetched_at) AS id,
    fetched_at, page_url, card_ord
FROM accepted

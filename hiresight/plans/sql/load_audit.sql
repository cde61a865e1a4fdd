-- One audit row per daily load in the card feed.
WITH searches AS (
    SELECT s.country, t.position, s.country_ord, t.position_ord,
        'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date&fromage=1' AS url
    FROM sites s, search_terms t
), mapped AS (
    SELECT c.*, s.country, s.position, s.country_ord, s.position_ord,
        CAST(timezone('UTC', c.fetched_at) AS DATE) AS load_date
    FROM job_cards c JOIN searches s ON regexp_replace(c.page_url, '&start=[0-9]+', '', 'g') = s.url
), per_day AS (
    SELECT load_date, count(*) AS collected,
        count(DISTINCT (position, country, job_title, job_location, company, job_description, job_url))
            AS distinct_cards,
        count(DISTINCT (position, country, job_title, job_location, company, job_description, job_url))
            FILTER (WHERE job_title IS NULL OR job_location IS NULL OR company IS NULL
                    OR job_description IS NULL) AS rejected
    FROM mapped GROUP BY load_date
), added AS (
    SELECT *, distinct_cards - rejected AS added FROM per_day
)
SELECT load_date, collected, collected - distinct_cards AS duplicates, rejected,
    (SELECT count(*) FROM postings) + coalesce(sum(added) OVER (ORDER BY load_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before,
    (SELECT count(*) FROM postings) + sum(added) OVER (ORDER BY load_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_after,
    added
FROM added

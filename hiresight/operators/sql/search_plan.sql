-- Every site crossed with every position, backfill and daily, with the first result-page URL.
SELECT s.country, t.position, d.daily, s.country_ord, t.position_ord,
    'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date'
        || CASE WHEN d.daily THEN '&fromage=1' ELSE '' END AS url
FROM sites s, search_terms t, (VALUES (false), (true)) d(daily)

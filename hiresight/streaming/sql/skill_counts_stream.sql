-- Technical-skill counts per load date and position over the accepted distinct daily cards.
WITH searches AS (
    SELECT s.country, t.position, t.family,
        'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date&fromage=1' AS url
    FROM sites s, search_terms t
), lex AS (
    SELECT * FROM skill_terms WHERE kind = 'technical'
    QUALIFY row_number() OVER (PARTITION BY kind, family, term_ord) = 1
), cards AS (
    SELECT DISTINCT CAST(timezone('UTC', c.fetched_at) AS DATE) AS load_date, s.position, s.country,
        s.family, c.job_title, c.job_location, c.company, c.job_description, c.job_url
    FROM job_cards c JOIN searches s ON regexp_replace(c.page_url, '&start=[0-9]+', '', 'g') = s.url
), accepted AS (
    SELECT * FROM cards WHERE job_title IS NOT NULL AND job_location IS NOT NULL
        AND company IS NOT NULL AND job_description IS NOT NULL
)
SELECT a.load_date, a.position, l.term AS skill, count(*) AS n
FROM accepted a JOIN lex l ON l.family = a.family AND contains(lower(a.job_description), lower(l.term))
GROUP BY ALL

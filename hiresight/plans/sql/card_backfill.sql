-- The whole card feed as a backfill into an empty table: dated, tagged, numbered in feed order.
WITH searches AS (
    SELECT s.country, t.position, t.family,
        'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date&fromage=1' AS url
    FROM sites s, search_terms t
), lex AS (
    SELECT * FROM skill_terms
    QUALIFY row_number() OVER (PARTITION BY kind, family, term_ord) = 1
), cards AS (
    SELECT c.*, s.country, s.position, s.family,
        CAST(timezone('UTC', c.fetched_at) AS DATE) AS ref,
        ltrim(regexp_replace(translate(c.posted_text, '٠١٢٣٤٥٦٧٨٩', '0123456789'), '[^0-9]', '', 'g'), '0')
            AS digits,
        coalesce(TRY_CAST(regexp_extract(c.page_url, '&start=([0-9]+)', 1) AS INTEGER), 0) AS page_offset
    FROM job_cards c JOIN searches s ON regexp_replace(c.page_url, '&start=[0-9]+', '', 'g') = s.url
    WHERE c.job_title IS NOT NULL AND c.job_location IS NOT NULL AND c.company IS NOT NULL
      AND c.posted_text IS NOT NULL AND c.job_description IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, page_offset, card_ord, job_title, job_location,
                                          company, job_url) AS id
    FROM cards
), tech AS (
    SELECT n.id, coalesce(list(l.term ORDER BY l.term_ord) FILTER (WHERE l.term IS NOT NULL), [])
        AS technical_skills
    FROM numbered n LEFT JOIN lex l ON l.kind = 'technical' AND l.family = n.family
        AND contains(lower(n.job_description), lower(l.term))
    GROUP BY n.id
), soft AS (
    SELECT n.id, coalesce(list(l.term ORDER BY l.term_ord) FILTER (WHERE l.term IS NOT NULL), [])
        AS soft_skills
    FROM numbered n LEFT JOIN lex l ON l.kind = 'soft'
        AND contains(lower(n.job_description), lower(l.term))
    GROUP BY n.id
)
SELECT n.id, n.position, n.country, n.job_title, n.job_location, n.company, n.job_description,
    n.job_url,
    CAST(n.ref - INTERVAL (CASE WHEN n.digits = '' THEN 0 WHEN length(n.digits) > 2 THEN 30
                                ELSE least(CAST(n.digits AS INTEGER), 30) END) DAY AS DATE)
        AS date_posted,
    t.technical_skills, s.soft_skills
FROM numbered n JOIN tech t USING (id) JOIN soft s USING (id)

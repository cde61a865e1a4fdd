-- Fresh technical tags: terms of the position's family found in the lower-cased description.
WITH lex AS (
    SELECT * FROM skill_terms WHERE kind = 'technical'
    QUALIFY row_number() OVER (PARTITION BY kind, family, term_ord) = 1
)
SELECT p.id,
    coalesce(list(l.term ORDER BY l.term_ord) FILTER (WHERE l.term IS NOT NULL), [])
        AS technical_skills
FROM postings p
LEFT JOIN search_terms t ON t.position = p.position
LEFT JOIN lex l ON l.family = coalesce(t.family, 'eng') AND contains(lower(p.job_description), lower(l.term))
GROUP BY p.id, t.family

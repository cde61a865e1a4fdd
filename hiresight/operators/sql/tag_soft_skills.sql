-- Fresh soft-skill tags: soft terms found in the lower-cased description.
WITH lex AS (
    SELECT * FROM skill_terms WHERE kind = 'soft'
    QUALIFY row_number() OVER (PARTITION BY kind, family, term_ord) = 1
)
SELECT p.id,
    coalesce(list(l.term ORDER BY l.term_ord) FILTER (WHERE l.term IS NOT NULL), []) AS soft_skills
FROM postings p
LEFT JOIN lex l ON contains(lower(p.job_description), lower(l.term))
GROUP BY p.id

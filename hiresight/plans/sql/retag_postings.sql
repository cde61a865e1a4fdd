-- Every stored posting with fresh technical and soft tags from the current lexicon.
WITH lex AS (
    SELECT * FROM skill_terms
    QUALIFY row_number() OVER (PARTITION BY kind, family, term_ord) = 1
), tech AS (
    SELECT p.id,
        coalesce(list(l.term ORDER BY l.term_ord) FILTER (WHERE l.term IS NOT NULL), [])
            AS technical_skills
    FROM postings p LEFT JOIN search_terms t ON t.position = p.position
    LEFT JOIN lex l ON l.kind = 'technical' AND l.family = coalesce(t.family, 'eng')
        AND contains(lower(p.job_description), lower(l.term))
    GROUP BY p.id, t.family
), soft AS (
    SELECT p.id, coalesce(list(l.term ORDER BY l.term_ord) FILTER (WHERE l.term IS NOT NULL), [])
        AS soft_skills
    FROM postings p LEFT JOIN lex l ON l.kind = 'soft' AND contains(lower(p.job_description), lower(l.term))
    GROUP BY p.id
)
SELECT p.* EXCLUDE (technical_skills, soft_skills), tech.technical_skills, soft.soft_skills
FROM postings p JOIN tech USING (id) JOIN soft USING (id)

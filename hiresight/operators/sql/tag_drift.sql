-- Stored versus fresh technical tags per position and skill.
WITH lex AS (
    SELECT * FROM skill_terms WHERE kind = 'technical'
    QUALIFY row_number() OVER (PARTITION BY kind, family, term_ord) = 1
), rows AS (
    SELECT p.id, p.position, p.technical_skills AS stored, p.job_description, t.family
    FROM postings p JOIN search_terms t ON t.position = p.position
    WHERE p.technical_skills IS NOT NULL
), fresh AS (
    SELECT r.id, l.term AS skill FROM rows r
    JOIN lex l ON l.family = r.family AND contains(lower(r.job_description), lower(l.term))
), stored AS (
    SELECT DISTINCT id, unnest(stored) AS skill FROM rows
), both_sides AS (
    SELECT coalesce(s.id, f.id) AS id, coalesce(s.skill, f.skill) AS skill,
        s.id IS NOT NULL AS in_s, f.id IS NOT NULL AS in_f
    FROM stored s FULL JOIN fresh f ON s.id = f.id AND s.skill = f.skill
)
SELECT r.position, b.skill,
    count(*) FILTER (WHERE in_s AND in_f) AS both,
    count(*) FILTER (WHERE in_s AND NOT in_f) AS stored_only,
    count(*) FILTER (WHERE in_f AND NOT in_s) AS fresh_only
FROM both_sides b JOIN rows r USING (id)
GROUP BY r.position, b.skill

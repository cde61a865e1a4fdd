-- Postings per position whose description holds a term of each catalogue skill.
WITH kept AS (
    SELECT position, min(id) AS id FROM postings WHERE position IN (SELECT position FROM search_terms)
    GROUP BY position, job_title, job_location, company, job_description, job_url
), texts AS (
    SELECT p.position, p.id, lower(p.job_description) AS text FROM postings p JOIN kept USING (position, id)
), found AS (
    SELECT DISTINCT t.position, t.id, c.skill FROM texts t JOIN skill_catalogue c ON contains(t.text, lower(c.term))
)
SELECT f.position, f.skill, count(*) AS n, count(*) / any_value(a.total) AS share
FROM found f JOIN (SELECT position, count(*) AS total FROM texts GROUP BY position) a USING (position)
GROUP BY f.position, f.skill

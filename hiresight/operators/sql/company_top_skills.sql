-- Top five technical skills of each position's ten leading companies.
WITH sel AS (
    SELECT * FROM postings
    WHERE position IN (SELECT position FROM search_terms)
    QUALIFY row_number() OVER (
        PARTITION BY position, job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), leaders AS (
    SELECT position, company,
        CAST(row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, min(id)) AS INTEGER) AS company_rank
    FROM sel GROUP BY position, company QUALIFY company_rank <= 10
), el AS (
    SELECT s.position, s.company, s.id, unnest(s.technical_skills) AS skill,
        unnest(range(len(s.technical_skills))) AS pos
    FROM sel s JOIN leaders l USING (position, company) WHERE s.technical_skills IS NOT NULL
), counted AS (
    SELECT position, company, skill, count(*) AS n, min(struct_pack(i := id, p := pos)) AS f
    FROM el GROUP BY position, company, skill
)
SELECT c.position, l.company_rank, c.company,
    CAST(row_number() OVER (PARTITION BY c.position, c.company ORDER BY n DESC, f.i, f.p) AS INTEGER) AS skill_rank,
    c.skill, c.n
FROM counted c JOIN leaders l USING (position, company) QUALIFY skill_rank <= 5

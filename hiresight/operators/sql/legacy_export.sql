-- Postings in the legacy text form: dd/mm/yyyy dates, ['a', 'b'] skill lists.
SELECT id, position, country, job_title, job_location, company, job_description, job_url,
    strftime(date_posted, '%d/%m/%Y') AS date_posted,
    CASE WHEN technical_skills IS NOT NULL THEN
        '[' || array_to_string(list_transform(technical_skills, lambda x: '''' || x || ''''), ', ') || ']' END
        AS technical_skills,
    CASE WHEN soft_skills IS NOT NULL THEN
        '[' || array_to_string(list_transform(soft_skills, lambda x: '''' || x || ''''), ', ') || ']' END
        AS soft_skills
FROM postings

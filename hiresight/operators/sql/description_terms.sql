-- Most frequent description terms: stop words dropped, plurals folded, top 200 with weights.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), toks AS (
    SELECT unnest(list_filter(list_transform(regexp_extract_all(lower(job_description), '[\p{L}\p{N}_][\p{L}\p{N}_'']*'), lambda x: regexp_replace(x, '''s$', '')), lambda x: NOT regexp_full_match(x, '\p{N}+'))) AS term FROM sel
), counts AS (
    SELECT term, count(*) AS n FROM toks WHERE term NOT IN ('a','an','and','are','as','at','be','by','for','in','is','of','on','or','our','the','to','we','will','with','you','your') GROUP BY ALL
), folded AS (
    SELECT CASE WHEN c.term LIKE '%s' AND c.term NOT LIKE '%ss' AND EXISTS (
            SELECT 1 FROM counts c2 WHERE  c2.term = c.term[1:-2])
        THEN c.term[1:-2] ELSE c.term END AS term, n
    FROM counts c
), final AS (SELECT term, sum(n) AS n FROM folded GROUP BY ALL)
SELECT CAST(row_number() OVER ( ORDER BY n DESC, term) AS INTEGER) AS rank, term, n,
    round(n / max(n) OVER (), 6) AS weight
FROM final QUALIFY rank <= 200

-- Most frequent description terms: stop words dropped, plurals folded, top 200 with weights.
WITH listed AS (
    SELECT p.*, unnest([p.country, 'All Countries']) AS sel_country
    FROM postings p
    WHERE p.position IN (SELECT position FROM search_terms)
      AND p.country IN (SELECT country FROM sites)
), sel AS (
    SELECT * EXCLUDE (country, sel_country), sel_country AS country, country AS posting_country
    FROM listed
    QUALIFY row_number() OVER (
        PARTITION BY position, sel_country, job_title, job_location, company, job_description, job_url
        ORDER BY id) = 1
), toks AS (
    SELECT position, country, unnest(list_filter(list_transform(regexp_extract_all(lower(job_description), '[\p{L}\p{N}_][\p{L}\p{N}_'']*'), lambda x: regexp_replace(x, '''s$', '')), lambda x: NOT regexp_full_match(x, '\p{N}+'))) AS term FROM sel
), counts AS (
    SELECT position, country, term, count(*) AS n FROM toks WHERE term NOT IN ('a','an','and','are','as','at','be','by','for','in','is','of','on','or','our','the','to','we','will','with','you','your') GROUP BY ALL
), folded AS (
    SELECT position, country, CASE WHEN c.term LIKE '%s' AND c.term NOT LIKE '%ss' AND EXISTS (
            SELECT 1 FROM counts c2 WHERE c2.position = c.position AND c2.country = c.country AND c2.term = c.term[1:-2])
        THEN c.term[1:-2] ELSE c.term END AS term, n
    FROM counts c
), final AS (SELECT position, country, term, sum(n) AS n FROM folded GROUP BY ALL)
SELECT position, country, CAST(row_number() OVER (PARTITION BY position, country ORDER BY n DESC, term) AS INTEGER) AS rank, term, n,
    round(n / max(n) OVER (PARTITION BY position, country), 6) AS weight
FROM final QUALIFY rank <= 200

-- Terms in more descriptions of one position than of all others, by log-likelihood ratio.
WITH kept AS (
    SELECT position, job_description FROM postings WHERE position IN (SELECT position FROM search_terms)
    QUALIFY row_number() OVER (
        PARTITION BY position, job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), texts AS (
    SELECT 'posting' AS kind, position, job_description AS text FROM kept
    UNION ALL SELECT 'skill', NULL, term FROM skill_terms
), toks AS (
    SELECT kind, position, unnest(list_distinct(list_filter(list_transform(
        regexp_extract_all(lower(text), '[\p{L}\p{N}_][\p{L}\p{N}_'']*'), lambda x: regexp_replace(x, '''s$', '')),
        lambda x: NOT regexp_full_match(x, '\p{N}+')))) AS term
    FROM texts
), counts AS (
    SELECT position, term, count(*) AS n FROM toks
    WHERE kind = 'posting' AND term NOT IN ('a','an','and','are','as','at','be','by','for','in','is','of','on','or','our','the','to','we','will','with','you','your')
    GROUP BY ALL
), table_of AS (
    SELECT c.position, term, n, total, sum(n) OVER (PARTITION BY term) - n AS n_others,
        (SELECT count(*) FROM kept) - total AS total_others
    FROM counts c JOIN (SELECT position, count(*) AS total FROM kept GROUP BY position) t ON t.position = c.position
), cells AS (
    SELECT *, total + total_others AS size, n + n_others AS having_it,
        [[n, total], [n_others, total_others]] AS with_it
    FROM table_of
), scored AS (
    SELECT *, round(2 * list_sum(list_transform(with_it, lambda c:
        CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * size / (c[2] * having_it)) ELSE 0 END
        + CASE WHEN c[2] > c[1] THEN (c[2] - c[1]) * ln((c[2] - c[1]) * size / (c[2] * (size - having_it))) ELSE 0 END)), 6) AS score
    FROM cells
)
SELECT position, term, n, total, n_others, total_others, score,
    term IN (SELECT term FROM toks WHERE kind = 'skill') AS known
FROM scored WHERE n * total_others > n_others * total AND score > 10.83

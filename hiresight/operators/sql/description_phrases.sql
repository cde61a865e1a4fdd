-- Adjacent description token pairs scored by log-likelihood ratio, kept above 30.
WITH sel AS (
    SELECT * FROM postings
    WHERE position = 'Data Analyst' AND country = 'Canada'
    QUALIFY row_number() OVER (
        PARTITION BY job_title, job_location, company, job_description, job_url ORDER BY id) = 1
), toks AS (
    SELECT list_filter(list_transform(regexp_extract_all(lower(job_description), '[\p{L}\p{N}_][\p{L}\p{N}_'']*'), lambda x: regexp_replace(x, '''s$', '')), lambda x: NOT regexp_full_match(x, '\p{N}+')) AS tl FROM sel
), idx AS (
    SELECT tl, unnest(range(1, len(tl))) AS i FROM toks
), pairs AS (
    SELECT tl[i] AS first, tl[i + 1] AS second FROM idx
), kept AS (
    SELECT * FROM pairs WHERE first NOT IN ('a','an','and','are','as','at','be','by','for','in','is','of','on','or','our','the','to','we','will','with','you','your') AND second NOT IN ('a','an','and','are','as','at','be','by','for','in','is','of','on','or','our','the','to','we','will','with','you','your')
), k AS (
    SELECT first, second, count(*)::DOUBLE AS k11 FROM kept GROUP BY ALL
), t AS (
    SELECT *, sum(k11) OVER (PARTITION BY first) AS r,
        sum(k11) OVER (PARTITION BY second) AS c,
        sum(k11) OVER () AS nn FROM k
), cells AS (
    SELECT *, k11 AS a, r - k11 AS b, c - k11 AS d, nn - r - c + k11 AS e FROM t
)
SELECT first, second, CAST(k11 AS BIGINT) AS n,
    round(2 * (
        CASE WHEN a > 0 THEN a * ln(a * nn / (r * c)) ELSE 0 END +
        CASE WHEN b > 0 THEN b * ln(b * nn / (r * (nn - c))) ELSE 0 END +
        CASE WHEN d > 0 THEN d * ln(d * nn / ((nn - r) * c)) ELSE 0 END +
        CASE WHEN e > 0 THEN e * ln(e * nn / ((nn - r) * (nn - c))) ELSE 0 END), 6) AS score
FROM cells WHERE score > 30

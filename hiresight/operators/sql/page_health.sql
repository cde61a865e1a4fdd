-- Stored pages and pages yielding nothing, per UTC fetch day and page kind.
WITH pages AS (
    SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
        CASE WHEN html IS NULL OR html = '' THEN 'failed'
             WHEN contains(url, '&start=1000') THEN 'probe'
             WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/jobs' THEN 'result'
             WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/viewjob' THEN 'detail'
             ELSE 'other' END AS kind,
        regexp_replace(coalesce(html, ''), '(?s)<script.*?</script>', '', 'g') AS markup
    FROM crawl_pages
)
SELECT fetch_date, kind, count(*) AS pages,
    count(*) FILTER (WHERE NOT (
        (kind = 'result' AND regexp_matches(markup, '<div class="[^"]*\bjob-card\b'))
        OR (kind = 'detail' AND regexp_matches(markup, '<div class="[^"]*\bjob-description\b'))
        OR (kind = 'probe' AND regexp_matches(markup, '<ul class="[^"]*\bpagination-list\b')))) AS empty
FROM pages GROUP BY ALL

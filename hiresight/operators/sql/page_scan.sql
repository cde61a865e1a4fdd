-- The latest usable fetch per URL (ties by larger page id), with its kind from the URL.
SELECT url,
    CASE WHEN contains(url, '&start=1000') THEN 'probe'
         WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/jobs' THEN 'result'
         WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/viewjob' THEN 'detail'
         ELSE 'other' END AS kind,
    page_id, fetched_at, html
FROM crawl_pages
WHERE html IS NOT NULL AND html <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1

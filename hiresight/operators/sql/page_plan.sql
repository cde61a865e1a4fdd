-- Result-page URLs of every search from its latest usable probe page's last page-list number.
WITH plan AS (
    SELECT s.country, t.position, d.daily,
        'https://' || s.host || '/jobs?q=' || lower(t.position) || '&sort=date'
            || CASE WHEN d.daily THEN '&fromage=1' ELSE '' END AS url
    FROM sites s, search_terms t, (VALUES (false), (true)) d(daily)
), probes AS (
    SELECT url, regexp_extract(regexp_replace(html, '(?s)<script.*?</script>', '', 'g'),
                               '(?s)<ul class="pagination-list">(.*?)</ul>', 1) AS ul
    FROM crawl_pages
    WHERE html IS NOT NULL AND html <> '' AND contains(url, '&start=1000')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), counts AS (
    SELECT url, trim(list_extract(regexp_extract_all(ul, '<li>([^<]*)</li>', 1), -1), E' \t\n\r') AS txt
    FROM probes
), planned AS (
    SELECT p.*, CASE WHEN regexp_full_match(c.txt, '[0-9]+') THEN CAST(c.txt AS INTEGER) ELSE 0 END
        AS last_page
    FROM plan p LEFT JOIN counts c ON c.url = p.url || '&start=1000'
)
SELECT country, position, daily, page_offset, coalesce(last_page, 0) AS last_page,
    CASE WHEN page_offset = 0 THEN url ELSE url || '&start=' || page_offset END AS url
FROM (SELECT *, unnest(range(0, 10 * coalesce(last_page, 0) + 1, 10)) AS page_offset FROM planned)

-- Stored salary of Data Analyst in Canada: smallest salary text, then URL, nulls last.
SELECT (SELECT salary FROM salaries WHERE position = 'Data Analyst' AND country = 'Canada'
        ORDER BY salary NULLS LAST, url NULLS LAST LIMIT 1) AS salary,
       (SELECT url FROM salaries WHERE position = 'Data Analyst' AND country = 'Canada'
        ORDER BY salary NULLS LAST, url NULLS LAST LIMIT 1) AS url

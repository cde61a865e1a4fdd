-- Stored salary texts as yearly amounts, with the change since the last figure of the same currency.
WITH best AS (
    SELECT t.position, s.country, (
        SELECT min(x.salary) FROM salaries x WHERE x.position = t.position AND x.country = s.country) AS salary
    FROM search_terms t, sites s
), parts AS (
    SELECT *,
        trim(regexp_replace(salary, '[\x{a0}\x{202f}\s]+', ' ', 'g')) AS text,
        regexp_extract(text, '(per year|pro Jahr|par an|per jaar|per month)') AS period,
        trim(replace(text, period, '')) AS no_period,
        regexp_extract(no_period, '(C\$|A\$|\$|£|€|₹|AED|EGP)') AS mark,
        trim(replace(no_period, mark, '')) AS amount
    FROM best
), read AS (
    SELECT position, country, salary,
        CASE WHEN period != '' AND mark != '' AND regexp_full_match(amount, '[0-9]+|[0-9]{1,3}([,. ][0-9]{3})+')
            THEN regexp_replace(amount, '[^0-9]', '', 'g')::BIGINT * CASE period WHEN 'per month' THEN 12 ELSE 1 END
        END AS salary_value,
        CASE WHEN salary_value IS NOT NULL THEN CASE mark WHEN 'C$' THEN 'CAD' WHEN 'A$' THEN 'AUD' WHEN '$' THEN 'USD'
            WHEN '£' THEN 'GBP' WHEN '€' THEN 'EUR' WHEN '₹' THEN 'INR' ELSE mark END END AS currency
    FROM parts
), last AS (
    SELECT position, country, currency, arg_max(salary_value, as_of) AS previous_value
    FROM salary_history WHERE as_of < DATE '2023-05-31' AND salary_value != 0 GROUP BY ALL
)
SELECT r.*, l.previous_value, r.salary_value / l.previous_value - 1 AS change
FROM read r LEFT JOIN last l USING (position, country, currency)

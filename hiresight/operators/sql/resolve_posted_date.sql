-- Age text to a date: all digits joined (Arabic-Indic digits count), capped at 30 days.
WITH d AS (
    SELECT *, ltrim(regexp_replace(translate(posted_text, '٠١٢٣٤٥٦٧٨٩', '0123456789'),
                                   '[^0-9]', '', 'g'), '0') AS digits
    FROM job_cards
)
SELECT fetched_at, page_url, card_ord, job_url, posted_text,
    CASE WHEN posted_text IS NULL THEN NULL
         ELSE CAST(CAST(timezone('UTC', fetched_at) AS DATE) - INTERVAL (
             CASE WHEN digits = '' THEN 0 WHEN length(digits) > 2 THEN 30
                  ELSE least(CAST(digits AS INTEGER), 30) END) DAY AS DATE) END AS date_posted
FROM d

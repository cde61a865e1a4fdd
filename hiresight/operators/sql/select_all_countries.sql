-- Stored postings of Data Analyst in every country.
SELECT * FROM postings WHERE position = 'Data Analyst'

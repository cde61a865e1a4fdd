-- Stored postings of Data Analyst in Canada.
SELECT * FROM postings WHERE position = 'Data Analyst' AND country = 'Canada'

-- The posting table read back: every stored row unchanged.
SELECT * FROM postings

"""Column expressions shared by the jobs: dates, skill tags, list text, tokens, URLs."""

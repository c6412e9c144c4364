"""Column expressions shared by the jobs: dates, text folding, ratios."""

"""Column expressions: CSV splitting, text captures, dates, file names and recoding."""

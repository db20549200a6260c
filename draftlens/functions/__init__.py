"""Column expressions: exact arithmetic, dates, names, scoring, markup and CSV fields."""

"""Jobs: landing, silver, star schema, reports, quality checks and the
incremental warehouse load."""

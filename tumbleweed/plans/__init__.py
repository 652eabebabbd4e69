"""Complete jobs: each takes (spark, tables_dir) and returns its result as a DataFrame."""

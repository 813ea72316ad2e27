"""Named jobs over a tables folder: each is a function of (spark, tables_dir)
returning a DataFrame.  Module-level ``*_SQL`` constants state, for some jobs,
the same result in plain SQL over the tables (used to test the jobs)."""

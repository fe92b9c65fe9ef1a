"""End-to-end jobs over a source folder: each reads the tables, runs its operators on Spark,
writes what it must write, and returns its result as a DataFrame."""

"""End-to-end jobs: each takes ``(spark, folder_of_tables)`` and returns a DataFrame."""

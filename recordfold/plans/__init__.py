"""Jobs over a project folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

"""Jobs over the input tables.  Each job takes ``(spark, base_dir)`` and returns a DataFrame."""

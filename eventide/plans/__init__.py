"""Jobs over the project's tables. Each job takes ``(spark, folder)``, where
``folder`` holds one Parquet file per table, and returns a DataFrame."""

"""Readers and writers: tables, CSV, Parquet, text logs, message topics and profile stores."""

"""End-to-end jobs. Each ``*(spark, tables_dir)`` job reads the Parquet tables of
one folder (``ride_history``, ``ride_feed``, ``fare_models``) and returns its
result as a DataFrame; the DataFrame-level functions beside them do the work."""

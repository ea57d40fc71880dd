"""End-to-end jobs and reports over a dataset folder.

Each function takes a Spark session and the folder holding the tables
(``user_interactions.parquet``, ``user_metadata.parquet``,
``raw_csv_lines.parquet``, ``dataset_columns.parquet``) and returns a
DataFrame.  Parameters default to the values the standard reports use.
"""

"""Jobs over the named input tables: each function takes (spark, data_dir) and returns a DataFrame.

A data folder holds one Parquet file per table: ``dated_lines``, ``pageviews``,
``hour_files``, ``residents``, ``training_rows`` and ``matrix_rows``. Jobs that
produce files (reports, Parquet tables, text) write them under a new folder in
the session's shared checkpoint folder and return what they wrote, read back.
Constants ending in ``_SQL`` state a job's result in portable SQL over the same
tables, for cross-checking with another engine.
"""

"""Reading and writing files: raw logs, dated lines, delimited text, reports and Parquet."""

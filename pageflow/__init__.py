"""pageflow: page-view log analytics and statistical table operators on Spark.

The library turns raw hourly page-view log files into dated lines, parses them
into a typed table, searches pages by topic and language, aggregates traffic
into rankings and time series, and writes reports and columnar tables. It also
offers grouped statistics, user functions over batches and keys, matrix
cross-products, regression fits and held-out forest predictions.

Every operator is a plain function over DataFrames, so jobs compose with
``DataFrame.transform`` and leave physical planning to Catalyst.
"""

__version__ = "0.1.0"

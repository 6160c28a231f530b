"""Panel time-series analytics on Spark.

The package turns raw weekly feeds (entity x ISO week facts, per-market facts and a
static attribute snapshot) into an aligned panel, derives lag, rolling, growth and
momentum features, trains and compares MLlib models under time-ordered validation,
and reports metrics, feature rankings and error diagnostics as DataFrames.

Layout:
  sources    declared schemas, feed readers and writers
  functions  column expressions and distributed statistics
  operators  DataFrame -> DataFrame building blocks
  plans      jobs composed from operators, each reading a folder of tables
  streaming  incremental versions of the weekly aggregations
"""

__version__ = "0.1.0"

"""trustframe: data quality and data privacy jobs as Spark DataFrame operations.

The package measures tables (profiles, scorecards, check suites), separates good
rows from bad ones, checks referential integrity, builds a data dictionary with
personal columns tagged, and releases per-user copies of tables with personal
columns masked, faked, suppressed or encrypted.

Layout:
  functions/  Column-expression builders (metrics, rules, masks, ciphers, text).
  operators/  DataFrame-to-DataFrame operators (value counts, quantiles, joins).
  sources/    Readers and writers (warehouse Parquet, CSV, JDBC, report sinks).
  plans/      Whole jobs that combine the operators over the warehouse tables.
  streaming/  Structured Streaming versions of the row-level jobs.
"""

__version__ = "0.1.0"

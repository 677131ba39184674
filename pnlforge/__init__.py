"""pnlforge: general-ledger profit-and-loss analytics on Apache Spark.

The package turns raw ERP ledger lines, journal headers, monthly exchange
rates and CRM/ERP customer records into a tested monthly P&L fact in EUR,
and offers the reports, data-quality checks, financial controls, landing
ingest (batch and streaming) and JSON tools that go with it.

Layout:
  schemas      declared source tables, keys and text limits
  session      work folders (read from ``spark.checkpoint.dir``)
  functions    column expressions: months, money, exact ratios
  operators    reusable DataFrame operators: keyed loads, checks, joins,
               connected components, stratified sampling
  sources      readers and writers: Parquet sources, landing JSON,
               JSON paths, JSON export, JDBC
  plans        the models, reports, checks and analytics
  streaming    Structured Streaming ingest and fact maintenance
  jobs         one entry point per query, taking (spark, source_dir)
"""

__version__ = "0.1.0"

"""tidemark: incremental sales analytics on Spark.

Order-line documents exported from a document store are parsed, validated,
normalized and deduplicated, then kept as a star schema of products,
calendar hours and hourly sales that stays correct when sales arrive late
or twice. Every operator is a DataFrame-to-DataFrame function built from
native Spark expressions; the jobs in :mod:`tidemark.plans` and
:mod:`tidemark.streaming` compose them over Parquet tables.
"""

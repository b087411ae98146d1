"""kestrel: event-to-feature engineering on Spark.

Raw user-interaction events and content metadata go in; per-user and
per-content ML features, a keyed feature log, serving lookups and job health
metrics come out. Every feature is one DataFrame definition that runs the
same way on a stored history (batch backfill) and on a live stream.

Layout:
    functions/  column expressions (JSON fields, rounding, time buckets, labels)
    sources/    table and stream readers, sinks for the feature and metadata logs
    operators/  DataFrame -> DataFrame building blocks (ingest, features,
                enrichment, lateness, feature store, health)
    plans/      ready-made queries: (spark, tables_dir) -> DataFrame
    streaming/  Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"

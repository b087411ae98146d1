"""Ready-made queries over a folder of stored logs.

Each public function takes ``(spark, tables_dir)`` (plus optional parameters
with defaults) and returns a DataFrame. ``tables_dir`` holds one Parquet
dataset per log: ``event_messages``, ``content_updates``, ``feature_records``,
``health_samples`` and ``lookup_requests``. Module constants ending in
``_SQL`` state the same result in DuckDB SQL over views of those names; the
test-suite checks the Spark plans against them.
"""

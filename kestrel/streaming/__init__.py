"""Structured Streaming jobs built on the batch operators.

* :mod:`kestrel.streaming.sources` -- stream readers (file folders or Kafka);
* :mod:`kestrel.streaming.batches` -- per-micro-batch output folders that make
  ``foreachBatch`` sinks exactly-once;
* :mod:`kestrel.streaming.jobs` -- landing, validation, compaction and the
  feature job itself.
"""

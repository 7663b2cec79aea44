"""fxlake: exchange-rate quote analytics on Spark.

The package turns landed quote feeds (provider responses, envelope files,
date-range backfills and one-shot refreshes) into one Parquet history and a
latest-rates snapshot, answers monitoring questions over that history, and
trains and evaluates a lagged-rate regression.

Layout:

* ``fxlake.schemas``     declared schemas for every table the package reads or writes
* ``fxlake.sources``     table readers and the history store layout
* ``fxlake.functions``   column expressions (JSON parsing, time formats, labels)
* ``fxlake.operators``   ``DataFrame -> DataFrame`` transforms
* ``fxlake.plans``       queries over a folder of tables and the batch jobs that write a store
* ``fxlake.streaming``   Structured Streaming ingest and normalisation
"""

__version__ = "0.1.0"

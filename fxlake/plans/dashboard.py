"""The monitoring page from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake import schemas
from fxlake.operators import views
from fxlake.plans import ingest, training
from fxlake.plans.monitoring import history
from fxlake.plans.streams import new_store
from fxlake.sources.store import HistoryStore
from fxlake.sources.tables import read_table, tolerant_scan


def page(
    spark: SparkSession, store: HistoryStore, quotes: DataFrame, names: DataFrame, currency: str = views.PREFERRED_CURRENCY, range_option: str = "all"
) -> DataFrame:
    """The page over a store's snapshot and predictions as they are; nothing is trained or recomputed.

    A missing or empty table leaves its panels empty. What cannot be read is left out, with a warning that names the file.
    """
    latest = tolerant_scan(spark, store.latest, schemas.LATEST)
    predictions = tolerant_scan(spark, store.predictions, schemas.PREDICTIONS)
    return views.monitoring_page(latest, quotes, predictions, names, currency, range_option)


def page_over_tables(spark: SparkSession, tables_dir: str, currency: str = views.PREFERRED_CURRENCY, range_option: str = "all") -> DataFrame:
    """Publish the snapshot and the predictions of all landed tables in a new store, and read the page from there."""
    store = HistoryStore(new_store(spark, "dashboard"))
    ingest.latest_from_files(spark, tables_dir).write.parquet(store.latest)
    training.training_predictions(spark, tables_dir).write.parquet(store.predictions)
    return page(spark, store, history(spark, tables_dir), read_table(spark, tables_dir, "currency_names"), currency, range_option)

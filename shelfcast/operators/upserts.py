"""Upserts of delivered rows into stored sales, keyed by id.

A row's version is its source file and line number, and the highest version wins. Upserts are
therefore idempotent and independent of the order in which files are applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shelfcast.columns import SALES_COLUMNS, SERIES_KEY
from shelfcast.operators.deliveries import LINE_KEY
from shelfcast.operators.sales import clean_sales
from shelfcast.sources.stored import filter_by_keys

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
PROVENANCE = [*LINE_KEY, "change_kind"]


def prepare_initial_load(sales: DataFrame) -> DataFrame:
    """Clean sales for the initial load, with a null version so that any delivery overrides them."""
    return clean_sales(sales).withColumns(
        {
            "file_id": lit(None).cast("bigint"),
            "line_no": lit(None).cast("int"),
            "change_kind": lit(KEPT),
        }
    )


def get_latest_versions(
    incoming: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Return the latest row and ``n_versions`` per id, merged with a ``previous`` result if given."""
    versions = incoming.withColumn("n_versions", lit(1))
    if previous is not None:
        versions = versions.unionByName(previous)
    value_columns = [name for name in SALES_COLUMNS if name != "id"]
    latest = F.max(struct(*LINE_KEY, *value_columns)).alias("newest")
    per_id = versions.groupBy("id").agg(latest, F.sum("n_versions").alias("n_versions"))
    return per_id.select("id", "newest.*", "n_versions").select(
        *SALES_COLUMNS, *LINE_KEY, "n_versions"
    )


def get_pending_changes(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that are new or newer than ``target``, with any old row in ``replaces``."""
    latest = get_latest_versions(incoming).drop("n_versions")
    # Filtering the target first lets Spark broadcast the incoming ids when there are few of them.
    matched = filter_by_keys(target, incoming.select("id"))
    existing = matched.select(
        "id", struct("date", *SERIES_KEY, *PROVENANCE).alias("replaces")
    )
    stored_version = struct(*(col("replaces")[name].alias(name) for name in LINE_KEY))
    in_initial_load = col("replaces.change_kind") != INSERTED
    return (
        latest.join(existing, "id", "left")
        .filter(col("replaces.file_id").isNull() | (struct(*LINE_KEY) > stored_version))
        .withColumn("change_kind", when(in_initial_load, UPDATED).otherwise(INSERTED))
    )


def get_affected_keys(changes: DataFrame) -> DataFrame:
    """Return the date, store and item of each changed row, both before and after the change."""
    key_columns = ["date", *SERIES_KEY]
    old_rows = changes.filter(col("replaces").isNotNull()).select("replaces.*")
    return changes.select(key_columns).unionByName(old_rows.select(key_columns))


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the sales and provenance columns of ``target`` with ``changes`` upserted."""
    columns = [*SALES_COLUMNS, *PROVENANCE]
    return (
        target.join(changes, "id", "anti")
        .select(columns)
        .unionByName(changes.select(columns))
    )

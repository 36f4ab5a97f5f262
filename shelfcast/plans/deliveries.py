"""Jobs that ingest delivered sales files and incrementally update the stored tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import MERGED_COLUMNS, SALES_COLUMNS, SERIES_KEY
from shelfcast.operators import deliveries, upserts
from shelfcast.operators.catalog import distinct_series
from shelfcast.operators.daily import fill_oil_prices_on_sales_dates
from shelfcast.operators.enrich import enrich_batch
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.profiles import build_online_profiles
from shelfcast.session import cached, run_in_parallel
from shelfcast.sources.folders import resolve_output_folder, stage
from shelfcast.sources.formats import publish_table
from shelfcast.sources.stored import (
    AppendTable,
    KeyedTable,
    MonthlyTable,
    list_month_partitions,
)
from shelfcast.sources.tables import DAILY_SALES, SALES_FILES, RetailTables


def ingest_sales_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and clean delivered lines into ``accepted``, writing rejected lines to ``quarantine``."""
    output_dir = resolve_output_folder(spark, output_dir, "ingested-sales")
    with cached(
        deliveries.parse_deliveries(SALES_FILES.read(spark, data_dir))
    ) as lines:
        publish_table(deliveries.rejected_lines(lines), f"{output_dir}/quarantine")
        return publish_table(deliveries.accepted_rows(lines), f"{output_dir}/accepted")


def sales_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's accepted and rejected lines, and whether it is a duplicate delivery."""
    return deliveries.audit_deliveries(SALES_FILES.read(spark, data_dir))


def _stage_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = deliveries.parse_deliveries(SALES_FILES.read(spark, data_dir))
    return stage(deliveries.accepted_rows(lines), "delivered-rows")


def upsert_sales_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered sales and corrections, rewriting only the affected month partitions.

    The table in ``output_dir`` is initialized from the daily sales if it does not exist yet. If it
    is stored in ``<data_dir>/daily_sales``, all other jobs read it instead of the original sales.
    """
    table = MonthlyTable(
        spark, resolve_output_folder(spark, output_dir, "stored-sales")
    )
    _upsert_changes(
        table, _prepare_changes(table, _load_versioned_sales(spark, data_dir), data_dir)
    )
    return table.read().select(
        *SALES_COLUMNS, col("file_id").alias("source_file_id"), "change_kind"
    )


def _load_versioned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily sales with the row versions of any deliveries already upserted."""
    table = MonthlyTable(spark, f"{data_dir}/{DAILY_SALES.name}")
    if table.exists():
        return table.read()
    return upserts.prepare_initial_load(DAILY_SALES.read(spark, data_dir))


def _upsert_changes(table: MonthlyTable, changes: DataFrame) -> None:
    if months := list_month_partitions(upserts.get_affected_keys(changes)):
        table.replace_months(upserts.apply_changes(table.read(months), changes), months)


def _prepare_changes(
    table: MonthlyTable, initial_load: DataFrame, data_dir: str
) -> DataFrame:
    """Stage the pending changes to ``table``, initializing it from ``initial_load`` if it is new."""

    def initialize_if_missing() -> None:
        if not table.exists():
            table.replace_months(initial_load, [])

    spark = table.spark
    _, incoming = run_in_parallel(
        spark, initialize_if_missing, lambda: _stage_delivered_rows(spark, data_dir)
    )
    return stage(upserts.get_pending_changes(table.read(), incoming), "sales-changes")


def refresh_merged_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored merged table from the deliveries, by month partition.

    The table in ``output_dir`` is built from the daily sales if it does not exist yet. A partition
    is rewritten if it holds a changed row's old or new date, or if a sales date added or removed
    elsewhere alters an oil price filled into it.
    """
    table = MonthlyTable(
        spark, resolve_output_folder(spark, output_dir, "stored-merged-sales")
    )
    tables = RetailTables.read(spark, data_dir)
    columns = [*MERGED_COLUMNS, *upserts.PROVENANCE]
    initial_load = enrich_batch(_load_versioned_sales(spark, data_dir), tables).select(
        columns
    )
    changes = _prepare_changes(table, initial_load, data_dir)
    if months := list_month_partitions(upserts.get_affected_keys(changes)):
        with cached(_get_dates_after_upsert(table, changes, months)) as dates:
            new_prices = fill_oil_prices_on_sales_dates(dates, tables.oil).drop(
                "source_date"
            )
            months = sorted(
                {*months, *list_month_partitions(dates.subtract(new_prices))}
            )
            sales = upserts.apply_changes(table.read(months), changes)
            merged = enrich_batch(sales, replace(tables, sales=dates))
            table.replace_months(merged.select(columns), months)
    return table.read().select(MERGED_COLUMNS)


def _get_dates_after_upsert(
    table: MonthlyTable, changes: DataFrame, changed_months: list[str]
) -> DataFrame:
    """Return the table's dates after ``changes``; unchanged months keep their stored oil prices."""
    unchanged_months = [
        month for month in table.months() if month not in changed_months
    ]
    unchanged = table.read(unchanged_months).select("date", "dcoilwtico")
    changed = upserts.apply_changes(table.read(changed_months), changes).select("date")
    return unchanged.unionByName(changed, allowMissingColumns=True).distinct()


def refresh_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored online profiles for only the series affected by the deliveries.

    The ``profiles`` table in ``output_dir`` is built from the daily sales if it does not exist yet.
    The versioned source sales are stored alongside it, so deliveries can be applied over any number
    of runs, in any order, and before or after they are upserted into the daily sales.
    """
    base_dir = resolve_output_folder(spark, output_dir, "stored-profiles")
    profile_table = KeyedTable(spark, f"{base_dir}/profiles", SERIES_KEY)
    sales_table = MonthlyTable(spark, f"{base_dir}/sales")
    change_log = AppendTable(spark, f"{base_dir}/touched")
    tables = RetailTables.read(spark, data_dir)

    def build_profiles(sales: DataFrame, touched: bool) -> DataFrame:
        return build_online_profiles(replace(tables, sales=sales)).withColumn(
            "touched", lit(touched)
        )

    changes = _prepare_changes(
        sales_table, _load_versioned_sales(spark, data_dir), data_dir
    )
    if not profile_table.exists():
        profile_table.upsert(build_profiles(sales_table.read(), touched=False), 0)
    # Log the affected series before updating their sales, so a later run can recover from a failure.
    commit_id = max(change_log.commits.numbers(), default=0) + 1
    change_log.append(distinct_series(upserts.get_affected_keys(changes)), commit_id)
    _upsert_changes(sales_table, changes)

    affected_series = change_log.read(
        list(range(profile_table.commits.numbers()[-1] + 1, commit_id + 1))
    ).distinct()
    affected_sales = stage(
        join_lookup(sales_table.read(), affected_series, SERIES_KEY, "semi"),
        "touched-sales",
    )
    profiles = stage(build_profiles(affected_sales, touched=True), "touched-profiles")
    profile_table.upsert(
        profiles, commit_id, deleted=affected_series.join(profiles, SERIES_KEY, "anti")
    )
    return profile_table.read()

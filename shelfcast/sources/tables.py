"""Schemas for the input tables, and readers that locate them in a data folder."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.columns import EXOGENOUS_COLUMNS
from shelfcast.session import run_in_parallel
from shelfcast.sources.folders import SharedPath, stage
from shelfcast.sources.formats import read_csv, read_parquet
from shelfcast.sources.stored import MonthlyTable


@dataclass(frozen=True)
class InputTable:
    """A table stored as ``<name>.parquet``, or as CSV with a header under its name or alias.

    A ``MonthlyTable`` in the folder ``<name>``, with deliveries merged in, takes precedence.
    Jobs scan the sales several times, so ``parse_once`` stages their CSV as a temporary table.
    """

    name: str
    schema: str
    csv_alias: str | None = None
    parse_once: bool = False
    optional: tuple[str, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        monthly_table = MonthlyTable(spark, f"{data_dir}/{self.name}")
        if monthly_table.exists():
            return monthly_table.read().select(schema.names)
        parquet_path = f"{data_dir}/{self.name}.parquet"
        if SharedPath(spark, parquet_path).exists():
            return read_parquet(spark, parquet_path, schema, self.optional)
        for name in filter(None, (self.name, self.csv_alias)):
            csv_path = f"{data_dir}/{name}.csv"
            if SharedPath(spark, csv_path).exists():
                df = read_csv(spark, csv_path, schema, self.optional)
                return stage(df, self.name) if self.parse_once else df
        raise FileNotFoundError(
            f"{data_dir} holds no {self.name}.parquet or {self.name}.csv"
        )


DAILY_SALES = InputTable(
    "daily_sales",
    "id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales double, "
    "onpromotion boolean",
    csv_alias="train",
    parse_once=True,
)
PRODUCTS = InputTable(
    "products",
    "item_nbr bigint, family string, class int, perishable int",
    csv_alias="items",
)
STORES = InputTable(
    "stores", "store_nbr bigint, city string, state string, type string, cluster int"
)
OIL_PRICES = InputTable("oil_prices", "date date, dcoilwtico double", csv_alias="oil")
STORE_TRAFFIC = InputTable(
    "store_traffic",
    "date date, store_nbr bigint, transactions double",
    csv_alias="transactions",
)
HOLIDAY_EVENTS = InputTable(
    "holiday_events",
    "date date, type string, locale string, locale_name string, description string, "
    "transferred boolean",
    csv_alias="holidays_events",
    optional=("locale_name",),
)
SALES_FILES = InputTable(
    "sales_files",
    "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
)
FORECAST_REQUESTS = InputTable(
    "forecast_requests",
    "request_id bigint, requested_at timestamp_ntz, store_nbr bigint, item_nbr bigint, date date, "
    "onpromotion boolean, transactions double, dcoilwtico double, holiday_flag int, "
    "transferred_holiday int, holiday_event_count int, local_holiday_count int, "
    "regional_holiday_count int, national_holiday_count int, current_inventory double",
    optional=("date", "onpromotion", *EXOGENOUS_COLUMNS, "current_inventory"),
)

RETAIL_TABLES = (
    DAILY_SALES,
    PRODUCTS,
    STORES,
    OIL_PRICES,
    STORE_TRAFFIC,
    HOLIDAY_EVENTS,
)


@dataclass(frozen=True)
class RetailTables:
    """The raw sales fact table and its five lookup tables."""

    sales: DataFrame
    products: DataFrame
    stores: DataFrame
    oil: DataFrame
    traffic: DataFrame
    holidays: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RetailTables":
        read_tasks = [partial(table.read, spark, data_dir) for table in RETAIL_TABLES]
        return cls(*run_in_parallel(spark, *read_tasks))

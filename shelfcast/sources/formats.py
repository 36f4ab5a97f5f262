"""Parquet, CSV and JSON readers and writers that preserve values on a round trip."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.sources.folders import SharedPath

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InputError(ValueError):
    """Raised when input data violates a constraint that the job requires."""


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read the declared columns of a Parquet table; only ``optional_columns`` may be missing."""
    return _conform_to_schema(spark.read.parquet(path), path, schema, optional_columns)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read CSV with a declared schema, matching columns by header name and ignoring extra ones.

    Spark applies a schema by position, so the schema is first reordered to match the header. A
    missing column raises immediately unless it is in ``optional_columns``. A malformed value, or a
    file whose header differs from the first, raises when the data is scanned.
    """
    column_types = {field.name: field.dataType for field in schema}
    header = spark.read.options(**_CSV_DIALECT).csv(path).columns
    file_schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    reader = spark.read.schema(file_schema).options(**_CSV_DIALECT)
    # Only strings can contain line breaks; without them, skip multiLine to keep files splittable.
    has_string_columns = StringType() in column_types.values()
    df = reader.csv(
        path, multiLine=has_string_columns, enforceSchema=False, mode="FAILFAST"
    )
    return _conform_to_schema(df, path, schema, optional_columns)


def _conform_to_schema(
    rows: DataFrame, path: str, schema: StructType, optional_columns: Collection[str]
) -> DataFrame:
    missing_columns = [name for name in schema.names if name not in rows.columns]
    if missing_required := [
        name for name in missing_columns if name not in optional_columns
    ]:
        raise InputError(f"{path} lacks the columns {', '.join(missing_required)}")
    padded_df = rows.withColumns(dict.fromkeys(missing_columns, lit(None)))
    return padded_df.select([col(field.name).cast(field.dataType) for field in schema])


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> int:
    """Overwrite ``path`` with CSV files, including headers, and return the row count."""
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("overwrite").options(**_CSV_DIALECT).csv(
        path, compression=compression
    )
    return observation.get["rows"]


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON with a declared schema: a folder of JSON Lines, or one file holding an array."""
    is_single_document = path.endswith(".json") and SharedPath(spark, path).is_file()
    return spark.read.schema(schema).json(
        path, multiLine=is_single_document, mode="FAILFAST"
    )


def publish_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines, keeping null fields, and read the result back."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return read_json(rows.sparkSession, path, rows.schema)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and read the result back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

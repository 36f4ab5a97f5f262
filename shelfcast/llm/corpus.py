"""Helpers for reading corpus tables, keying rows, sampling labels and materializing results.

A document table has an integer ``doc_id`` and a string ``text``, and may have other columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from shelfcast.llm.texts import sanitized_text
from shelfcast.sources.folders import create_scratch_folder

MAX_DOC_ID = 2**63 - 1
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, purpose)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.mode("append").parquet(folder, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def row_key() -> Column:
    """Build a struct key from ``doc_id`` (``MAX_DOC_ID`` if null) and a hash of the text.

    Rows share a key only if both parts match, so it can be used to join results back to the input.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df``, adding the matching row as the struct ``name`` (null if unmatched).

    ``lookup_df`` must be unique on its ``key`` column. Both sides are shuffled for this join alone,
    so adaptive query execution can split a skewed key across tasks.
    """
    key_name = unique_column_name(df, f"{name}_key")
    struct_df = lookup_df.select(struct("*").alias(name))
    joined = df.withColumn(key_name, join_key).join(
        struct_df, col(key_name) == col(name)["key"], "left"
    )
    return joined.drop(key_name)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are ignored.
    Duplicate ids are resolved by taking the maximum label and the maximum text.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max(sanitized_text()).alias("text"))

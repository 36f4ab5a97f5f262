"""Skew-tolerant joins between a large DataFrame and a computed lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``join_keys``. Keys must not be null.

    No join strategy is forced. Spark broadcasts the lookup table if its runtime size allows;
    otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed partitions.
    AQE only does so when both sides come directly from a shuffle, which is not true of an aggregate
    on the same key. Packing the join keys into one struct gives each side its own shuffle.
    """
    key_struct = struct(*join_keys).alias("lookup_key")
    keyed_lookup_df = lookup_df.select(
        key_struct, *(name for name in lookup_df.columns if name not in join_keys)
    )
    return (
        df.select("*", key_struct)
        .join(keyed_lookup_df, "lookup_key", how)
        .drop("lookup_key")
    )

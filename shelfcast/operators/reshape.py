"""Helpers to unpivot a wide row into labelled rows, so many metrics can be computed in one pass."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression in ``columns`` to its key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_entries(key_column: str, entries: dict[str, dict[str, Column]]) -> Column:
    """Explode ``entries`` into one row each: the key in ``key_column``, then the entry's columns."""
    structs = [
        struct(lit(key).alias(key_column), *alias_columns(columns))
        for key, columns in entries.items()
    ]
    return inline(array(*structs))

"""String formatting for planner-facing output."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    initcap,
    lit,
    regexp_extract_all,
    transform,
    when,
)

UNKNOWN = "unknown"

_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def fill_unknown(col_name: str) -> Column:
    """Replace null and empty values in ``col_name`` with 'unknown'."""
    return when(col(col_name) != "", col(col_name)).otherwise(UNKNOWN)


def title_case(text: Column | str) -> Column:
    """Capitalise each run of cased letters; ``initcap`` only treats spaces as word boundaries."""
    runs = regexp_extract_all(text, lit(f"[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+"), 0)
    capitalised = transform(
        runs,
        lambda run: when(run.rlike(f"^[{_CASED_LETTERS}]"), initcap(run)).otherwise(
            run
        ),
    )
    return array_join(capitalised, "")


def item_label(family: Column | str, item_nbr: Column) -> Column:
    """Build a display name for an item, such as 'Bread/Bakery SKU (103665)'."""
    return concat(title_case(family), lit(" SKU ("), item_nbr.cast("string"), lit(")"))


def format_signed_percent(value: Column | str) -> Column:
    """Format a percentage with a sign and one decimal place, such as '+35.0%'."""
    return format_string("%+.1f%%", value)

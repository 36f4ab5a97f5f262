"""Test that median imputation avoids unnecessary row-level scans."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, median

from shelfcast.operators import imputation


def test_low_cardinality_medians_are_computed_from_counts(spark, monkeypatch):
    unaggregated_columns = []
    original_exact_medians = imputation.exact_medians

    def spy_exact_medians(rows, columns, repeats=None):
        unaggregated_columns.extend([] if repeats else columns)
        return original_exact_medians(rows, columns, repeats)

    numeric_exprs = {
        "month": "id % 12",
        "class": "nullif(id % 5, 1)",
        "lag_1": "id / 7",
    }
    columns = {name: F.expr(expr) for name, expr in numeric_exprs.items()}
    df = spark.range(100).withColumns(columns | {"family": lit("x")})
    monkeypatch.setattr(imputation, "exact_medians", spy_exact_medians)
    fill_values_df = imputation.compute_fill_values(df, list(numeric_exprs), ["family"])
    expected = (
        df.agg(*(median(name).alias(name) for name in numeric_exprs)).first().asDict()
    )
    assert dict(
        fill_values_df.select("feature", "median_value").collect()
    ) == expected | {"family": None}
    assert unaggregated_columns == ["lag_1"]

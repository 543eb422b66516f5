"""Wide <-> long reshaping.

Most per-feature statistics in this library run on a long view
``(group..., feature, value)``: one ``groupBy`` then covers every feature, the
number of Spark jobs does not grow with the column count, and partial
aggregation runs before the shuffle so only ``groups x features`` rows move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col, nan_to_null


def unpivot_features(
    df: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    feature_col: str = "feature",
    value_col: str = "value",
    drop_nulls: bool = True,
) -> DataFrame:
    """Wide to long: one row per (ids..., feature) with ``value`` as double.

    NaN becomes NULL; with ``drop_nulls`` the NULL values are left out, which is
    how every per-feature statistic here treats missing values. The feature
    name column keeps the exact column names, spaces included.
    """
    names = F.array(*[F.lit(f) for f in features])
    # one value array per row, exploded with its position: the generated code
    # stays small however many features there are
    values = F.array(*[nan_to_null(col(f)) for f in features])
    out = df.select(*[col(i) for i in ids], F.posexplode(values).alias("__pos", value_col)).select(
        *[col(i) for i in ids], F.element_at(names, F.col("__pos") + 1).alias(feature_col), F.col(value_col)
    )
    if drop_nulls:
        out = out.filter(F.col(value_col).isNotNull())
    return out


def feature_order(spark, features: Sequence[str], feature_col: str = "feature") -> DataFrame:
    """Small table ``(feature, position)`` giving table order (1-based)."""
    return spark.createDataFrame(
        [(f, i + 1) for i, f in enumerate(features)], f"{feature_col} string, position int"
    )

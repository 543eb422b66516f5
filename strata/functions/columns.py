"""Small, reusable column expressions.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation wherever they are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType


def q(name: str) -> str:
    """Quote an identifier so names with spaces or dots resolve as one column."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by exact name, safe for names holding spaces or dots."""
    return F.col(q(name))


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL; NULL and ordinary numbers pass unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def clean_double(name: str) -> Column:
    """A numeric column as double with NaN mapped to NULL."""
    return nan_to_null(col(name))


def normalized_label(c: Column, allowed: Iterable[str]) -> Column:
    """Trim spaces and upper-case; values outside ``allowed`` become NULL."""
    allowed = list(allowed)
    v = F.upper(F.trim(c))
    return F.when(v.isin(allowed), v).otherwise(F.lit(None).cast("string"))


def label_or_token(c: Column, token: str = "UNKNOWN") -> Column:
    """Trim spaces and upper-case; NULL or empty becomes ``token``."""
    return F.coalesce(F.nullif(F.upper(F.trim(c)), F.lit("")), F.lit(token))


def numeric_columns(schema: StructType, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def type_name(t: DataType) -> str:
    """SQL type name as Spark prints it (bigint, string, double, ...)."""
    return t.simpleString()


def array_of(names: Iterable[str]) -> Column:
    """Pack numeric columns into one ``array<double>`` column (NaN kept as NaN)."""
    return F.array(*[col(n).cast("double") for n in names])


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero, as report tables expect."""
    return F.round(c, digits)


def round_half_up(x: float | None, digits: int) -> float | None:
    """Round a Python float the way Spark's ``round`` does: half away from zero
    on the shortest decimal form of the number (0.25605 gives 0.2561)."""
    if x is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))

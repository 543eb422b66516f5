"""Cleansing operators: schema repair, type coercion, label normalisation,
deduplication, imputation, clamping, filters and audit columns.

Operators that learn parameters are split into ``fit_*`` (one aggregation that
returns a small per-column table) and ``apply_*`` (one projection with the
fitted values as literals), so the number of Spark jobs does not depend on the
number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from strata.functions.columns import col, nan_to_null, normalized_label, label_or_token
from strata.operators.quantiles import approx_quantiles, exact_quantiles, order_statistics
from strata.operators.reshape import unpivot_features
from strata.session import materialize

#: Tables of fewer rows are shuffled whole to remove repeats, which is quicker than reading them again.
SMALL_TABLE_ROWS = 100_000
#: Most hashes of repeated rows that are broadcast.
BROADCAST_HASHES = 1_000_000


# ---------------------------------------------------------------- schema


def conform_schema(df: DataFrame, expected: StructType | Sequence[tuple[str, DataType]]) -> DataFrame:
    """Expected columns first (added as typed NULLs when absent), then extras sorted by name."""
    fields = [(f.name, f.dataType) for f in expected.fields] if isinstance(expected, StructType) else list(expected)
    names = [n for n, _ in fields]
    have = set(df.columns)
    cols = [col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in fields]
    extras = sorted(c for c in df.columns if c not in set(names))
    return df.select(*cols, *[col(c) for c in extras])


def schema_report(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """``(column_name, issue)`` rows: 'missing' expected columns and 'extra' ones."""
    spark = df.sparkSession
    have = list(df.columns)
    rows = [(c, "missing") for c in expected if c not in have] + [(c, "extra") for c in have if c not in set(expected)]
    return spark.createDataFrame(rows, "column_name string, issue string")


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns with ``try_cast`` (bad values become NULL); NaN becomes NULL for doubles."""
    out = []
    for c in df.columns:
        if c in types:
            t = types[c]
            v = col(c).try_cast(t)
            if t in ("double", "float"):
                v = nan_to_null(v)
            out.append(v.alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def nan_as_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN with NULL in the given floating columns."""
    cs = set(columns)
    return df.select(*[nan_to_null(col(c)).alias(c) if c in cs else col(c) for c in df.columns])


def column_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and non-NULL count of every column, in one aggregation."""
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(col(c)).alias(f"__c{i}") for i, c in enumerate(df.columns)]
    ).collect()[0]
    return int(row["__rows"]), {c: int(row[f"__c{i}"]) for i, c in enumerate(df.columns)}


def empty_columns(df: DataFrame) -> list[str]:
    """Names of columns that hold no non-NULL value; none for an empty table."""
    if not df.columns:
        return []
    rows, counts = column_counts(df)
    return [] if rows == 0 else [c for c in df.columns if counts[c] == 0]


def drop_empty_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop all-NULL columns; returns the table and the dropped names."""
    dropped = empty_columns(df)
    return df.drop(*dropped), dropped


def select_features(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns in schema order minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


# ---------------------------------------------------------------- labels


def normalize_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Trim and upper-case ``column``; values outside ``allowed`` become NULL."""
    return df.withColumn(column, normalized_label(col(column), allowed))


def fill_categorical(df: DataFrame, columns: Sequence[str], token: str = "UNKNOWN") -> DataFrame:
    """Trim and upper-case; NULL or empty becomes ``token``. Absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: label_or_token(col(c), token) for c in present}) if present else df


def encode_label(c: Column | str, positive: str) -> Column:
    """1.0 for the positive class, 0.0 for anything else including NULL."""
    c = col(c) if isinstance(c, str) else c
    return F.when(c == positive, F.lit(1.0)).otherwise(F.lit(0.0))


def fill_constant(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """NULL (and NaN) in the given numeric columns become ``value``."""
    cs = set(columns)
    return df.select(
        *[F.coalesce(nan_to_null(col(c)), F.lit(float(value))).alias(c) if c in cs else col(c) for c in df.columns]
    )


# ---------------------------------------------------------------- dedup


def dedup_exact(df: DataFrame) -> DataFrame:
    """Distinct over all columns."""
    return df.dropDuplicates()


def dedup_stored(df: DataFrame) -> DataFrame:
    """Distinct over all columns of a wide stored table; the result may be read several times.

    Only rows whose hash occurs more than once are shuffled, compared and
    written. All others are read where they are stored. A small table, or one
    with very many repeated rows, is shuffled whole and written once.
    """
    rows = df.select(F.xxhash64(*[col(c) for c in df.columns]).alias("__row"), "*")
    if df.count() >= SMALL_TABLE_ROWS:
        repeated = materialize(rows.groupBy("__row").count().where("count > 1").select("__row"), "repeated")
        if repeated.count() <= BROADCAST_HASHES:
            alike = rows.join(F.broadcast(repeated), "__row", "left_semi").drop("__row").dropDuplicates()
            alone = rows.join(F.broadcast(repeated), "__row", "left_anti").drop("__row")
            return alone.unionByName(materialize(alike, "distinct"))
    return materialize(df.dropDuplicates(), "distinct")


def dedup_by_key(df: DataFrame, key: str, prefer: Column | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the smallest row, deterministically, of those
    for which ``prefer`` holds if there are any. Rows with a NULL key lose only
    exact repeats.

    The per-key pick is an aggregate (``min`` of the row as a struct), so a hot
    key is reduced map-side before the shuffle instead of landing whole in one task.
    """
    if key not in df.columns:
        return dedup_exact(df)
    rest = [c for c in df.columns if c != key]
    keyed = df.filter(col(key).isNotNull())
    picked = keyed.groupBy(col(key)).agg(F.min(F.struct((F.lit(False) if prefer is None else ~prefer).alias("__other"), *[col(c) for c in rest])).alias("__r"))
    picked = picked.select(col(key), *[F.col("__r")[c].alias(c) for c in rest]).select(*[col(c) for c in df.columns])
    nulls = df.filter(col(key).isNull()).dropDuplicates()
    return picked.unionByName(nulls)


def dedup_keep_first(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Among rows sharing a non-NULL ``key`` keep the one with the smallest ``order_by``;
    rows with a NULL key are all kept.

    Implemented as an aggregate of ``min(struct(order_by, row))`` per key, so a
    key shared by a third of the table is still reduced map-side.
    """
    if key not in df.columns:
        return df
    rest = [c for c in df.columns if c != key and c != order_by]
    keyed = df.filter(col(key).isNotNull())
    picked = keyed.groupBy(col(key)).agg(F.min(F.struct(col(order_by), *[col(c) for c in rest])).alias("__r"))
    picked = picked.select(col(key), F.col("__r").getField(order_by).alias(order_by), *[F.col("__r")[c].alias(c) for c in rest])
    return picked.select(*[col(c) for c in df.columns]).unionByName(df.filter(col(key).isNull()))


def dedup_keep_latest(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: that with the greatest ``order`` columns, which are then dropped.
    Rows with a NULL key lose only exact repeats.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    newest = F.max(F.struct(*[col(c) for c in [*order, *rest]])).alias("__r")
    picked = df.filter(col(key).isNotNull()).groupBy(col(key)).agg(newest).select(col(key), *[F.col("__r")[c].alias(c) for c in rest])
    nulls = df.filter(col(key).isNull()).select(col(key), *[col(c) for c in rest]).dropDuplicates()
    return picked.unionByName(nulls)


def duplicate_pairs(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """``(duplicate, original, key)``: every non-smallest ``id_col`` of a key group
    paired with the group's smallest; NULL keys are ignored; nothing is removed.

    The group minimum comes from an aggregate joined back on the key, so no
    group is ever gathered into a single task.
    """
    keyed = df.filter(col(key).isNotNull()).select(col(key).alias("__k"), col(id_col).alias("__id"))
    firsts = keyed.groupBy("__k").agg(F.min("__id").alias("__first"))
    return (
        keyed.join(firsts, "__k")
        .filter(F.col("__id") != F.col("__first"))
        .select(F.col("__id").alias("duplicate"), F.col("__first").alias("original"), F.col("__k").alias(key))
    )


# ---------------------------------------------------------------- impute / clamp


def _quantile_table(df: DataFrame, features: Sequence[str], probs: Sequence[float], rel_err: float | None) -> DataFrame:
    long = unpivot_features(df, [], features)
    if rel_err:
        return approx_quantiles(long, ["feature"], probs, accuracy=max(1, int(round(1.0 / rel_err))))
    return exact_quantiles(long, ["feature"], probs, "observed")


def fit_median(df: DataFrame, features: Sequence[str], rel_err: float | None = None) -> dict[str, float | None]:
    """Observed median per feature (NaN as NULL); ``None`` for an all-NULL column.

    ``rel_err=None`` gives the exact observed median; a value such as 0.01 uses
    a one-pass sketch with that rank error.
    """
    got = {r["feature"]: r["quantile"] for r in _quantile_table(df, features, [0.5], rel_err).collect()}
    return {f: got.get(f) for f in features}


def apply_fill(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace NULL (and NaN) with the per-column value; ``None`` leaves the column as is."""
    return df.select(
        *[
            F.coalesce(nan_to_null(col(c)), F.lit(values[c])).alias(c) if values.get(c) is not None else col(c)
            for c in df.columns
        ]
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """NULL-or-NaN count per column in one aggregation."""
    if not columns:
        return {}
    row = df.agg(*[F.count(F.when(nan_to_null(col(c)).isNull(), F.lit(1))).alias(f"__n{i}") for i, c in enumerate(columns)]).collect()[0]
    return {c: int(row[f"__n{i}"]) for i, c in enumerate(columns)}


def fit_iqr_fences(
    df: DataFrame, features: Sequence[str], factor: float = 1.5, rel_err: float | None = None
) -> dict[str, tuple[float, float] | None]:
    """Per feature ``(Q1 - f*IQR, Q3 + f*IQR)`` from observed quartiles.

    ``None`` when the column has no value or its IQR is 0 (such columns are
    left alone by the clamp).
    """
    qs = _quantile_table(df, features, [0.25, 0.75], rel_err).collect()
    q1 = {r["feature"]: r["quantile"] for r in qs if r["p"] == 0.25}
    q3 = {r["feature"]: r["quantile"] for r in qs if r["p"] == 0.75}
    out: dict[str, tuple[float, float] | None] = {}
    for f in features:
        a, b = q1.get(f), q3.get(f)
        if a is None or b is None or b - a == 0:
            out[f] = None
        else:
            iqr = b - a
            out[f] = (a - factor * iqr, b + factor * iqr)
    return out


def clamp_expr(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``greatest``/``least`` would not keep it)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def apply_clamp(df: DataFrame, fences: Mapping[str, tuple[float, float] | None]) -> DataFrame:
    """Clamp each fenced column to its fences in one projection."""
    return df.select(
        *[clamp_expr(col(c), *fences[c]).alias(c) if fences.get(c) else col(c) for c in df.columns]
    )


def outside_counts(df: DataFrame, fences: Mapping[str, tuple[float, float] | None], decimals: int | None = None) -> dict[str, int]:
    """Values strictly outside each column's fences, one aggregation for all columns."""
    fenced = [(c, f) for c, f in fences.items() if f]
    if not fenced:
        return {}

    def r(x):
        return round(x, decimals) if decimals is not None else x

    row = df.agg(
        *[
            F.count(F.when((nan_to_null(col(c)) < r(lo)) | (nan_to_null(col(c)) > r(hi)), F.lit(1))).alias(f"__o{i}")
            for i, (c, (lo, hi)) in enumerate(fenced)
        ]
    ).collect()[0]
    return {c: int(row[f"__o{i}"]) for i, (c, _) in enumerate(fenced)}


# ---------------------------------------------------------------- filters / audit


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL."""
    return df.filter(col(column).isNotNull())


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every column is > 0 (NULL fails)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(col(c) > 0, F.lit(False))
    return df.filter(cond)


def filter_allowed(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Keep rows whose lower-cased value is in ``allowed``; the stored value keeps its case."""
    return df.filter(F.coalesce(F.lower(col(column)).isin([a.lower() for a in allowed]), F.lit(False)))


def run_timestamp() -> str:
    """ISO-8601 UTC timestamp string for audit columns."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def add_audit_columns(df: DataFrame, job: str, ts: str | None = None) -> DataFrame:
    """Append ``_clean_ts`` and ``_clean_job``, constant for the run."""
    return df.withColumns({"_clean_ts": F.lit(ts or run_timestamp()), "_clean_job": F.lit(job)})


def union_tagged(parts: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """UNION ALL by name of the parts, each tagged with its key in ``tag_col``."""
    out = None
    for tag, part in parts.items():
        t = part.withColumn(tag_col, F.lit(tag))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def union_evolving(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by name, padding missing columns with NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def fit_median_and_fences(
    df: DataFrame, features: Sequence[str], factor: float = 1.5
) -> tuple[dict[str, float | None], dict[str, tuple[float, float] | None], dict[str, int]]:
    """Exact observed medians, and IQR fences of the columns *after* their NULLs
    are filled with those medians, from one selection of order statistics.

    Filling adds ``m`` copies of the median ``med`` to the ``n`` observed values,
    so the imputed column's ``R``-th smallest value is ``s[R]`` when that is below
    ``med``, else ``s[R - m]`` when that is above ``med``, else ``med`` (``s`` the
    sorted observed values). Medians and quartiles therefore need only the
    observed values' order statistics at a few ranks per column. Returns
    ``(medians, fences, null_counts)``; fences are ``None`` for an IQR of 0 or
    an all-NULL column.
    """
    spark = df.sparkSession
    total, nonnull = column_counts(df.select(*[nan_to_null(col(f)).alias(f) for f in features]))
    wanted = []
    plan = {}
    for f in features:
        n = nonnull[f]
        m = total - n
        if n == 0:
            plan[f] = None
            continue
        r_med = max(1, math.ceil(0.5 * n - 1e-9))
        r1 = min(total, max(1, math.ceil(0.25 * total - 1e-9)))
        r3 = min(total, max(1, math.ceil(0.75 * total - 1e-9)))
        plan[f] = (m, r1, r3)
        wanted += [(f, "med", r_med), (f, "q1", r1), (f, "q1m", r1 - m), (f, "q3", r3), (f, "q3m", r3 - m)]
    medians: dict[str, float | None] = {f: None for f in features}
    fences: dict[str, tuple[float, float] | None] = {f: None for f in features}
    nulls = {f: total - nonnull[f] for f in features}
    if not wanted:
        return medians, fences, nulls
    ranks = spark.createDataFrame(wanted, "feature string, t string, rank long")
    long = unpivot_features(df, [], features)
    got = {(r["feature"], r["t"]): r["value"] for r in order_statistics(long, ["feature"], ranks).collect()}

    def imputed_at(f, name, med):
        a = got.get((f, name))
        b = got.get((f, name + "m"))
        if a is not None and a < med:
            return a
        if b is not None and b > med:
            return b
        return med

    for f in features:
        if plan[f] is None:
            continue
        med = got[(f, "med")]
        medians[f] = med
        q1 = imputed_at(f, "q1", med)
        q3 = imputed_at(f, "q3", med)
        if q3 - q1 != 0:
            iqr = q3 - q1
            fences[f] = (q1 - factor * iqr, q3 + factor * iqr)
    return medians, fences, nulls


def impute_median(
    df: DataFrame, columns: Sequence[str], rel_err: float | None = None
) -> tuple[DataFrame, list[dict]]:
    """Fill each column's NULLs (and NaN) with its observed median; all-NULL columns stay NULL.

    Returns the table and a report row per column with NULLs: column, nulls, median.
    """
    columns = [c for c in columns if c in df.columns]
    nulls = null_counts(df, columns)
    med = fit_median(df, columns, rel_err)
    report = [{"column": c, "nulls": nulls[c], "median": med[c]} for c in columns if nulls[c] > 0]
    return apply_fill(df, {c: med[c] for c in columns if nulls[c] > 0}), report


def clamp_iqr(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5, rel_err: float | None = None
) -> tuple[DataFrame, list[dict]]:
    """Clamp each column to ``[Q1 - f*IQR, Q3 + f*IQR]`` (observed quartiles); IQR 0 leaves it alone.

    NULL stays NULL and no row is dropped. Returns the table and a report row
    per clamped column: column, values clamped, fences (4 decimals).
    """
    from strata.functions.columns import round_half_up

    columns = [c for c in columns if c in df.columns]
    fences = fit_iqr_fences(df, columns, factor, rel_err)
    counts = outside_counts(df, fences)
    report = [
        {"column": c, "values": counts[c], "lower": round_half_up(fences[c][0], 4), "upper": round_half_up(fences[c][1], 4)}
        for c in columns
        if fences.get(c) and counts.get(c, 0) > 0
    ]
    return apply_clamp(df, fences), report

"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (group keys may be NULL).

    Output has one copy of each key column (taken from the left, or from the
    right for rows only the right side has), like ``join(on=keys)``.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    l = left.alias("__l")
    r = right.alias("__r")
    cond = None
    for k in keys:
        c = F.col(f"__l.`{k}`").eqNullSafe(F.col(f"__r.`{k}`"))
        cond = c if cond is None else cond & c
    j = l.join(r, cond, how)
    key_cols = []
    for k in keys:
        if how in ("right", "right_outer", "full", "full_outer", "outer"):
            key_cols.append(F.coalesce(F.col(f"__l.`{k}`"), F.col(f"__r.`{k}`")).alias(k))
        else:
            key_cols.append(F.col(f"__l.`{k}`").alias(k))
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return j
    rest_l = [F.col(f"__l.`{c}`") for c in left.columns if c not in keys]
    rest_r = [F.col(f"__r.`{c}`") for c in right.columns if c not in keys]
    return j.select(*key_cols, *rest_l, *rest_r)

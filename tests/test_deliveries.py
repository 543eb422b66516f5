"""Salvage and ingest of damaged deliveries, on files built here."""

from __future__ import annotations

import io
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans import deliveries
from strata.sources.tables import read_salvaged

GRADE = {"sample_id": [1, 2, 2], "country": [" usa", None, None], "tumor_grade": pa.array([1, 2, 2], pa.int32())}


def parquet(columns) -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


def zeroed(content: bytes) -> bytes:
    """The same file with its data overwritten and its footer whole."""
    footer = int.from_bytes(content[-8:-4], "little") + 8
    return content[:4] + bytes(len(content) - 4 - footer) + content[-footer:]


FILES = {
    "landing/cohort/a/d1/part-0.parquet": parquet(GRADE),
    "landing/cohort/a/d1/part-1.parquet": parquet({"sample_id": [2, 9], "country": [None, "X"], "tumor_grade": [2.0, 1.5], "extra": ["e", "f"]}),
    "landing/cohort/a/d1/part-2.parquet": zeroed(parquet(GRADE)),
    "landing/cohort/a/d1/_part.parquet": parquet(GRADE),
    "landing/cohort/a/d1/_manifest.json": b"{}",
    "landing/cohort/a/d2/part-0.parquet": parquet(GRADE)[:-20],
    "landing/cohort/a/d2/part-1.parquet": b"",
    "landing/cohort/a/d2/part-2.parquet": b"sample_id,country",
    "landing/cohort/a/d3/part-0.parquet": parquet({"sample_id": pa.array([5], pa.int64()), "extra": pa.array([7], pa.int64()), "country": pa.array([None], pa.string())}),
    "landing/cohort/a/d4/part-0.parquet": parquet({"sample_id": pa.array([], pa.int64())}),
    "landing/cohort/b/d0/part-0.parquet": parquet(GRADE),
}


def land(spark, folder, files):
    rows = [(p, datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary").repartition(4).write.parquet(f"{folder}/cohort_deliveries.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return land(spark, tmp_path_factory.mktemp("deliveries"), FILES)


def test_salvage_returns_whole_files_only(spark, lake, tmp_path):
    found = deliveries.read_salvaged_cohort(spark, lake, str(tmp_path))
    assert found.columns == ["path", *deliveries.DELIVERED, "extra"]
    rows = sorted((r.path.split("cohort/")[1], r.sample_id, r.country, r.tumor_grade, r.extra) for r in found.fillna("-").collect())
    assert rows == [
        ("a/d1/part-0.parquet", 1, " usa", 1.0, "-"),
        ("a/d1/part-0.parquet", 2, "-", 2.0, "-"),
        ("a/d1/part-0.parquet", 2, "-", 2.0, "-"),
        ("a/d1/part-1.parquet", 2, "-", 2.0, "e"),
        ("a/d1/part-1.parquet", 9, "X", 1.5, "f"),
        ("a/d3/part-0.parquet", 5, "-", None, "7"),
        ("b/d0/part-0.parquet", 1, " usa", 1.0, "-"),
        ("b/d0/part-0.parquet", 2, "-", 2.0, "-"),
        ("b/d0/part-0.parquet", 2, "-", 2.0, "-"),
    ]
    unread = {r.path.split("cohort/")[1]: r.error for r in spark.read.json(f"{tmp_path}/unread_files").collect()}
    assert sorted(unread) == ["a/d1/part-2.parquet", "a/d2/part-0.parquet", "a/d2/part-1.parquet", "a/d2/part-2.parquet"] and all(unread.values())


def test_salvage_without_a_readable_file_fails_and_is_recorded(spark, tmp_path):
    lake = land(spark, tmp_path / "lake", {"x/y/part-0.parquet": b"no", "x/y/notes.txt": b""})
    with pytest.raises(ValueError, match="none of 1 data files"):
        deliveries.read_salvaged_cohort(spark, lake, str(tmp_path / "out"))
    assert [r.status for r in spark.read.parquet(str(tmp_path / "out/runs")).collect()] == ["FAILED"]


def test_each_delivery_is_ingested_on_its_own(spark, lake, tmp_path):
    found = deliveries.ingest_cohort_deliveries(spark, lake, str(tmp_path)).collect()
    every = sorted(deliveries.REQUIRED)
    lacking = [c for c in every if c != "country"]
    rows = {r.delivery.split("cohort/")[1]: tuple(r)[1:] for r in found}
    bad = "landing/cohort/a"
    assert rows == {
        "a/d1": ("SUCCESS", 3, [f"{bad}/d1/part-2.parquet"], 5, 1, lacking),
        "a/d2": ("FAILED", 3, [f"{bad}/d2/part-{i}.parquet" for i in range(3)], 0, 0, []),
        "a/d3": ("SUCCESS", 1, [], 1, 0, lacking),
        "a/d4": ("SUCCESS", 1, [], 0, 0, every),
        "b/d0": ("SUCCESS", 1, [], 3, 1, lacking),
    }
    runs = {r.detail.split(":")[0].split("cohort/")[1]: (r.status, r.rows_in, r.rows_out) for r in spark.read.parquet(f"{tmp_path}/runs").collect()}
    assert runs["a/d1"] == ("SUCCESS", 5, 4) and runs["a/d2"] == ("FAILED", 0, 0) and len(runs) == 5
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.count() == 7 and set(deliveries.REQUIRED) <= set(table.columns)


def test_schema_drift_passes_over_unreadable_deliveries(spark, lake):
    found = {tuple(x.split("/")[-1] if "/" in (x or "") else x for x in r) for r in deliveries.cohort_schema_drift(spark, lake).collect()}
    assert found == {
        ("d3", "d1", "tumor_grade", "removed", "double", None),
        ("d3", "d1", "extra", "retyped", "string", "bigint"),
        ("d4", "d3", "extra", "removed", "bigint", None),
        ("d4", "d3", "country", "removed", "string", None),
    }


def test_salvage_of_a_folder_leaves_out_files_with_damaged_data(spark, tmp_path):
    for name, content in (("good", parquet(GRADE)), ("zeroed", zeroed(parquet(GRADE))), ("text", b"no parquet"), ("empty", parquet({"sample_id": pa.array([], pa.int64())}))):
        (tmp_path / f"{name}.parquet").write_bytes(content)
    data, unread = read_salvaged(spark, str(tmp_path))
    assert data.count() == 3 and data.columns == list(GRADE)
    assert {r.file.split("/")[-1] for r in unread.collect()} == {"zeroed.parquet", "text.parquet", "empty.parquet"}

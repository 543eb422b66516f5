"""Image files in real folders, landing tables that grow, and totals over restarts. All files are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import shutil

import pytest

from strata.plans import images
from strata.streaming import landing_audit

GIF = b"GIF89a\x07\x00\x09\x00\xf7\x00\x00" + bytes(8)
FILES = {
    "landing/images/benign/a.gif": GIF,
    "landing/images/benign/.hidden.GIF": GIF,
    "landing/images/benign/_part one%20.gif": b"",
    "landing/images/Odd name/sub/b.gif": b"GIF8",
    "landing/images/top.gif": GIF + b"x",
    "landing/images/notes.txt": b"text",
    "landing/images/_note": b"",
}
STATUS = {"a.gif": "valid", ".hidden.GIF": "valid", "_part one%20.gif": "empty", "b.gif": "corrupt", "top.gif": "valid", "notes.txt": "skipped", "_note": "skipped"}


def table(spark, files):
    rows = [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_every_file_of_a_folder_is_ingested(spark, tmp_path):
    for path, content in FILES.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(content)
    (tmp_path / "in/landing/empty folder").mkdir()
    found = {r.path: r for r in images.ingest_image_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert {p: r.status for p, r in found.items()} == {p: STATUS[p.split("/")[-1]] for p in FILES}
    first = found["landing/images/benign/a.gif"]
    assert (first.category, first.size_bytes, first.width, first.height, first.file_hash) == ("benign", 21, 7, 9, hashlib.md5(GIF).hexdigest())
    broken = found["landing/images/Odd name/sub/b.gif"]
    assert (broken.category, broken.size_bytes, broken.width, broken.file_hash) == ("sub", 4, None, None)
    assert found["landing/images/top.gif"].category == "uncategorized"
    assert [tuple(r)[2:5] for r in spark.read.parquet(str(tmp_path / "out/runs")).collect()] == [("SUCCESS", 7, 3)]


def test_a_missing_folder_fails_and_is_recorded(spark, tmp_path):
    with pytest.raises(Exception):
        images.ingest_image_folder(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert [r.status for r in spark.read.parquet(str(tmp_path / "out/runs")).collect()] == ["FAILED"]


def test_a_second_ingest_returns_newly_landed_files(spark, tmp_path):
    source, target = tmp_path / "image_files.parquet", str(tmp_path / "out")
    early = {p: c for p, c in FILES.items() if "benign" in p}
    table(spark, early).write.parquet(str(source))
    assert images.ingest_image_files(spark, str(tmp_path), target).count() == 2
    written = sorted((tmp_path / "out/table").iterdir())
    assert images.ingest_image_files(spark, str(tmp_path), target).count() == 2
    assert sorted((tmp_path / "out/table").iterdir()) == written
    table(spark, {p: c for p, c in FILES.items() if p not in early}).write.mode("append").parquet(str(source))
    assert images.ingest_image_files(spark, str(tmp_path), target).count() == 3
    assert [r.status for r in spark.read.parquet(target + "/runs").orderBy("run_ts", "rows_in").collect()].count("SKIPPED") == 1


def test_running_totals_are_exact_over_restarts(spark, tmp_path):
    source, target = tmp_path / "image_files.parquet", str(tmp_path / "out")
    paths = list(FILES)
    table(spark, {p: FILES[p] for p in paths[:3]}).coalesce(1).write.parquet(str(source))

    def totals():
        return {r.status: r.files for r in landing_audit.image_landing_audit(spark, str(tmp_path), target).collect()}

    assert totals() == {"valid": 2, "empty": 1, "corrupt": 0, "skipped": 0}
    assert totals() == {"valid": 2, "empty": 1, "corrupt": 0, "skipped": 0}
    table(spark, {p: FILES[p] for p in paths[3:]}).coalesce(1).write.mode("append").parquet(str(source))
    # a batch that was planned but not finished before the query broke is counted once
    commits = sorted((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))
    shutil.move(commits[-1], tmp_path / "lost commit")
    for sums in (tmp_path / "out/checkpoint/commits").glob(f".{commits[-1].name}.crc"):
        shutil.move(sums, tmp_path / "lost sum")
    assert totals() == {"valid": 3, "empty": 1, "corrupt": 1, "skipped": 2}

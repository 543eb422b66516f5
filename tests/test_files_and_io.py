"""Round trips through files: readers, writers, CSV records and image headers."""

import datetime as dt
import os
import struct
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from strata.functions.csv_fields import fields
from strata.plans import clinical_csv, cohort, images
from strata.sources import sinks, tables


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_write_snapshot_is_write_once(spark, scratch):
    df = spark.range(3)
    path = os.path.join(scratch, "snap")
    assert sinks.write_snapshot(df, path) is True
    assert sinks.write_snapshot(df, path) is False
    assert sinks.write_snapshot(df, path, force=True) is True
    assert spark.read.parquet(path).count() == 3


def test_write_layer_partitions_and_falls_back(spark, scratch):
    df = spark.createDataFrame([("M", 1.0), ("B", 2.0), ("B", 3.0)], "diagnosis string, v double")
    sinks.write_layer(df, os.path.join(scratch, "p"), partition_by="diagnosis")
    assert {"diagnosis=B", "diagnosis=M"} <= set(os.listdir(os.path.join(scratch, "p")))
    sinks.write_layer(df, os.path.join(scratch, "q"), partition_by="absent")
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == 3


def test_export_csv_expands_arrays(spark, scratch):
    df = spark.createDataFrame([(1, [0.5, 1.5])], "id int, v array<double>")
    sinks.export_csv(df, os.path.join(scratch, "csv"))
    back = spark.read.option("header", True).csv(os.path.join(scratch, "csv"))
    assert back.columns == ["id", "v_1", "v_2"]
    assert back.first().v_2 == "1.5"


def test_read_merged_unions_fragment_schemas(spark, scratch):
    spark.createDataFrame([(1, 10.0)], "id long, a double").write.parquet(os.path.join(scratch, "t", "part=1"))
    spark.createDataFrame([(2, "x")], "id long, b string").write.parquet(os.path.join(scratch, "t", "part=2"))
    df = tables.read_merged(spark, os.path.join(scratch, "t"))
    assert {"id", "a", "b"} <= set(df.columns)
    got = sorted((r.id, r.a, r.b) for r in df.collect())
    assert got == [(1, 10.0, None), (2, None, "x")]


def test_read_salvaged_lists_unreadable_files(spark, scratch):
    base = os.path.join(scratch, "s")
    spark.createDataFrame([(1, 10.0)], "id long, a double").coalesce(1).write.parquet(os.path.join(base, "one"))
    spark.createDataFrame([(2, "x")], "id long, b string").coalesce(1).write.parquet(os.path.join(base, "two"))
    with open(os.path.join(base, "junk.parquet"), "wb") as fh:
        fh.write(b"this is not parquet at all, made up for the test")
    data, unread = tables.read_salvaged(spark, base)
    assert sorted(r.id for r in data.collect()) == [1, 2]
    assert [os.path.basename(r.file) for r in unread.collect()] == ["junk.parquet"]


# ---------------------------------------------------------------- CSV records


def test_fields_quoting(spark):
    df = spark.createDataFrame([('a,"b,""c",,d',), ("x,",), ("",), ('"multi\nline",2',)], "r string")
    got = [r.f for r in df.select(fields(F.col("r")).alias("f")).collect()]
    assert got == [["a", 'b,"c', "", "d"], ["x", ""], [""], ["multi\nline", "2"]]


def _records(rows):
    t = dt.datetime(2025, 1, 1, 0, 0)
    return [("f.csv", t, i + 1, text) for i, text in enumerate(rows)]


def test_quarantine_and_schema_report(spark):
    # made-up export rows for the test: a header, good rows and broken ones
    header = "id,diagnosis,radius_mean,texture_mean,lab_comment"
    rows = [
        header,
        '1,M,12.5,"3.0",ok',
        '2,B,1e-3,,"comment, with comma"',
        '3,B,NaN,4.5,"two\nlines"',
        "4,B,n/a,4.5,bad number",
        "5,B,12.3.4,4.5,bad number",
        "6,M,1.0,2.0",
        "7,M,1.0,2.0,x,extra",
        "8,M,?,2.0,x",
    ]
    df = spark.createDataFrame(_records(rows), "file_name string, landed_at timestamp_ntz, record_no int, record_text string")
    bad = sorted(r.record_no for r in clinical_csv.quarantine_records(df).collect())
    assert bad == [5, 6, 7, 8, 9]
    report = {(r.column_name, r.issue) for r in clinical_csv.csv_schema_report(df).collect()}
    assert ("lab_comment", "extra") in report
    assert ("radius_mean", "mistyped") in report
    assert ("texture_mean", "mistyped") not in report
    assert ("fractal_dimension_worst", "missing") in report


# ---------------------------------------------------------------- image headers


def _png(w, h, depth=8, ctype=2, tail=b"\x00\x00\x00\x05IDATxx"):
    ihdr = struct.pack(">IIBBBBB", w, h, depth, ctype, 0, 0, 0)
    chunk = struct.pack(">I", 13) + b"IHDR" + ihdr + struct.pack(">I", zlib.crc32(b"IHDR" + ihdr))
    return b"\x89PNG\r\n\x1a\n" + chunk + tail


def _gif(w, h):
    return b"GIF89a" + struct.pack("<HH", w, h) + b"\xf7\x00\x00" + b"\x00" * 8


def _bmp(w, h, bpp=24):
    info = struct.pack("<IiiHHIIiiII", 40, w, -h, 1, bpp, 0, 0, 0, 0, 0, 0)
    return b"BM" + struct.pack("<IHHI", 14 + len(info) + 4, 0, 0, 54) + info + b"\x00" * 4


def _jpeg(w, h, comps=3):
    app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    sof = b"\xff\xc0" + struct.pack(">HBHHB", 8 + 3 * comps, 8, h, w, comps) + b"\x01\x11\x00" * comps
    return b"\xff\xd8" + app0 + sof + b"\xff\xda\x00\x02"


def test_describe_files_status_and_headers(spark):
    t = dt.datetime(2025, 1, 1)
    files = [
        ("landing/images/benign/a.png", _png(640, 480)),
        ("landing/images/benign/m_mask.png", _png(10, 20, 1, 0)),
        ("landing/images/Benign/b.PNG", _png(3, 4, 8, 6)),
        ("landing/images/normal/p.png", _png(5, 6, 8, 3)),
        ("landing/images/malignant/c.jpg", _jpeg(300, 200)),
        ("landing/images/malignant/g.jpeg", _jpeg(30, 20, 1)),
        ("landing/images/normal/d.gif", _gif(7, 9)),
        ("landing/images/normal/e.bmp", _bmp(11, 13)),
        ("landing/images/top.png", _png(1, 1, 8, 0)),
        ("landing/images/benign/empty.png", b""),
        ("landing/images/benign/short.png", _png(9, 9)[:20]),
        ("landing/images/benign/junk.png", b"not an image, made up for the test"),
        ("landing/images/benign/notes.txt", b"text"),
        ("landing/images/benign/copy.png", _png(640, 480)),
    ]
    df = spark.createDataFrame([(p, t, len(b), b) for p, b in files], "path string, modification_time timestamp, length long, content binary")
    d = {r.path.rsplit("/", 1)[-1]: r for r in images.describe_files(df).collect()}
    assert (d["a.png"].format, d["a.png"].width, d["a.png"].height, d["a.png"].mode, d["a.png"].channels) == ("PNG", 640, 480, "RGB", 3)
    assert (d["m_mask.png"].mode, d["m_mask.png"].channels, d["m_mask.png"].status) == ("1", 1, "valid")
    assert (d["b.PNG"].mode, d["b.PNG"].channels, d["b.PNG"].category) == ("RGBA", 4, "Benign")
    assert d["p.png"].mode == "P"
    assert (d["c.jpg"].format, d["c.jpg"].width, d["c.jpg"].height, d["c.jpg"].mode) == ("JPEG", 300, 200, "RGB")
    assert (d["g.jpeg"].mode, d["g.jpeg"].channels) == ("L", 1)
    assert (d["d.gif"].format, d["d.gif"].width, d["d.gif"].height, d["d.gif"].mode) == ("GIF", 7, 9, "P")
    assert (d["e.bmp"].format, d["e.bmp"].width, d["e.bmp"].height, d["e.bmp"].mode) == ("BMP", 11, 13, "RGB")
    assert (d["top.png"].category, d["top.png"].mode) == ("uncategorized", "L")
    assert d["empty.png"].status == "empty" and d["empty.png"].file_hash is None
    assert d["short.png"].status == "corrupt"
    assert d["junk.png"].status == "corrupt"
    assert d["notes.txt"].status == "skipped"
    import hashlib

    assert d["a.png"].file_hash == hashlib.md5(_png(640, 480)).hexdigest()

    audit = {(r.measure, r.category): r.files for r in images.file_audit(images.describe_files(df)).collect()}
    assert audit[("empty", None)] == 1 and audit[("corrupt", None)] == 2 and audit[("skipped", None)] == 1
    assert audit[("errors", None)] == 3
    assert audit[("valid", "benign")] == 3
    assert audit[("unknown_category", "Benign")] == 1 and audit[("unknown_category", "uncategorized")] == 1
    assert ("unknown_category", "benign") not in audit

    meta = images.image_metadata(df)
    pairs = [tuple(r) for r in images.duplicate_pairs(meta, "file_hash", "path").collect()]
    assert pairs == [("landing/images/benign/copy.png", "landing/images/benign/a.png", hashlib.md5(_png(640, 480)).hexdigest())]
    prof = images.dimension_profile(meta).first()
    assert prof.formats == ["BMP", "GIF", "JPEG", "PNG"] and prof.channels == [1, 3, 4]


def test_scan_files_reads_a_folder(spark, scratch):
    root = os.path.join(scratch, "landing", "images", "benign")
    os.makedirs(root)
    with open(os.path.join(root, "x.png"), "wb") as fh:
        fh.write(_png(2, 3))
    df = images.scan_files(spark, os.path.join(scratch, "landing", "images"))
    assert df.columns == ["path", "modification_time", "length", "content"]
    assert df.count() == 1


def test_read_csv_quarantines_malformed_rows(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    # made-up export for the test: one short row, one long row, one bad number, one quoted newline
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,diagnosis,radius_mean\n1,M,12.5\n2,B\n3,B,1.0,9\n4,M,abc\n5,B,"7.5"\n6,"B\nnote",3.0\n')
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from strata.sources.csv import quarantine_corrupt, read_csv

    schema = StructType([StructField("id", LongType()), StructField("diagnosis", StringType()), StructField("radius_mean", DoubleType())])
    good, bad = quarantine_corrupt(read_csv(spark, path, schema))
    assert sorted(r.id for r in good.collect()) == [1, 5, 6]
    assert bad.count() == 3


def test_read_csv_rejects_missing_input(spark, scratch):
    from strata.sources.csv import read_csv

    with pytest.raises(Exception):
        read_csv(spark, os.path.join(scratch, "absent.csv")).collect()


def test_typed_records_read_each_file_by_its_header(spark):
    t = dt.datetime(2025, 1, 1)
    # made-up records for the test: two files with different column orders
    rows = [
        ("a.csv", t, 1, "id,diagnosis,radius_mean"),
        ("a.csv", t, 2, "1,M,12.5"),
        ("a.csv", t, 3, "2,B,bad"),
        ("b.csv", t, 1, "diagnosis,id,radius_mean,note"),
        ("b.csv", t, 2, 'B,3,,"x,y"'),
        ("b.csv", t, 3, "M,4,NaN,z"),
    ]
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, record_no int, record_text string")
    typed, bad = clinical_csv.typed_records(df, ["radius_mean"])
    got = sorted((r.id, r.diagnosis, r.radius_mean, r.note) for r in typed.collect())
    assert got == [(1, "M", 12.5, None), (3, "B", None, "x,y"), (4, "M", None, "z")]
    assert [r.record_no for r in bad.collect()] == [3]


def test_validate_cohort_falls_back_to_salvage(spark, scratch):
    from strata.plans import cohort

    lake = os.path.join(scratch, "lake")
    table = os.path.join(lake, "cohort_profiles.parquet")
    spark.createDataFrame([(1, "USA", 50.0), (2, "UK", 130.0)], "sample_id long, country string, age_at_diagnosis double").coalesce(1).write.parquet(os.path.join(table, "a"))
    with open(os.path.join(table, "broken.parquet"), "wb") as fh:
        fh.write(b"PAR1 damaged fragment, made up for the test")
    checks = {(r.check, r.column_name): r.value for r in cohort.validate_cohort_parquet(spark, lake, target=os.path.join(scratch, "out")).collect()}
    assert checks[("rows_read", None)] == 2
    assert checks[("range_violations", "age_at_diagnosis")] == 1
    assert checks[("missing_column", "batch")] == 1
    unread = spark.read.json(os.path.join(scratch, "out", "unread_files")).collect()
    assert [os.path.basename(r.file) for r in unread] == ["broken.parquet"]


def test_release_scratch_removes_only_own_tables(spark):
    from strata.session import materialize, release_scratch

    kept = materialize(spark.range(5), "kept")
    assert kept.count() == 5
    assert release_scratch(spark) >= 1
    assert release_scratch(spark) == 0


def test_layer_is_current_follows_source_changes(spark, scratch):
    import time

    src = os.path.join(scratch, "src.parquet")
    layer = os.path.join(scratch, "layer")
    spark.range(3).write.parquet(src)
    assert sinks.layer_is_current(spark, layer, src) is False
    time.sleep(1.1)
    spark.range(2).write.parquet(layer)
    assert sinks.layer_is_current(spark, layer, src) is True
    time.sleep(1.1)
    spark.range(4).write.mode("overwrite").parquet(src)
    assert sinks.layer_is_current(spark, layer, src) is False


def test_late_cohort_columns_survive_and_failures_are_recorded(spark, small, scratch):
    table = os.path.join(scratch, "in", os.path.basename(tables.table_path("", cohort.TABLE)))
    first = spark.read.parquet(tables.table_path(small, cohort.TABLE)).limit(40)
    first.write.parquet(table + "/delivery=1")
    first.withColumn("late_marker", F.lit(1.5)).write.parquet(table + "/delivery=2")
    found = cohort.cleanse_cohort(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    assert found.where("late_marker = 1.5").count() > 0
    with pytest.raises(Exception):
        cohort.cleanse_cohort(spark, os.path.join(scratch, "absent"), os.path.join(scratch, "failed"))
    assert [r.status for r in spark.read.parquet(os.path.join(scratch, "failed", "runs")).collect()] == ["FAILED"]

"""CSV files with records over several lines, read in small blocks. All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from strata.plans import clinical_csv
from strata.sources.csv_records import read_csv_records

FILES = {
    "plain": ("id,note\n1,a\n\n  \n2,b\n", ["id,note", "1,a", "2,b"]),
    "quoted": ('id,note\n1,"two\n\nlines, ""x""\n"\n2,"b"\n', ["id,note", '1,"two\n\nlines, ""x""\n"', '2,"b"']),
    "long": ("id,note\n" + '7,"' + "word\n" * 400 + '"\n8,z', ["id,note", '7,"' + "word\n" * 400 + '"', "8,z"]),
    "open": ('id,note\n1,"never\nclosed\n2,b\n', ["id,note", '1,"never', "closed", "2,b"]),
    "header": ("id,note", ["id,note"]),
    "many": ("id\n" + "".join(f"{i}\n" for i in range(900)), ["id", *map(str, range(900))]),
}


@pytest.fixture(params=["134217728", "64"], ids=["one block", "small blocks"])
def block_bytes(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, request.param)
    yield int(request.param)
    for n, value in before.items():
        spark.conf.set(n, value)


def test_records_are_put_together_over_blocks(spark, tmp_path, block_bytes):
    for name, (text, _) in FILES.items():
        (tmp_path / f"copy={name}").mkdir()
        (tmp_path / f"copy={name}" / "export.csv").write_text(text)
    found = read_csv_records(spark, str(tmp_path), StructType([StructField("copy", StringType())]))
    rows = sorted((r.copy, r.record_no, r.record_text) for r in found.collect())
    assert rows == sorted((name, i + 1, r) for name, (_, records) in FILES.items() for i, r in enumerate(records))


def test_each_copy_is_reconciled(spark, tmp_path):
    early, late = dt.datetime(2026, 1, 1, 12, 30), dt.datetime(2026, 1, 2, 0, 0, 0, 5)
    exports = {
        ("drops/a.csv", early): 'id,diagnosis,radius_mean\n 5 ,M,1.5\n5,"M\n",2\n6,B,n/a\n7,B\nx,M,1\n',
        ("drops/a.csv", late): "radius_mean,diagnosis,id\n1.5,M,005\n2,B,8\n",
        ("drops/b.csv", early): "diagnosis,radius_mean\nM,1\n",
        ("drops/c.csv", early): "id,diagnosis\n",
    }
    for (name, landed), text in exports.items():
        folder = tmp_path / "in" / f"file_name={name.replace('/', '%2F')}" / f"landed_at={str(landed).replace(':', '%3A')}"
        folder.mkdir(parents=True)
        (folder / "export.csv").write_text(text)
    found = clinical_csv.load_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == {
        ("drops/a.csv", early): (5, 2, 1),
        ("drops/a.csv", late): (2, 0, 2),
        ("drops/b.csv", early): (1, 0, 0),
        ("drops/c.csv", early): (0, 0, 0),
    }
    assert {r.record_text for r in spark.read.json(str(tmp_path / "out/quarantine")).collect()} == {"6,B,n/a", "7,B"}
    assert [tuple(r)[2:5] for r in spark.read.parquet(str(tmp_path / "out/runs")).collect()] == [("SUCCESS", 8, 6)]


def test_a_missing_folder_is_recorded(spark, tmp_path):
    with pytest.raises(Exception):
        clinical_csv.load_csv_exports(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert [r.status for r in spark.read.parquet(str(tmp_path / "out/runs")).collect()] == ["FAILED"]


def test_a_later_correction_replaces_the_earlier_record(spark, tmp_path):
    header = "id,diagnosis,radius_mean"
    rows = [
        ("b.csv", dt.datetime(2026, 1, 5), 1, header),
        ("b.csv", dt.datetime(2026, 1, 5), 2, "5,M,9.5"),
        ("b.csv", dt.datetime(2026, 1, 5), 3, "5,M,9.75"),
        ("a.csv", dt.datetime(2026, 1, 1), 1, header),
        ("a.csv", dt.datetime(2026, 1, 1), 2, "5,M,1.5"),
        ("a.csv", dt.datetime(2026, 1, 1), 3, "6,B,2.5"),
        ("a.csv", dt.datetime(2026, 1, 1), 4, ",B,3.5"),
        ("a.csv", dt.datetime(2026, 1, 1), 5, ",B,3.5"),
    ]
    table = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, record_no int, record_text string")
    table.write.parquet(str(tmp_path / "biopsy_csv_records.parquet"))
    found = clinical_csv.ingest_clinical_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert {(r.id, r.radius_mean) for r in found.collect()} == {(5, 9.75), (6, 2.5), (None, 3.5)} and found.count() == 3


def test_diagnosis_history_of_specimens(spark, tmp_path):
    day = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    header = "id,diagnosis,radius_mean"
    copies = {
        ("a.csv", day[0]): [header, "1,M,1", "2,b ,1", "3,?,1", "4,M,n/a", " 5 ,M,1", "5,B,1"],
        ("b.csv", day[1]): ["diagnosis,id,radius_mean", "B,1,1", "B,2,2"],
        ("a.csv", day[2]): [header, "1,M,1", "2,M,1"],
        ("c.csv", day[3]): [header, "1,M,1", "2,M,7"],
        ("b.csv", day[3]): [header, "1,B,9"],
    }
    rows = [(name, at, i + 1, text) for (name, at), texts in copies.items() for i, text in enumerate(texts)]
    records = spark.createDataFrame(rows + rows[:3], "file_name string, landed_at timestamp_ntz, record_no int, record_text string")
    records.write.parquet(str(tmp_path / "biopsy_csv_records.parquet"))
    found = clinical_csv.specimen_diagnosis_history(spark, str(tmp_path)).orderBy("id", "valid_from")
    assert [tuple(r) for r in found.collect()] == [
        (1, "M", day[0], day[1], "a.csv"),
        (1, "B", day[1], day[3], "b.csv"),
        (1, "M", day[3], None, "c.csv"),
        (2, "B", day[0], day[2], "a.csv"),
        (2, "M", day[2], None, "a.csv"),
        (5, "B", day[0], None, "a.csv"),
    ]

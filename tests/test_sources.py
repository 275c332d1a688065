"""Text readers: round trips through files this test writes, with awkward fields."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from tessera.sources.text import csv_delimited, csv_infer, csv_typed, read_typed_csv


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_infer_reads_path_with_spaces(spark, tmp_path):
    path = _write(str(tmp_path / "Wholesale customers data" / "part.csv"), "id,Fresh,name\n1,10,a\n2,,b\n")
    df = csv_infer(spark, str(tmp_path / "Wholesale customers data"))
    assert df.columns == ["id", "Fresh", "name"]
    assert sorted((r.id, r.Fresh) for r in df.collect()) == [(1, 10), (2, None)]
    assert os.path.exists(path)


def test_semicolon_quotes_and_spaces(spark, tmp_path):
    # A made-up export with awkward quoting, padding and a line break inside a field.
    text = 'id;y;notes\n1;" no";"a;b"\n2;YES;"say ""hi""\nsecond line"\n3;;\n'
    _write(str(tmp_path / "bank" / "p.csv"), text)
    df = csv_delimited(spark, str(tmp_path / "bank"), sep=";", multi_line=True)
    rows = {r.id: r for r in df.collect()}
    assert rows[1].y == " no" and rows[1].notes == "a;b"
    assert rows[2].y == "YES" and rows[2].notes == 'say "hi"\nsecond line'
    assert rows[3].y is None


def test_typed_binds_by_position_and_nulls_bad_numbers(spark, tmp_path):
    # Made-up rows with an unparsable number on purpose.
    _write(str(tmp_path / "f" / "p.csv"), "A,B,C\n1,n/a,x\n2,NaN,y\n3,2.5,\n")
    schema = StructType(
        [StructField("id", LongType()), StructField("v", DoubleType()), StructField("s", StringType())]
    )
    rows = {r.id: r for r in csv_typed(spark, str(tmp_path / "f"), schema).collect()}
    assert len(rows) == 3
    assert rows[1].v is None and rows[1].s == "x"
    assert rows[2].v != rows[2].v
    assert rows[3].v == 2.5


def test_headerless_file_loses_first_record_with_header(spark, tmp_path):
    _write(str(tmp_path / "h" / "p.csv"), "1,2.0,a\n2,3.0,b\n")
    schema = StructType(
        [StructField("id", LongType()), StructField("v", DoubleType()), StructField("s", StringType())]
    )
    assert csv_typed(spark, str(tmp_path / "h"), schema, header=True).count() == 1
    assert csv_typed(spark, str(tmp_path / "h"), schema, header=False).count() == 2


def test_read_typed_widens(spark, tmp_path):
    _write(str(tmp_path / "w" / "p.csv"), "id,Volume\n1,5\n2,7\n")
    schema = StructType([StructField("id", LongType()), StructField("Volume", LongType())])
    df = read_typed_csv(spark, str(tmp_path / "w"), schema)
    assert [f.dataType for f in df.schema] == [LongType(), LongType()]


def test_csv_keeps_wall_clock_times_that_a_time_zone_skips(spark, tmp_path):
    schema = StructType([StructField("id", LongType()), StructField("at", TimestampNTZType())])
    rows = [(1, dt.datetime(2019, 3, 10, 2, 30)), (2, dt.datetime(2019, 11, 3, 1, 30))]
    path = str(tmp_path / "times")
    spark.createDataFrame(rows, schema).write.csv(path, header=True)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(tuple(r) for r in read_typed_csv(spark, path, schema).collect()) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_declared_text_that_looks_like_a_number_stays_text(spark, tmp_path):
    _write(str(tmp_path / "codes" / "p.csv"), "id,code\n1,007\n2,1E5\n3,\n4,1.50\n")
    schema = StructType([StructField("id", LongType()), StructField("code", StringType())])
    rows = read_typed_csv(spark, str(tmp_path / "codes"), schema).collect()
    assert sorted(map(tuple, rows)) == [(1, "007"), (2, "1E5"), (3, None), (4, "1.50")]

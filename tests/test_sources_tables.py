"""Readers, catalog helpers, versioned tables and upserts, on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from galecast.sources import readers
from galecast.tables import catalog
from galecast.tables.merge import DuplicateSourceKey, export_csv, merge_upsert, read_exported_csv


def test_csv_raw_keeps_text_and_inferred_guesses(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('postal_code,temperature_avg,phrase\n00501,71.5,"Rain, heavy"\n10001,x,Sun\n')
    raw = readers.read_csv_raw(spark, str(path))
    assert [f.dataType.simpleString() for f in raw.schema.fields] == ["string"] * 3
    assert sorted(r["postal_code"] for r in raw.collect()) == ["00501", "10001"]
    inferred = readers.read_csv_inferred(spark, str(path))
    assert inferred.schema["postal_code"].dataType.simpleString() == "int"


def test_binary_files_with_glob(spark, tmp_path):
    (tmp_path / "a.pdf").write_bytes(b"%PDF-1.4")
    (tmp_path / "b.txt").write_bytes(b"note")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "c.pdf").write_bytes(b"%PDF-1.7")
    (tmp_path / "sub" / "d.PDF").write_bytes(b"%PDF-1.7")
    rows = readers.read_binary_files(spark, str(tmp_path), "*.pdf").collect()
    assert sorted(r["path"].rsplit("/", 1)[1] for r in rows) == ["a.pdf", "c.pdf"]


def test_catalog_table_view_and_parameter_filter(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS galecast_test")
    made = catalog.create_table_as(
        spark, "galecast_test.stations", "SELECT * FROM VALUES ('NQI', 1), ('ABC', 2), ('x''y', 3) AS t(code, n)"
    )
    assert made.count() == 3
    assert readers.read_table(spark, "stations", schema="galecast_test").count() == 3
    got = catalog.filter_by_parameter(spark, "galecast_test.stations", "code", "x'y").collect()
    assert [r["n"] for r in got] == [3]
    view = catalog.stored_view(spark, "galecast_test.big_n", "SELECT * FROM galecast_test.stations WHERE n > 1")
    assert view.count() == 2
    spark.sql("INSERT INTO galecast_test.stations VALUES ('NEW', 9)")
    assert spark.table("galecast_test.big_n").count() == 3


def test_current_user_filter(spark):
    me = spark.sparkContext.sparkUser()
    df = spark.createDataFrame([(me, 1), ("someone@else", 2)], "member string, n int")
    assert [r["n"] for r in catalog.filter_current_user(df).collect()] == [1]


def test_merge_upsert_rules(spark):
    target = spark.createDataFrame(
        [("A", 1, 1.0, 1.0), ("B", 1, 2.0, 2.0), (None, 1, 3.0, 3.0)], "station_code string, month int, x double, y double"
    )
    source = spark.createDataFrame(
        [("A", 1, None, 9.0, 5.0), ("C", 2, 4.0, 4.0, 5.0), (None, 1, 8.0, 8.0, 5.0)],
        "station_code string, month long, x double, y double, extra double",
    )
    out = sorted(merge_upsert(target, source, ["station_code", "month"], ["x", "y"]).collect(), key=str)
    assert [tuple(r) for r in out] == sorted(
        [("A", 1, None, 9.0), ("B", 1, 2.0, 2.0), (None, 1, 3.0, 3.0), ("C", 2, 4.0, 4.0)], key=str
    )
    dup = spark.createDataFrame([("A", 1, 1.0, 1.0), ("A", 1, 2.0, 2.0)], "station_code string, month int, x double, y double")
    with pytest.raises(DuplicateSourceKey):
        merge_upsert(target, dup, ["station_code", "month"], ["x", "y"])


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([("A", 1, 1.0), ("B", 2, 2.0)], "k string, m int, x double")
    source = spark.createDataFrame([("A", 1, 5.0), ("Z", 3, 6.0)], "k string, m int, x double")
    once = merge_upsert(target, source, ["k", "m"], ["x"])
    twice = merge_upsert(once, source, ["k", "m"], ["x"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up rows for the test: a comma, a quote, a line break, nulls and awkward doubles.
    df = spark.createDataFrame(
        [("A,1", 1, 0.1 + 0.2, None, 1e-300), ('q"uote', 2, None, -0.0, 123456789.123456789), ("line\nbreak", 3, 1.0, 2.0, 3.0), (" padded ", 5, 2.0, 2.0, 2.0)],
        "station_code string, month int, avg_temperature double, avg_wind_speed double, avg_rain_lwe double",
    )
    folder = str(tmp_path / "csv")
    export_csv(df, folder)
    back = read_exported_csv(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with open(next((tmp_path / "csv").glob("part-*.csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "station_code,month,avg_temperature,avg_wind_speed,avg_rain_lwe"


def test_folder_readers(spark, tmp_path):
    from tests.test_files import HEADER, _pdf, _xlsx

    (tmp_path / "w.xlsx").write_bytes(_xlsx([HEADER, ["03000", "2023-04-20", 50.0, 3.0, "Rain"]]))
    (tmp_path / "r.pdf").write_bytes(_pdf(["Line one", "Line two"]))
    rows = readers.read_workbooks(spark, str(tmp_path)).collect()
    assert [(r["row_number"], r["postal_code"], r["date"]) for r in rows] == [(2, "03000", dt.date(2023, 4, 20))]
    docs = readers.read_documents(spark, str(tmp_path)).selectExpr("path", "to_json(parsed) j").collect()
    pdf = [r["j"] for r in docs if r["path"].endswith("r.pdf")][0]
    assert "Line one" in pdf and "Line two" in pdf


def test_structure_helpers(spark):
    from pyspark.sql import functions as F

    from galecast.functions.structure import flatten_struct, map_elements, variant_field

    df = spark.createDataFrame([(1,)], "k int").select(
        "k",
        F.struct(F.lit("a").alias("x"), F.lit(2).alias("y")).alias("s"),
        F.parse_json(F.lit('{"d": {"e": [{"c": "one"}, {"c": null}, {"c": "two"}]}}')).alias("v"),
    )
    flat = flatten_struct(df, "s")
    assert flat.columns == ["k", "v", "x", "y"]
    items = variant_field("v", "$.d.e", "array<variant>")
    texts = map_elements(items, lambda x: F.try_variant_get(x, "$.c", "string"))
    assert df.select(F.concat_ws("|", texts).alias("t")).collect()[0]["t"] == "one|two"

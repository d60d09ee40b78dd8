import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshore.functions import columns as C
from lakeshore.functions import udf
from lakeshore.sources import catalog, connectors, files
from lakeshore.streaming import core


def test_string_and_number_functions(spark):
    # made-up values: a URL with a query, a percent text, a product name
    df = spark.createDataFrame([("https://h.example/a/b/photo.png?x=1#top", "-0.42%", "Apple iPhone 14 Pro")],
                               "url string, pct string, name string")
    r = df.select(C.last_path_segment("url").alias("tail"), C.strip_percent("pct").alias("p"),
                  C.py_slice("name", 6, 15).alias("model"),
                  C.extract_named("url", r"https://([^/]+)/(\w+)", ["host", "first"]).alias("g"),
                  C.round_half_up(F.lit(2.5)).alias("up"), C.round_half_even(F.lit(2.5)).alias("even"),
                  C.safe_ratio(F.lit(1), F.lit(0)).alias("ratio")).first()
    assert (r.tail, r.p, r.model) == ("photo.png", -0.42, "iPhone 14")
    assert (r.g.host, r.g.first, r.up, r.even, r.ratio) == ("h.example", "a", 3.0, 2.0, None)


def test_date_functions(spark):
    df = spark.createDataFrame([("2020-02-29 10:30:00", "2000-03-01", "a/11/2000")], "t string, born string, bad string") \
        .select(F.col("t").cast("timestamp").alias("t"), F.col("born").cast("date").alias("born"), "bad")
    parts = C.date_parts("t")
    r = df.select(*[v.alias(k) for k, v in parts.items()], C.date_key("t").alias("key"),
                  C.years_between("born", F.lit("2025-02-28").cast("date")).alias("done"),
                  C.years_between("born", F.lit("2025-02-28").cast("date"), completed=False).alias("cal"),
                  C.parse_date("bad", "MM/dd/yyyy").alias("coerced"),
                  C.clock_micros("t").alias("clock")).first()
    assert (r.weekday, r.day_name, r.is_leap_year, r.iso_week, r.key) == (5, "Saturday", True, 9, 20200229)
    assert (r.done, r.cal, r.coerced) == (24, 25, None)
    assert r.clock == (10 * 3600 + 30 * 60) * 1_000_000


def test_arrays_maps_json(spark):
    df = spark.createDataFrame([([1, 2], {"a": (1, "x")}, '{"job": {"title": "dev"}, "langs": [{"l": "en"}, {"l": "fr"}], "n": []}')],
                               "arr array<int>, m map<string, struct<n:int, s:string>>, doc string")
    assert df.select(C.safe_get("arr", 5)).first()[0] is None
    rows = C.map_of_records_to_rows(df.select("m"), "m").collect()
    assert [(r.key, r.n, r.s) for r in rows] == [("a", 1, "x")]
    assert df.select(C.json_path("doc", "$.job.title", "string")).first()[0] == "dev"
    assert df.select(C.json_path("doc", "$.langs[1].l", "string")).first()[0] == "fr"
    flat = C.json_flatten(df.select("doc"), "doc", "$.langs", "struct<l:string>")
    assert [r.value.l for r in flat.collect()] == ["en", "fr"]
    assert C.json_flatten(df.select("doc"), "doc", "$.n", "int").count() == 0
    assert [round(r.value, 2) for r in C.linspace(spark, 0.0, 1.0, 5).collect()] == [0.0, 0.25, 0.5, 0.75, 1.0]


def test_udf_surface(spark):
    cube = udf.vectorized(lambda s: s ** 3, "long")
    df = spark.range(4)
    assert [r[0] for r in df.select(cube("id")).orderBy(1).collect()] == [0, 1, 8, 27]
    doubled = udf.map_partitions(df, lambda b: pd.DataFrame({"v": b["id"] * 2}), "v long")
    assert sorted(r.v for r in doubled.collect()) == [0, 2, 4, 6]
    total = udf.grouped_reducer(lambda s: int(s.sum()), "long")
    assert spark.range(1, 21).agg(total("id")).first()[0] == 210
    udf.sql_function(spark, "mask_phone", "p STRING", "STRING", "'##-###-##'")
    assert df.select(udf.call("mask_phone", F.lit("123"))).first()[0] == "##-###-##"


def test_catalog_and_copy_into(spark, tmp_path):
    t = catalog.save_table(spark.range(3).withColumn("k", F.col("id") % 2), "nums", str(tmp_path / "nums"),
                           partition_by=("k",))
    assert t.count() == 3 and catalog.partitions(spark, "nums").count() == 2
    catalog.register_view(spark.range(2), "two")
    assert spark.sql("SELECT count(*) FROM two").first()[0] == 2
    land = tmp_path / "stage"
    land.mkdir()
    # made-up order detail files; only matching names are loaded
    (land / "orders_1.csv").write_text("ORDER_ID,AMOUNT\nA1,10\nA2,NULL\n")
    (land / "other.csv").write_text("ORDER_ID,AMOUNT\nZ9,1\n")
    got = files.copy_into(spark, str(land), "ORDER_ID string, AMOUNT string", pattern="orders_.*[.]csv$")
    assert sorted((r.ORDER_ID, r.AMOUNT) for r in got.collect()) == [("A1", "10"), ("A2", None)]


def test_message_codec_and_connector_gate(spark, tmp_path):
    rows = spark.createDataFrame([("u1", 3, 2.5)], "user string, items int, amount double")
    msgs = core.encode_messages(rows, "user").union(
        spark.createDataFrame([(b"u2", b'{"items": 1')], "key binary, value binary"))
    good, bad = core.decode_messages(msgs, "user string, items int, amount double")
    assert [(r.key, r.items, r.amount) for r in good.collect()] == [("u1", 3, 2.5)]
    assert [r.raw_value for r in bad.collect()] == ['{"items": 1']
    with pytest.raises(connectors.ConnectorUnavailable):
        connectors.write_avro(spark.range(1), str(tmp_path / "avro"))
    assert connectors.format_available(spark, "parquet", str(tmp_path))

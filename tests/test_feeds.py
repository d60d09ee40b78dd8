import datetime as dt
import os

from pyspark.sql import functions as F

from lakeshore.plans import feeds


def test_weather(spark):
    # made-up observations
    rows = [("2024-01-03 00:00:00", "Snow", -3.0, 30.0, 25.0), ("2024-01-20 00:00:00", "Clear", 1.0, 10.0, 25.0),
            ("2024-02-01 00:00:00", "Snow Showers", 5.0, 25.0, 10.0)]
    obs = spark.createDataFrame(rows, "t string, Weather string, `Temp (C)` double, "
                                      "`Wind Spd (km/h)` double, `Visibility (km)` double") \
        .withColumn("Date/Time", F.col("t").cast("timestamp")).drop("t")
    means = {r.month: r for r in feeds.weather_monthly_means(obs).collect()}
    assert means[1]["Temp (C)"] == -1.0 and means[2]["Wind Spd (km/h)"] == 25.0
    assert feeds.weather_snow(obs).count() == 2
    assert feeds.weather_high_wind(obs).count() == 1


def test_pageviews_last_line_and_absent(spark, tmp_path):
    path = tmp_path / "pageviews.txt"
    # made-up page-view lines; 'Alpha' repeats and its last line wins
    path.write_text("en Alpha 5 0\nen Beta 7 0\nde Alpha 99 0\nen Alpha 9 0\n")
    lines = feeds.read_pageview_lines(spark, str(path))
    got = {r.page: r.views for r in feeds.pageview_counts(lines, ["Alpha", "Beta", "Gamma"]).collect()}
    assert got == {"Alpha": 9, "Beta": 7, "Gamma": 0}


def test_listings_clean_export(spark, tmp_path):
    src = tmp_path / "listings.csv"
    header = feeds.LISTING_SCHEMA.replace(" string", "")
    # made-up listings: a multi-line quoted name and blank fields
    src.write_text(header + "\n"
                   '1,"Loft\nwith ""view""",7000000000,Ann,,  ,40.71234567,-73.9,Room,"$1,200.50",2,3,2024-01-02,0.5,1,200,1,\n'
                   "2,Flat,8,Bo,Q,Park,40.8,-73.8,Home,,1,0,,,1,10,0,LIC\n")
    out = feeds.listings_clean_export(spark, str(src), str(tmp_path / "out"), n_files=2)
    rows = {r.id: r for r in out.collect()}
    assert rows[1].name == 'Loft\nwith "view"' and rows[1].neighbourhood is None
    assert rows[1].neighbourhood_group is None and str(rows[1].last_review) == "2024-01-02"
    assert rows[2].price is None and rows[2].license == "LIC"
    assert (rows[1].host_id, rows[1].latitude, str(rows[1].price)) == (7000000000, 40.71234567, "1200.50")
    assert len([f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]) == 2


def test_coin_snapshots_append(spark, tmp_path):
    raw = spark.createDataFrame([("btc", "btc", "Bitcoin", 1.0, 2.0, 3.0, None, "x")],
                                "id string, symbol string, name string, current_price double, "
                                "market_cap double, total_volume double, last_updated timestamp, image string")
    table = str(tmp_path / "snaps")
    first = feeds.append_coin_snapshot(raw, table, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    feeds.append_coin_snapshot(raw, table, dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc))
    assert first.count() == 1 and "image" not in first.columns
    assert spark.read.parquet(table).count() == 2


def test_station_feeds_and_cutover(spark):
    payload = '{"data": {"stations": [{"id": "a", "free_bikes": 3}, {"id": "b", "empty_slots": 1}]}}'
    feeds_df = spark.createDataFrame([("net", payload), ("net2", '{"data": {"stations": []}}')],
                                     "feed string, payload string")
    msgs = feeds.flatten_station_feeds(feeds_df).collect()
    assert sorted(m.key for m in msgs) == ["a", "b"] and '"free_bikes":3' in msgs[0].value
    old = spark.createDataFrame([(1, "2024-01-01 00:00:00"), (2, "2024-01-20 00:00:00")], "id int, t string") \
        .withColumn("t", F.col("t").cast("timestamp"))
    new = old.withColumn("extra", F.lit("n"))
    got = sorted((r.id, r.source) for r in feeds.cutover_union(old, new, "t", "2024-01-15 00:00:00").collect())
    assert got == [(1, "old"), (2, "new")]


def test_numbered_lines_need_no_file_order(spark, tmp_path):
    (tmp_path / "a").write_text("en Home 7 2\n")
    (tmp_path / "b").write_text("en Home 5 1\n")
    for names in ("a", "b"), ("b", "a"):
        lines = [feeds.read_pageview_lines(spark, str(tmp_path / n), numbered=True) for n in names]
        assert feeds.pageview_counts(lines[0].union(lines[1]), ["Home"]).first().views == 7


def test_inventory_marks_ready_folders(spark, tmp_path):
    for d, marker in [("day=1", True), ("day=2", False)]:
        folder = tmp_path / d
        folder.mkdir()
        (folder / "part-0.csv").write_text("a,b\n1,2\n")  # made-up landed file
        if marker:
            (folder / "SUCCESS").write_text("closed\n")
    inv = {r.folder.rsplit("/", 1)[-1]: r for r in feeds.file_inventory(spark, str(tmp_path)).collect()}
    assert inv["day=1"].ready and not inv["day=2"].ready
    assert inv["day=1"].data_files == 1 and inv["day=1"].bytes == 8

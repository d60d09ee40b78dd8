from pyspark.sql import functions as F

from lakeshore.plans import aqi, playlists

from .conftest import assert_same_rows


def test_enrich_stream(spark, sf001):
    assert_same_rows(aqi.aqi_enrich_stream(spark, sf001), sf001, aqi.ENRICH_SQL)


def test_counts(spark, sf001):
    assert_same_rows(aqi.aqi_minute_counts(spark, sf001), sf001, aqi.MINUTE_COUNTS_SQL)
    assert_same_rows(aqi.aqi_latest_window_counts(spark, sf001), sf001, aqi.LATEST_WINDOW_COUNTS_SQL)
    assert_same_rows(aqi.aqi_ingest_rate_by_5min(spark, sf001), sf001, aqi.INGEST_RATE_SQL)
    assert_same_rows(aqi.aqi_delivery_batch_summary(spark, sf001), sf001, aqi.DELIVERY_BATCHES_SQL)


def test_each_minute_is_counted_once_across_restarts(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))

    def counted(*times):
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("arrival_time"))
        rows.coalesce(1).write.mode("append").parquet(landing)
        found = aqi.stream_minute_counts(spark.readStream.schema(rows.schema).parquet(landing), sink, checkpoint)
        return sorted((r.window_start.strftime("%H:%M"), r.record_count) for r in found.collect())

    assert counted("2024-04-01 00:01:10", "2024-04-01 00:00:05", "2024-04-01 00:00:05") == [("00:00", 2), ("00:01", 1)]
    assert counted("2024-04-01 00:01:50", "2024-04-01 00:05:00") == [("00:00", 2), ("00:01", 2), ("00:05", 1)]
    assert counted() == [("00:00", 2), ("00:01", 2), ("00:05", 1)]
    assert sorted(r.record_count for r in spark.read.parquet(sink).collect()) == [2, 2]  # closed windows only


def test_batch_summary_handler_records_zero(spark, tmp_path):
    handler = aqi.record_batch_summary(str(tmp_path / "summary"))
    handler(spark.range(3), 0)
    handler(spark.range(0), 1)
    handler(spark.range(3), 0)  # a replay
    got = sorted((r.batch_id, r.message_count) for r in spark.read.parquet(str(tmp_path / "summary")).collect())
    assert got == [(0, 3), (1, 0)]


def test_playlists(spark, sf001):
    assert_same_rows(playlists.playlist_albums(spark, sf001), sf001, playlists.ALBUMS_SQL)
    assert_same_rows(playlists.playlist_artists(spark, sf001), sf001, playlists.ARTISTS_SQL)
    assert_same_rows(playlists.playlist_songs(spark, sf001), sf001, playlists.SONGS_SQL)
    assert_same_rows(playlists.playlist_track_popularity(spark, sf001), sf001,
                     playlists.TRACK_POPULARITY_SQL)


def test_release_date_forms(spark):
    df = spark.createDataFrame([("1999",), ("1999-07",), ("1999-07-15",), ("bad",), (None,)], "t string")
    got = [str(r[0]) for r in df.select(playlists.release_date(F.col("t"))).collect()]
    assert got == ["1999-01-01", "1999-07-01", "1999-07-15", "None", "None"]

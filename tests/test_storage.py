"""Streams over both table layouts, versions of stored tables, and repeatable samples."""

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.relational import sample_exact
from lakeshore.plans import playlists
from lakeshore.session import read_latest, write_version
from lakeshore.streaming.core import read_table_stream, run_available


@pytest.mark.parametrize("folder", [False, True])
def test_stream_reads_whole_table(spark, tmp_path, folder):
    rows = spark.range(90)
    rows.repartition(3 if folder else 1).write.parquet(f"{tmp_path}/in/numbers.parquet")
    if not folder:  # the same rows as a single file
        (tmp_path / "one").mkdir()
        part = next((tmp_path / "in/numbers.parquet").glob("part-*.parquet"))
        (tmp_path / "one/numbers.parquet").write_bytes(part.read_bytes())
    source = str(tmp_path / ("in" if folder else "one"))
    for _ in range(2):  # a restart adds nothing
        run_available(read_table_stream(spark, source, "numbers"), f"{tmp_path}/out", f"{tmp_path}/log")
        assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == list(range(90))


def test_stream_over_missing_table_raises(spark, tmp_path):
    with pytest.raises(Exception):
        read_table_stream(spark, str(tmp_path), "absent")


def test_newest_version_may_be_empty(spark, tmp_path):
    base = f"{tmp_path}/table"
    assert read_latest(spark, base) is None
    write_version(spark.range(5), base)
    write_version(spark.range(0), base)
    assert read_latest(spark, base).count() == 0


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(500).select((F.col("id") % 300).alias("n"), F.lit(None).cast("string").alias("t"))
    picked = [sorted(map(tuple, sample_exact(rows.repartition(k), 40, 3).collect())) for k in (1, 7)]
    assert picked[0] == picked[1] and len(picked[0]) == 40
    assert sample_exact(rows, 1000, 3).count() == 500


def test_song_without_artists(spark):
    # a made-up page with a song that credits nobody
    page = spark.sql("""SELECT 'p' AS playlist_id, timestamp'2024-08-01' AS fetched_at, 'SE' AS market,
        from_json('[{"added_at": "2024-08-01T00:00:00Z", "track": {"id": "s", "name": "n", "artists": []}}]',
        'array<struct<added_at string, track struct<id string, name string, duration_ms long,
         popularity int, external_urls struct<spotify string>, artists array<struct<id string>>,
         album struct<id string>>>>') AS items""")
    [song] = playlists.songs(page).collect()
    assert song.song_id == "s" and song.artist_id is None

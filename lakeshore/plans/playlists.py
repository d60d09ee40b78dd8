"""Music playlist pages fetched from an API: flatten nested items into album,
artist and song tables, and summarise song popularity across fetches.

Items are exploded once per page row; per-entity rows come from aggregates
(partial on the map side), so the playlist fetched a tenth of the time does
not concentrate work in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import last_path_segment
from ..session import dataset_path, new_version_path, read_table
from ..sources import files

# Declared nested schema of a fetched page.
PAGE_SCHEMA = (
    "playlist_id string, fetched_at timestamp, market string, items array<struct<"
    "added_at: string, track: struct<id: string, name: string, duration_ms: bigint, "
    "popularity: int, external_urls: struct<spotify: string>, "
    "artists: array<struct<id: string, name: string, href: string, "
    "external_urls: struct<spotify: string>>>, "
    "album: struct<id: string, name: string, release_date: string, total_tracks: int, "
    "external_urls: struct<spotify: string>, artists: array<struct<id: string>>>>>>")

#: Pairs of songs that one task counts, so that they fit its memory.
PAIRS_PER_TASK = 1_000_000


def items(pages: DataFrame) -> DataFrame:
    """One row per item of every page; NULL or empty lists give nothing."""
    return pages.select("playlist_id", "fetched_at", F.explode("items").alias("item"))


def release_date(text: Column) -> Column:
    """'yyyy', 'yyyy-MM' or 'yyyy-MM-dd' text to a date (first of the unit)."""
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyy-MM"),
                      F.try_to_date(text, "yyyy"))


def albums(pages: DataFrame) -> DataFrame:
    a = items(pages).select(F.col("item.track.album").alias("a")).where(F.col("a.id").isNotNull())
    return (a.groupBy(F.col("a.id").alias("album_id"))
             .agg(F.max("a.name").alias("album_name"), F.max("a.release_date").alias("_rd"),
                  F.max("a.total_tracks").alias("total_tracks"),
                  F.max("a.external_urls.spotify").alias("album_url"))
             .select("album_id", "album_name", release_date(F.col("_rd")).alias("release_date"),
                     "total_tracks", "album_url"))


def artists(pages: DataFrame) -> DataFrame:
    credited = (items(pages).select(F.explode("item.track.artists").alias("ar"))
                            .where(F.col("ar.id").isNotNull()))
    return (credited.groupBy(F.col("ar.id").alias("artist_id"))
                    .agg(F.max("ar.name").alias("artist_name"),
                         F.max("ar.external_urls.spotify").alias("external_url")))


def songs(pages: DataFrame) -> DataFrame:
    """One row per song; popularity and added date from its latest occurrence."""
    it = items(pages).where(F.col("item.track.id").isNotNull())
    added = F.col("item.added_at").try_cast("timestamp")
    latest = F.struct(F.col("fetched_at"), added, F.col("item.track.popularity"))
    picked = F.struct(F.col("item.track.popularity").alias("popularity"), added.alias("added"))
    return (it.groupBy(F.col("item.track.id").alias("song_id"))
              .agg(F.max("item.track.name").alias("song_name"),
                   F.max("item.track.duration_ms").alias("duration_ms"),
                   F.max("item.track.external_urls.spotify").alias("song_url"),
                   F.max_by(picked, latest).alias("_k"),
                   F.max("item.track.album.id").alias("album_id"),
                   F.max(F.get("item.track.artists", F.lit(0))["id"]).alias("artist_id"))
              .select("song_id", "song_name", "duration_ms", "song_url", "_k.popularity",
                      F.to_date("_k.added").alias("song_added"), "album_id", "artist_id"))


def track_popularity(pages: DataFrame) -> DataFrame:
    it = items(pages).where(F.col("item.track.id").isNotNull())
    pop = F.col("item.track.popularity")
    return it.groupBy(F.col("item.track.id").alias("song_id")).agg(
        F.count(F.lit(1)).alias("appearances"), F.count_distinct("playlist_id").alias("playlists"),
        F.min(pop).alias("min_popularity"), F.max(pop).alias("max_popularity"),
        F.avg(pop).alias("avg_popularity"))


def songs_together(pages: DataFrame, count: int = 5) -> DataFrame:
    """For each song the ``count`` songs that share the most pages with it.

    Each song gets the song lists of its pages.  A song's pairs are formed,
    counted and ranked where its lists arrive, so pairs are never moved; more
    pairs make more tasks.  A song paired with itself counts its pages.
    """
    songs = F.array_distinct(F.filter(F.transform("items", lambda i: i["track"]["id"]), lambda s: s.isNotNull()))
    listed = pages.select(songs.alias("songs"))
    formed = listed.agg(F.sum(F.size("songs").cast("long") * F.size("songs"))).first()[0] or 0
    tasks = formed // PAIRS_PER_TASK + 1
    lists = listed.repartition(tasks).select(F.explode("songs").alias("song_id"), "songs")
    pairs = (lists.repartition(tasks, "song_id").select("song_id", F.explode("songs").alias("other_song_id"))
             .groupBy("song_id", "other_song_id").agg(F.count("*").alias("pages_together")))
    best = Window.partitionBy("song_id").orderBy(
        F.col("song_id") != F.col("other_song_id"), F.desc("pages_together"), "other_song_id")
    so_far = best.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pairs.withColumns({"place": F.row_number().over(best), "pages_song": F.first("pages_together").over(so_far)})
            .where(F.col("place") <= count + 1).where("place > 1")
            .select("song_id", (F.col("place") - 1).alias("rank"), "other_song_id", "pages_together", "pages_song",
                    (F.col("pages_together") / F.col("pages_song")).alias("share")))


def playlist_songs_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: what to play next, from songs that appear on the same pages."""
    return songs_together(read_table(spark, data_dir, "playlists"))


def fetch_changes(pages: DataFrame) -> DataFrame:
    """Songs that entered or left a playlist between one successful fetch and the next of the same market.

    ``position`` is the song's first place in the fetch that has it, counted from 1.
    """
    ids = F.transform("items", lambda i: i["track"]["id"])
    fetches = pages.where(F.size("items") > 0).select("playlist_id", "fetched_at", "market", ids.alias("ids"))
    earlier = Window.partitionBy("playlist_id", "market").orderBy(F.unix_micros("fetched_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    pairs = fetches.withColumn("previous", F.last(F.struct("fetched_at", "ids")).over(earlier)).where(
        "previous is not null").select("*", F.col("previous.ids").alias("ids_before"))

    def only_in(one: str, other: str, change: str) -> Column:
        songs = F.array_except(F.array_compact(F.array_distinct(one)), other)
        return F.transform(songs, lambda s: F.struct(
            s.alias("song_id"), F.lit(change).alias("change"), F.array_position(one, s).cast("int").alias("position")))

    changes = F.concat(only_in("ids", "ids_before", "entered"), only_in("ids_before", "ids", "left"))
    return pairs.select("playlist_id", "fetched_at", "market", F.col("previous.fetched_at").alias("previous_fetched_at"),
                        F.explode(changes).alias("c")).select(
        "playlist_id", "fetched_at", "c.song_id", "market", "c.change", "previous_fetched_at", "c.position")


def playlist_fetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: new entries and dropouts of each playlist, fetch by fetch."""
    return fetch_changes(read_table(spark, data_dir, "playlists"))


def link_violations(pages: DataFrame) -> DataFrame:
    """Tracks and albums whose public link doesn't end in their own id, so that it leads elsewhere."""
    listed = items(pages).select(F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(f"{path}.id").alias("id"), F.col(f"{path}.external_urls.spotify").alias("url"))
        for kind, path in (("track", "item.track"), ("album", "item.track.album"))))).alias("link")).select("link.*")
    return listed.where(F.col("id").isNotNull() & ~last_path_segment("url").eqNullSafe(F.col("id"))).distinct()


def playlist_link_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test: links of fetched tracks and albums; no rows if all are sound."""
    return link_violations(read_table(spark, data_dir, "playlists"))


def _write_dated(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as CSV under a folder dated by the run; return it read back."""
    path = new_version_path(dataset_path(spark, data_dir, "playlists", name,
                                         f"run_date={dt.date.today()}"))
    files.write_csv_exact(df, path)
    return files.read_csv_exact(spark, path, df.schema)


def playlist_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_dated(spark, data_dir, "albums", albums(read_table(spark, data_dir, "playlists")))


def playlist_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_dated(spark, data_dir, "artists", artists(read_table(spark, data_dir, "playlists")))


def playlist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_dated(spark, data_dir, "songs", songs(read_table(spark, data_dir, "playlists")))


def playlist_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_popularity(read_table(spark, data_dir, "playlists"))


# --- reference SQL (DuckDB) ----------------------------------------------------------

_ITEMS = "(SELECT playlist_id, fetched_at, unnest(items) AS item FROM playlists)"

ALBUMS_SQL = f"""
SELECT item.track.album.id AS album_id, max(item.track.album.name) AS album_name,
  CAST(coalesce(try_strptime(max(item.track.album.release_date), '%Y-%m-%d'),
                try_strptime(max(item.track.album.release_date), '%Y-%m'),
                try_strptime(max(item.track.album.release_date), '%Y')) AS DATE) AS release_date,
  max(item.track.album.total_tracks) AS total_tracks,
  max(item.track.album.external_urls.spotify) AS album_url
FROM {_ITEMS} WHERE item.track.album.id IS NOT NULL GROUP BY 1
"""

ARTISTS_SQL = f"""
SELECT ar.id AS artist_id, max(ar.name) AS artist_name, max(ar.external_urls.spotify) AS external_url
FROM (SELECT unnest(item.track.artists) AS ar FROM {_ITEMS}) WHERE ar.id IS NOT NULL GROUP BY 1
"""

SONGS_SQL = f"""
WITH i AS (SELECT *, TRY_CAST(item.added_at AS TIMESTAMPTZ) AS added FROM {_ITEMS}
           WHERE item.track.id IS NOT NULL),
k AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY item.track.id
        ORDER BY fetched_at DESC NULLS LAST, added DESC NULLS LAST,
                 item.track.popularity DESC NULLS LAST) = 1),
a AS (SELECT item.track.id AS song_id, max(item.track.name) AS song_name,
        max(item.track.duration_ms) AS duration_ms, max(item.track.external_urls.spotify) AS song_url,
        max(item.track.album.id) AS album_id, max(item.track.artists[1].id) AS artist_id
      FROM i GROUP BY 1)
SELECT a.song_id, song_name, duration_ms, song_url, k.item.track.popularity AS popularity,
  CAST(timezone('UTC', k.added) AS DATE) AS song_added, album_id, artist_id
FROM a JOIN k ON k.item.track.id = a.song_id
"""

TRACK_POPULARITY_SQL = f"""
SELECT item.track.id AS song_id, count(*) AS appearances, count(DISTINCT playlist_id) AS playlists,
  min(item.track.popularity) AS min_popularity, max(item.track.popularity) AS max_popularity,
  avg(item.track.popularity) AS avg_popularity
FROM {_ITEMS} WHERE item.track.id IS NOT NULL GROUP BY 1
"""

SONGS_TOGETHER_SQL = """
WITH p AS (SELECT row_number() OVER () AS page, items FROM playlists),
s AS (SELECT DISTINCT page, i.track.id AS song_id FROM p, unnest(items) AS u(i) WHERE i.track.id IS NOT NULL),
n AS (SELECT song_id, count(*) AS pages_song FROM s GROUP BY song_id),
t AS (SELECT a.song_id, b.song_id AS other_song_id, count(*) AS pages_together
      FROM s a JOIN s b ON a.page = b.page AND a.song_id <> b.song_id GROUP BY ALL)
SELECT song_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_song_id, pages_together, pages_song,
  pages_together / pages_song AS share
FROM t JOIN n USING (song_id)
WINDOW w AS (PARTITION BY song_id ORDER BY pages_together DESC, other_song_id)
QUALIFY row_number() OVER w <= 5
"""

FETCH_CHANGES_SQL = """
WITH f AS (SELECT row_number() OVER () AS n, * FROM playlists WHERE len(items) > 0),
p AS (SELECT *, last_value(n) OVER w AS m, last_value(fetched_at) OVER w AS previous_fetched_at FROM f
      WINDOW w AS (PARTITION BY playlist_id, market ORDER BY epoch_us(fetched_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (SELECT n, song_id, min(place) AS position FROM (
        SELECT n, unnest(list_transform(items, lambda i: i.track.id)) AS song_id, generate_subscripts(items, 1) AS place FROM f)
      WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT playlist_id, fetched_at, song_id, market, 'entered' AS change, previous_fetched_at, CAST(position AS INTEGER) AS position
FROM p JOIN s USING (n) WHERE m IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s o WHERE o.n = p.m AND o.song_id = s.song_id)
UNION ALL
SELECT playlist_id, fetched_at, song_id, market, 'left', previous_fetched_at, CAST(position AS INTEGER)
FROM p JOIN s ON s.n = p.m WHERE NOT EXISTS (SELECT 1 FROM s o WHERE o.n = p.n AND o.song_id = s.song_id)
"""

LINK_VIOLATIONS_SQL = """
WITH i AS (SELECT unnest(items).track AS t FROM playlists),
l AS (SELECT 'track' AS kind, t.id AS id, t.external_urls.spotify AS url FROM i
      UNION SELECT 'album', t.album.id, t.album.external_urls.spotify FROM i)
SELECT * FROM l WHERE id IS NOT NULL AND regexp_extract(url, '([^/?#]*)/*([?#].*)?$', 1) IS DISTINCT FROM id
"""

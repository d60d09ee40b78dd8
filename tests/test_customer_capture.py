"""Change capture as a stream, on made-up landed files and against the batch replay."""

import os

import pytest

from lakeshore.plans import customer_capture, customers
from lakeshore.sources import files

from .conftest import assert_same_rows

HEADER = "customer_id,first_name,last_name,email,street,city,state,country,file_name,file_row,landed_at"


def line(customer, email, name, row):
    return f"{customer},Ann,Lee,{email},1 Rd,Oslo,S,N,f{name},{row},2024-02-0{name} 00:00:00"


# Made-up files: inserts, a repeat, an update to NULL, a customer twice in one file.
LANDED = {
    "a.csv": [line(1, "a@x", 1, 1), line(2, "b@x", 1, 2)],
    "b.csv": [line(1, "a@x", 2, 1), line(2, "", 2, 2), line(3, "c@x", 2, 3)],
    "c.csv": [line(3, "d@x", 3, 1), line(3, "c@x", 3, 2), line(2, "b@x", 3, 3)],
}


def land(folder, name, lines, at):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([HEADER, *lines]) + "\n")
    os.utime(folder / name, (1_700_000_000 + at, 1_700_000_000 + at))


def rows(table):
    return sorted(map(repr, table.select(*sorted(table.columns)).collect()))


@pytest.mark.parametrize("per_trigger", [2, 10])
def test_files_per_trigger_do_not_matter(spark, tmp_path, per_trigger):
    landing, base, checkpoint = tmp_path / "landing", str(tmp_path / "base"), str(tmp_path / "checkpoint")
    for n, (name, lines) in enumerate(LANDED.items()):
        land(landing, name, lines, n)
    options = {"header": "true", "maxFilesPerTrigger": str(per_trigger)}
    group = customer_capture.capture_files(spark, str(landing), base, checkpoint, **options)
    feed = spark.read.schema(customers.FEED_SCHEMA).option("header", "true").csv(str(landing))
    images = customers.file_images(customers.ingest_once(feed))
    expected = rows(customers.scd1_current(images)), rows(customers.scd2_history(images))
    log = [("f1", 2, 2, 2, 0, 0), ("f2", 3, 3, 1, 1, 1), ("f3", 3, 2, 0, 1, 1)]

    def check():
        assert (rows(group.latest("current")), rows(customer_capture.history(group))) == expected
        assert sorted((r[0], *r[2:]) for r in group.appended("log").collect()) == log

    check()
    land(landing, "late copy.csv", LANDED["a.csv"], 50)  # the first file again, after newer ones
    customer_capture.capture_files(spark, str(landing), base, checkpoint, **options)
    check()
    # A lost checkpoint delivers everything again.
    customer_capture.capture_files(spark, str(landing), base, f"{checkpoint}2", **options)
    check()


def test_new_files_load_once_under_any_path(spark, tmp_path):
    landing, base = tmp_path / "landing", str(tmp_path / "base")
    land(landing, "a.csv", LANDED["a.csv"], 0)

    def load(checkpoint="checkpoint"):
        stream = files.landed_files(spark, str(landing), customers.FEED_SCHEMA, header="true")
        return files.ingest_new_files(stream, base, str(tmp_path / checkpoint)).count()

    assert load() == 2
    land(landing, "copy of a.csv", LANDED["a.csv"], 1)
    land(landing, "b.csv", LANDED["b.csv"], 2)
    assert load() == 5
    assert load("another checkpoint") == 5


def test_capture_agrees_with_the_batch_replay(spark, sf001, tmp_path):
    feed = customers.load_feed(spark, sf001)
    feed.repartition("file_name").write.partitionBy("file_name").parquet(str(tmp_path / "landing"))
    group = customer_capture.capture_files(spark, str(tmp_path / "landing"), str(tmp_path / "base"),
                                           str(tmp_path / "checkpoint"), fmt="parquet")
    assert_same_rows(group.appended("log"), sf001, customer_capture.CAPTURE_LOG_SQL)
    assert_same_rows(customer_capture.history(group), sf001, customers.SCD2_SQL)
    assert_same_rows(group.latest("current"), sf001, customers.SCD1_SQL)

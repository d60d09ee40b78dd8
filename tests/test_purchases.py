from pyspark.sql import functions as F

from lakeshore.plans import purchases

from .conftest import assert_same_rows


def test_decode_and_drift(spark, sf001):
    assert_same_rows(purchases.purchase_decode(spark, sf001), sf001, purchases.DECODE_SQL)
    assert_same_rows(purchases.purchase_schema_drift(spark, sf001), sf001, purchases.SCHEMA_DRIFT_SQL)


def test_offsets_and_totals(spark, sf001):
    assert_same_rows(purchases.purchase_next_offsets(spark, sf001), sf001, purchases.NEXT_OFFSETS_SQL)
    assert_same_rows(purchases.purchase_offset_replay(spark, sf001), sf001, purchases.OFFSET_REPLAY_SQL)
    assert_same_rows(purchases.purchase_conditional_totals(spark, sf001), sf001,
                     purchases.CONDITIONAL_TOTALS_SQL)


def test_large_amounts_stream_equals_batch_and_restarts(spark, sf001):
    first = purchases.purchase_large_amounts(spark, sf001)
    assert_same_rows(first, sf001, purchases.LARGE_AMOUNTS_SQL)
    again = purchases.purchase_large_amounts(spark, sf001)  # restart from the checkpoint
    assert again.count() == first.count()


def test_encode_decode_round_trip(spark, sf001):
    decoded = purchases.load_decoded(spark, sf001).select(*purchases.DECODED_COLUMNS)
    twice = purchases.decode(purchases.encode(decoded))[0].select(*purchases.DECODED_COLUMNS)
    assert decoded.exceptAll(twice).count() == 0 and twice.exceptAll(decoded).count() == 0


def test_malformed_messages_quarantined(spark):
    # made-up messages: tombstone, truncated JSON, a JSON array, drifted amount
    rows = [(0, None), (1, b'{"username": "a", "amount": 3'), (2, b'[1, 2]'),
            (3, b'{"username": "b", "amount_pennies": 25.0, "timestamp": "2024-07-01T00:00:00"}'),
            (4, '{"username": "c", "amount": 21.5, "timestamp": "2024-07-01T00:00:00", "location": "Zürich"}'.encode())]
    log = spark.createDataFrame(rows, "offset long, value binary").select(
        F.lit("purchases").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.encode(F.lit("u"), "UTF-8").alias("key"), "value",
        F.lit("2024-07-01 00:00:00").cast("timestamp").alias("timestamp"))
    good, bad = purchases.decode(log)
    assert sorted(r.offset for r in bad.collect()) == [0, 1, 2]
    drift = {r.offset: r for r in purchases.schema_drift(good).collect()}
    assert drift[3].status == "dead_letter" and drift[3].drifted and drift[3].amount == 25.0
    assert drift[4].status == "valid"
    assert [r.location for r in good.where("offset = 4").collect()] == ["Zürich"]
    assert [r.offset for r in purchases.large_amounts(good).collect()] == [4]

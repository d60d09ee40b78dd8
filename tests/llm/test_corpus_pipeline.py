"""Stages of the corpus pipeline on small made-up rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


def test_texts_that_share_an_id_are_kept_apart(spark):
    def text(name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(50))

    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("d")), (3, text("d")),
            (4, text("d") + " more"), (None, text("c")), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_copy_removal(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [
        (text("a"), 1), (text("b"), 2), (text("c"), 3), (text("d"), 3), (text("e"), None)]


def made_up_documents(spark, folder):
    """Invented English-like prose with near copies, junk and odd rows, and labels for some of it."""
    chance = random.Random(9)
    common = "the of and to in a is that for it was on are as with his they at be this from".split()
    rare = ["".join(chance.choices("aeioubdlmnrst", k=chance.randint(4, 9))) for _ in range(3000)]

    def prose(words):
        return " ".join(chance.choice(common if chance.random() < 0.4 else rare) for _ in range(words)) + "."

    rows = [(i, prose(120)) for i in range(60)]
    rows += [(100 + i, rows[i][1] + " more") for i in range(5)]
    rows += [(200 + i, "# $ % & | " * 40) for i in range(6)] + [(300, None), (301, ""), (None, prose(90)), rows[0]]
    table = [(i, t, "en", "web", len(t or ""), None) for i, t in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").distinct().write.parquet(f"{folder}/labels.parquet")
    return rows


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rows = made_up_documents(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = {i for i, _ in rows if i is not None and i < 60}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept = [r.doc_id for r in docs.collect()]
        assert docs.columns == SCHEMA.replace(",", "").split()[::2], name
        assert clean <= set(kept) and not {i for i in kept if i and 200 <= i < 302}, name
    assert not {i for i in kept if i and 100 <= i < 105} and len(kept) == len(set(kept))  # near copies went


def test_the_whole_run_packs_what_is_kept(spark, tmp_path):
    made_up_documents(spark, tmp_path)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*range(60), None}
    assert packed.where("doc_id = 1").agg({"length": "sum"}).first()[0] > 120


def test_an_empty_corpus(spark, tmp_path):
    made_up_documents(spark, tmp_path / "full")
    (tmp_path / "empty").mkdir()
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/full/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).isEmpty()

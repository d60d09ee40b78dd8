"""Encoding, token files, packing, near copies and vector search on small made-up rows."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from lakeshore.llm import ngram_join, tiered_packing, token_files, trie_bpe, vector_search
from lakeshore.llm.components import connected_components
from lakeshore.llm.tokenize import ChunkEncoder, library_encoder, tokenizer_file

ODD_TEXTS = ["", " ", "a   b ", "a \n b\n\n  c  ", "don't 's  x\x1c!\x1c", "x<|endoftext|> y  <|endoftext|>",
             "日本語　テスト 🙂 é", "a" * 300, "\t\t x\r\n\r\n", "12 ½ ²", "the" * 2000]


def test_encoders_equal_the_library():
    chance = random.Random(5)
    texts = ODD_TEXTS + ["".join(chance.choices("ab cdeé \n\t!1's ß\x85　", k=chance.randint(1, 60)))
                         for _ in range(500)]
    library = Tokenizer.from_file(tokenizer_file())
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    trie, encoder = trie_bpe.trie_encoder(tokenizer_file())
    assert [x.tolist() for x in library_encoder(tokenizer_file()).encode(texts)] == expected
    encoded = encoder.encode(texts)
    assert [x.tolist() for x in encoded] == expected
    assert [trie.decode(x) for x in encoded] == texts


def test_cuts_beside_every_short_character():
    texts = [a + chr(c) + b for c in range(0x80, 0x800) for a, b in ("ab", "a!", "!a", "1a", "'s", " 1", ("", " x"))]
    library = Tokenizer.from_file(tokenizer_file())
    expected = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert [x.tolist() for x in library_encoder(tokenizer_file()).encode(texts)] == expected


def test_words_are_encoded_once_whatever_follows_them():
    encoded = []
    encoder = ChunkEncoder(lambda chunks: encoded.extend(chunks) or [[len(c)] for c in chunks], None)
    texts = ["a word, a word. a word!", "", "a word1 a word"]
    assert [x.tolist() for x in encoder.encode(texts)] == [[1, 5, 1, 2, 5, 1, 2, 5, 1], [], [1, 5, 1, 2, 5]]
    assert sorted(encoded) == sorted(["a", " word", ",", " a", ".", "!", "1"])


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_token_files_round_trip(spark, tmp_path):
    docs = documents(spark, [None, *ODD_TEXTS]).repartition(3)
    token_files.write_token_files(docs, f"{tmp_path}/t", tokenizer_file(), end_id=0)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/t").collect())
    expected = library_encoder(tokenizer_file()).encode(["", *ODD_TEXTS])
    at = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row.start, row.ids) == (at, [*ids.tolist(), 0])
        at += row.n_tokens


def test_packing_holds_every_id_once(spark):
    texts = [None, *ODD_TEXTS, *("word " * n for n in (1, 40, 300, 900, 2047, 5000))]
    pieces = tiered_packing.pack_documents(documents(spark, texts).coalesce(1), tokenizer_file(), 1).collect()
    expected = library_encoder(tokenizer_file()).encode([t or "" for t in texts])
    for i, ids in enumerate(expected):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        assert b"".join(b for _, b in own) == np.append(ids, 1).astype("<u4").tobytes()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, (0, 0))[0]
        sequences[p.sequence_id] = (p.offset + p.length, p.tier)
    assert all(length <= tier for length, tier in sequences.values())
    assert sum(length < tier for length, tier in sequences.values()) <= 1


def test_step_groups_hold_equal_token_counts():
    packer = tiered_packing.Packer(tiered_packing.TIERS, 0, 1 << 16)
    lengths = [2048 * 203, *random.Random(2).choices(range(1, 2048), k=400), 2048 * 77 + 5]
    pieces = [row for i, n in enumerate(lengths) for row in packer.add(i, np.zeros(n, np.int32))]
    pieces += packer.finish()
    tokens, tiers = Counter(), {}
    for _, _, length, _, _, _, tier, group, _ in pieces:
        tokens[group] += length
        assert tiers.setdefault(group, tier) == tier
    assert sum(tokens.values()) == sum(lengths)
    assert max(tokens.values()) == 8 * 2048
    smaller = Counter(tiers[g] for g in tiers if tokens[g] < 8 * 2048)
    assert all(count == 1 for count in smaller.values())


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 35), (7, 7), (50, None)],
                                  "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 35: 30, 40: 30}


def test_near_copies_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)  # so that the group below spans several blocks
    chance = random.Random(3)
    base = [f"w{chance.randrange(10**6)}" for _ in range(120)]
    texts = []
    for i in range(30):  # near copies of one text, all different
        words = list(base)
        words[chance.randrange(120)] = f"new{i}"
        texts.append(" ".join(words))
    texts += [" ".join(f"v{chance.randrange(10**6)}" for _ in range(60)) for _ in range(10)]
    texts += [texts[0], texts[35], "short text", "short  text", "", None, None]
    sets = [set(ngram_join.ngrams(t or "", 5).tolist()) for t in texts]
    links = [sum(i != j and len(a & b) >= 0.8 * len(a | b) and bool(a) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in ngram_join.near_copies(documents(spark, texts)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links
    assert {got[i].class_id for i in range(30)} == {0} and got[41].class_id == 35
    assert got[43].class_id == 42 and got[44].class_id == 44 and got[46].class_id == 46


def test_vector_search_recall(spark, tmp_path):
    points = np.random.default_rng(2).standard_normal((600, 8)).round(3)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, points[0].tolist()) for i in range(50)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vector_search.build_index(vectors, members=6, path=str(tmp_path))
    found = vector_search.search_index(spark, str(tmp_path), vectors.where("vec_id % 20 = 0"), 5).collect()
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    hits = 0
    for query in {r.query_id for r in found}:
        scores = matrix @ matrix[list(ids).index(query)]
        order = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:5]
        hits += len(set(order) & {r.vec_id for r in found if r.query_id == query})
    assert len({r.query_id for r in found}) == 33 and len(found) == 165
    assert hits >= 0.95 * len(found)

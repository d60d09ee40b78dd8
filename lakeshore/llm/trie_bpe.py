"""Byte-pair encoding over a trie of distinct words, and decoding.

The encoding of a word ends with one particular token, and what precedes that
token is the encoding of the shorter prefix.  So the last token of each
prefix says all: a trie of words is walked depth first, the last token of a
node follows from the last tokens on the path above it, and prefixes shared by
many words are worked out once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokenize import ChunkEncoder, byte_characters, small_batches, texts_of, tokenizer_file
from lakeshore.session import read_table

#: How byte-level tokenizers of this kind split a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class TrieEncoder:
    """Exact BPE of words, by walking a trie of them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        of = byte_characters()

        def as_bytes(token: str) -> bytes:
            return bytes(of[c] for c in token)

        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        vocabulary = {t: i for t, i in data["model"]["vocab"].items() if t not in self.special}
        self.id_of = {as_bytes(t): i for t, i in vocabulary.items()}
        self.bytes_of = {i: b for b, i in self.id_of.items()} | {
            i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.id_of))
        #: (left id, right id) -> (rank of the merge, merged id), and the way back
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merges[a, b] = rank, whole
            self.parts.setdefault(whole, (rank, a, b))
        self.stable: dict[tuple[int, int], bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether BPE of both tokens' bytes gives exactly these two tokens.

        Undo merges on either side of the border, latest first.  If two
        neighbours across it have a merge that comes before those undone so
        far, BPE would have joined them.
        """
        known = self.stable.get((left, right))
        if known is None:
            known = self.stable[left, right] = self._stays_apart(left, right)
        return known

    def _stays_apart(self, left: int, right: int) -> bool:
        undone, from_left = float("inf"), False
        while True:
            rank = self.merges.get((left, right), (float("inf"),))[0]
            # of equal merges the one further left is done first
            if rank < undone or rank == undone < float("inf") and not from_left:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                undone, from_left, left = a[0], True, a[2]
            else:
                undone, from_left, right = b[0], False, b[1]

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of distinct words.  Sorted words are a trie walked depth first."""
        found: dict[bytes, list[int]] = {}
        path: list[tuple[int, int]] = []  # of each prefix: its last token and that token's length
        before = b""
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del path[shared:]
            for end in range(shared + 1, len(word) + 1):
                path.append(self._last_token(word, end, path))
            ids, end = [], len(word)
            while end:
                token, length = path[end - 1]
                ids.append(token)
                end -= length
            found[word], before = ids[::-1], word
        return found

    def _last_token(self, word: bytes, end: int, path: list[tuple[int, int]]) -> tuple[int, int]:
        for start in range(max(0, end - self.longest), end):
            token = self.id_of.get(word[start:end])
            if token is not None and (not start or self.stays_apart(path[start - 1][0], token)):
                return token, end - start
        raise ValueError("the vocabulary lacks a byte")

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks of text, whose distinct words are encoded together."""
        split = [[w.encode() for w in WORDS.findall(c)] for c in chunks]
        known = self.encode_words(list({w for words in split for w in words}))
        if len(self.stable) > 1_000_000:
            self.stable.clear()
        return [[i for w in words for i in known[w]] for words in split]

    def encode_whole(self, text: str) -> list[int]:
        """Ids of a text in which special tokens occur."""
        ids: list[int] = []
        for piece in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            ids += [self.special[piece]] if piece in self.special else self.encode_chunks([piece])[0]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> tuple[TrieEncoder, ChunkEncoder]:
    """Encoder of one worker and its cache of encoded chunks."""
    trie = TrieEncoder(path)
    return trie, ChunkEncoder(trie.encode_chunks, trie.encode_whole, tuple(trie.special))


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = True) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, ids (little-endian unsigned 32-bit integers, as binary)
    and decoded, which is null if ``decode`` is false.  A null or empty text
    has no ids.  Repeated rows are kept; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, encoder = trie_encoder(tokenizer)
        for batch in small_batches(batches):
            ids = encoder.encode(texts_of(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()),
                 pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                 pa.array([trie.decode(x) if decode else None for x in ids], pa.string())],
                names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; one row of digests for each."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

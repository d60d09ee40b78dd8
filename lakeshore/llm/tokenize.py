"""Byte-level BPE token ids for whole texts, from a public tokenizer file.

Texts are cut where white space begins and between letters, digits and other
signs.  The tokenizer never joins characters across such a place, so each
distinct chunk is encoded once per worker and looked up afterwards.  A full
cache forgets the chunks that were rarely used, which bounds its memory and
changes no id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa

#: Kinds of bytes in UTF-8.  Other signs include control characters that are no white space.
SPACE, LETTER, DIGIT, SIGN, APOSTROPHE, WIDE = range(6)
KINDS = np.array([SPACE if c in b"\t\n\v\f\r " else APOSTROPHE if c == ord("'") else WIDE if c > 127
                  else LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else SIGN
                  for c in range(256)], np.uint8)
#: Kinds of characters of two bytes, by both; letters are those of an old standard, which all later ones have.
PAIR_KINDS = np.full(1 << 16, WIDE, np.uint8)
PAIR_LETTERS = [c for c in map(chr, range(0x80, 0x800)) if ucd_3_2_0.category(c)[0] == "L"]
PAIR_KINDS[[int.from_bytes(c.encode()) for c in PAIR_LETTERS]] = LETTER
PAIR_KINDS[[int.from_bytes(c.encode()) for c in "\x85\xa0"]] = SPACE
#: A chunk that is one word to the tokenizer.
WORD = re.compile(f" ?[A-Za-z{''.join(PAIR_LETTERS)}]+")
#: White space of three bytes, as the tokenizer's split pattern understands it.
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in (
    0x1680, *range(0x2000, 0x200b), 0x2028, 0x2029, 0x202f, 0x205f, 0x3000)])
#: Whether a chunk ends between two kinds.  An apostrophe may belong to the letters after it, as in
#: "don't", and other characters beyond ASCII may be of any kind but white space.
CUTS = np.zeros((6, 6), bool)
CUTS[LETTER:, SPACE] = True
for kinds in ((LETTER, DIGIT), (LETTER, SIGN), (DIGIT, SIGN), (DIGIT, APOSTROPHE)):
    CUTS[kinds] = CUTS[kinds[::-1]] = True
CUTS[LETTER, APOSTROPHE] = True
#: Characters of texts that are cut at once.
CUT_CHARACTERS = 1 << 22
CACHED_CHUNKS = 500_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Numbering(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def gather_ragged(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[s:s+c]`` for every pair of ``starts`` and ``counts``, end to end."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())]


def chunks_of(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts, end to end, and how many of them lie before each text and in all."""
    joined = pa.array(texts, pa.large_string())
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
    size = int(ends[-1])
    signs = np.frombuffer(data, np.uint8)[:size] if size else np.empty(0, np.uint8)
    kinds = KINDS[signs]
    pairs = np.flatnonzero((signs >= 0xc2) & (signs < 0xe0))
    kinds[pairs] = kinds[pairs + 1] = PAIR_KINDS[signs[pairs].astype(np.int64) << 8 | signs[pairs + 1]]
    at = np.flatnonzero((signs >= 0xe1) & (signs <= 0xe3))
    at = at[np.isin(signs[at].astype(np.int64) << 16 | signs[at + 1].astype(np.int64) << 8 | signs[at + 2], WIDE_SPACES)]
    kinds[at] = kinds[at + 1] = kinds[at + 2] = SPACE
    cut = np.zeros(size + 1, bool)
    cut[1:-1] = CUTS.ravel()[kinds[:-1] * np.uint8(len(CUTS)) + kinds[1:]]
    cut[ends] = True
    borders = np.flatnonzero(cut)
    chunks = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), data)
    return chunks.dictionary_encode(), np.searchsorted(borders, ends)


def byte_strings(column: pa.LargeStringArray) -> list[bytes]:
    """Values of a column without nulls and offset, in UTF-8."""
    _, offsets, data = column.buffers()
    data = data.to_pybytes() if data else b""
    return [data[a:b] for a, b in pairwise(np.frombuffer(offsets, np.int64)[:len(column) + 1].tolist())]


class ChunkEncoder:
    """Encodes texts through a cache of encoded chunks.

    ``encode_chunks`` maps a list of distinct chunks to their lists of ids;
    texts holding one of ``special`` go to ``encode_whole`` undivided.
    """

    def __init__(self, encode_chunks, encode_whole, special: tuple[str, ...] = (),
                 cached: int = CACHED_CHUNKS) -> None:
        self.encode_chunks, self.encode_whole = encode_chunks, encode_whole
        self.special, self.cached = special, cached
        self.number = Numbering()
        self.ids = np.empty(0, np.int32)
        self.starts, self.counts, self.uses = (np.empty(0, np.int64) for _ in range(3))

    def _forget(self) -> None:
        """Keep at most half as many chunks as the cache may hold, the often used ones."""
        least = 2
        while np.count_nonzero(self.uses >= least) > self.cached // 2:
            least *= 2
        keep = np.flatnonzero(self.uses >= least)
        chunks = list(self.number)
        self.number = Numbering((chunks[i], n) for n, i in enumerate(keep))
        self.ids = gather_ragged(self.ids, self.starts[keep], self.counts[keep])
        self.counts, self.uses = self.counts[keep], self.uses[keep] // 2
        self.starts = np.cumsum(self.counts) - self.counts

    def _learn(self) -> None:
        """Encode the chunks that were numbered since the last call."""
        if len(self.number) == len(self.counts):
            return
        new = list(self.number)[len(self.counts):]
        encoded = self.encode_chunks([chunk.decode() for chunk in new])
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        new_ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(counts.sum()))
        self.ids = np.concatenate([self.ids, new_ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One int32 array of ids per text."""
        if len(texts) > 1 and sum(map(len, texts)) > CUT_CHARACTERS:
            half = len(texts) // 2
            return self.encode(texts[:half]) + self.encode(texts[half:])
        if len(self.number) > self.cached:
            self._forget()
        plain = [not any(s in t for s in self.special) for t in texts]
        chunks, borders = chunks_of([t if is_plain else "" for t, is_plain in zip(texts, plain)])
        distinct = byte_strings(chunks.dictionary)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        seen = numbers[chunks.indices.to_numpy()]
        self._learn()
        uses = np.bincount(seen, minlength=len(self.counts))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        counts = self.counts[seen]
        ids = gather_ragged(self.ids, self.starts[seen], counts)
        ends = np.concatenate([[0], np.cumsum(counts)])[borders]
        return [ids[a:b] if is_plain else np.array(self.encode_whole(text), np.int32)
                for text, is_plain, a, b in zip(texts, plain, ends[:-1], ends[1:])]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def library_encoder(path: str) -> ChunkEncoder:
    """Encoder of one worker, backed by the tokenizers library.

    Plain words go straight to the library's byte-pair model, which gives the
    same ids without looking for word borders again.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())

    model = tokenizer.model
    characters = {byte: character for character, byte in byte_characters().items()}

    def encode_whole(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_chunk(chunk: str) -> list[int]:
        if WORD.fullmatch(chunk):
            return [t.id for t in model.tokenize(chunk.encode().decode("latin-1").translate(characters))]
        return encode_whole(chunk)

    return ChunkEncoder(lambda chunks: list(map(encode_chunk, chunks)), encode_whole, special)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold a few copies of."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts_of(column: pa.Array) -> list[str]:
    """Texts of a column, null as empty."""
    return [t or "" for t in column.to_pylist()]


def list_column(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list per array, without copying values into Python objects."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

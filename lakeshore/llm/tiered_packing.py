"""Packing token sequences of several context sizes.

Documents longer than the longest window are cut into full windows.  What is
left of each document goes to the shortest tier of window that holds it.  Each
tier is packed largest piece first; a gap is filled by the largest piece that
fits, from the same tier and then from shorter ones, and the last few tokens of
a gap by the start of a piece that is cut there.  So all windows are full but
the last of a task.  Full windows are dealt to step groups of equal token
counts and similar attention cost; one group of each tier and task may be smaller.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokenize import library_encoder, small_batches, texts_of, tokenizer_file
from lakeshore.session import read_table

TIERS = (256, 512, 1024, 2048)
#: Tokens that wait in a task before they are packed, windows of a step group in the longest
#: tier (shorter tiers have more, of as many tokens), and the least number of groups dealt at once.
WAITING_TOKENS = 1 << 20
STEP_WINDOWS, STEPS_DEALT = 8, 8
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "offset long, tier int, step_group long, ids binary")


@dataclass(order=True)
class Piece:
    """A run of one document's ids."""

    length: int
    order: int
    doc_id: int | None = field(compare=False)
    start: int = field(compare=False)
    doc_tokens: int = field(compare=False)
    ids: np.ndarray = field(compare=False, repr=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids, and the others."""
        return (Piece(length, self.order, self.doc_id, self.start, self.doc_tokens,
                      self.ids[:length]),
                Piece(self.length - length, self.order, self.doc_id, self.start + length,
                      self.doc_tokens, self.ids[length:]))


class Packer:
    """Packs the documents of one task; holds a bounded number of tokens."""

    def __init__(self, tiers: tuple[int, ...], first_number: int, waiting: int) -> None:
        self.tiers, self.waiting = tiers, waiting
        self.pieces: dict[int, list[Piece]] = {t: [] for t in tiers}
        self.windows: dict[int, list[list[Piece]]] = {t: [] for t in tiers}
        self.tokens = self.order = 0
        self.sequence = self.group = first_number

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; gives the rows of step groups that became full."""
        rest = Piece(len(ids), self.order, doc_id, 0, len(ids), ids)
        self.order += 1
        while rest.length >= self.tiers[-1]:
            window, rest = rest.cut(self.tiers[-1])
            self.windows[self.tiers[-1]].append([window])
        self._route(rest)
        if self.tokens >= self.waiting:
            self._pack(self.waiting // 2)
        yield from self._deal(STEPS_DEALT)

    def finish(self) -> Iterator[tuple]:
        """Pack and give all that is left."""
        self._pack(0)
        yield from self._deal(1)
        yield from self._deal(0)

    def _route(self, piece: Piece) -> None:
        if piece.length:
            insort(self.pieces[next(t for t in self.tiers if piece.length <= t)], piece)
            self.tokens += piece.length

    def _take(self, gap: int, tier: int) -> Piece | None:
        """The largest piece of at most ``gap`` tokens, from this tier or shorter ones."""
        for t in reversed([t for t in self.tiers if t <= tier]):
            if at := bisect_right(self.pieces[t], gap, key=lambda p: p.length):
                return self._remove(t, at - 1)
        return None

    def _remove(self, tier: int, at: int) -> Piece:
        piece = self.pieces[tier].pop(at)
        self.tokens -= piece.length
        return piece

    def _pack(self, leave: int) -> None:
        """Fill windows, longest tier first, until ``leave`` tokens wait."""
        for tier in reversed(self.tiers):
            while self.pieces[tier] and self.tokens > leave:
                window, gap = [], tier
                while gap:
                    piece = self._take(gap, tier)
                    if piece is None:  # all that is left is longer than the gap
                        donor = next((t for t in self.tiers if self.pieces[t]), None)
                        if donor is None:
                            break
                        piece, rest = self._remove(donor, 0).cut(gap)
                        self._route(rest)
                    window.append(piece)
                    gap -= piece.length
                self.windows[tier].append(window)

    def _deal(self, steps: int) -> Iterator[tuple]:
        """Deal waiting windows to full step groups once there are enough for ``steps`` of them.

        The windows with the highest attention cost go one to each group, the
        next ones in the opposite order, and so on.  Windows beyond the last
        full group go on waiting; if ``steps`` is 0, they are a group of their own.
        """
        for tier, windows in self.windows.items():
            size = STEP_WINDOWS * self.tiers[-1] // tier
            if not windows or len(windows) < steps * size:
                continue
            groups = max(1, len(windows) // size)
            dealt, self.windows[tier] = windows[:groups * size], windows[groups * size:]
            dealt.sort(key=lambda w: -sum(p.length**2 for p in w))
            for i, window in enumerate(dealt):
                lap, at = divmod(i, groups)
                group, offset = self.group + (groups - 1 - at if lap % 2 else at), 0
                for piece in window:
                    yield (piece.doc_id, piece.start, piece.length, piece.doc_tokens, self.sequence,
                           offset, tier, group, piece.ids.astype("<u4").tobytes())
                    offset += piece.length
                self.sequence += 1
            self.group += groups


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   tiers: tuple[int, ...] = TIERS, waiting: int = WAITING_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of the lengths in ``tiers``.

    Returns one row per piece: which ids of which document it holds (start,
    length, doc_tokens, ids as little-endian unsigned 32-bit integers), its
    place (sequence_id, offset) and the sequence's tier and step group.  Each
    document ends with ``end_id``; a null text holds only that.  Every id lies
    in exactly one piece.  Each task packs its own rows without a shuffle and
    leaves at most one sequence shorter than its tier for each tier.  Rows that
    share a doc_id are packed one by one; other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        packer = Packer(tiers, TaskContext.get().partitionId() << 40, waiting)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

        for batch in small_batches(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   encoder.encode(texts_of(batch["text"]))):
                rows.extend(packer.add(doc_id, np.append(ids, np.int32(end_id))))
            if rows:
                yield batch_of(rows)
        if rows := list(packer.finish()):
            yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each piece's place and a digest of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "tier", "step_group")

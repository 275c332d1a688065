"""Pack tokenized documents into training sequences of fixed capacity.

How pieces fit together depends only on how many there are of each length, and lengths end at the
capacity. So the plan is made on those counts alone, whatever the size of the corpus: it opens a
sequence with the longest piece left, looks up one, two or three lengths that fill the gap exactly,
and repeats that combination for as long as its lengths are available; where nothing fills the gap,
the longest piece that fits goes in first. Every piece then finds its place from its length and its
number among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.numbering import numbered, shares_of
from tessera.llm.storage import stored
from tessera.llm.tokens import token_ids


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    Rows (doc_id, piece, start, length, ids_crc32): pieces in order from 0, the number of the
    document's ids before them, and a checksum of their little-endian 32-bit ids. ``end_id`` closes
    each document; a null text is empty.
    """
    step, end = 4 * capacity, end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_ids(tokenizer)
        for b in batches:
            owner, rows = [], []
            for i, t in enumerate(b.column(1).cast(pa.binary())):
                ids = known.encode(t.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    owner.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        known.forget()  # the worker may go on with other work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


class _Supply:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.pair_sums = self._pair_sums()

    def _pair_sums(self) -> np.ndarray:
        there = (self.left > 0).astype(np.float32)
        return np.convolve(there, there)[: len(self.left)] > 0

    def longest(self, most: int) -> int:
        """The longest length left that is at most ``most``, or 0."""
        fits = np.flatnonzero(self.left[: most + 1])
        return int(fits[-1]) if len(fits) else 0

    def _pair(self, total: int) -> list[int]:
        a = np.arange(1, total // 2 + 1)
        need = 1 + (a == total - a)
        found = np.flatnonzero((self.left[a] >= need) & (self.left[total - a] > 0))
        return [total - int(a[found[0]]), int(a[found[0]])] if len(found) else []

    def filling(self, gap: int) -> list[int]:
        """One, two or three lengths left whose sum is ``gap``, or none."""
        if self.left[gap]:
            return [gap]
        if self.pair_sums[gap] and (two := self._pair(gap)):
            return two
        for most in (8, gap):  # the index may name sums whose lengths are used up; then all are tried with a new one
            firsts = np.arange(gap - 1, 0, -1)
            firsts = firsts[(self.left[firsts] > 0) & self.pair_sums[gap - firsts]]
            for a in firsts[:most].tolist():
                self.left[a] -= 1
                two = self._pair(gap - a)
                self.left[a] += 1
                if two:
                    return [a, *two]
            if not len(firsts):
                break
            if most < gap:
                self.pair_sums = self._pair_sums()
        return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths as (number of sequences, {length: pieces in each})."""
    supply, plan = _Supply(counts, capacity), []
    while top := supply.longest(capacity):
        used: dict[int, int] = {}

        def take(length: int, n: int = 1) -> int:
            supply.left[length] -= n
            used[length] = used.get(length, 0) + n
            return n * length

        gap = capacity - take(top)
        while gap and (best := supply.longest(gap)):
            if gap <= 3 * best and (rest := supply.filling(gap)):
                for length in rest:
                    gap -= take(length)
            else:  # well above three pieces, several go in at once
                gap -= take(best, min(int(supply.left[best]), max(gap // best - 3, 1)))
        more = min(int(supply.left[length]) // n for length, n in used.items())
        for length, n in used.items():
            supply.left[length] -= more * n
        plan.append((more + 1, used))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, ...]]:
    """Rows (length, first number, number after the last, sequences, first sequence, offset).

    Pieces of a length take their numbers in turn. A row deals out those from its first number on, one
    to each of its sequences, and again behind these as long as there are any.
    """
    rows, dealt, sequence = [], Counter(), 0
    for repeats, used in plan:
        offset = 0
        for length, n in used.items():
            first = dealt[length]
            dealt[length] += n * repeats
            rows.append((length, first, dealt[length], repeats, sequence, offset))
            offset += n * length
        sequence += repeats
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer`` is the path of a
    tokenizer file that every executor can read. Returns the rows of ``token_pieces`` with
    sequence_id and offset, the piece's place there; places in a sequence have no gaps. Null and
    empty texts take one token; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "packing-pieces")
    counts = [tuple(r) for r in pieces.groupBy("length").count().collect()]  # up to ``capacity``
    sizes = spark.createDataFrame(counts, "length long, size long")
    sized = pieces.join(F.broadcast(sizes), "length")
    pieces = numbered(sized, "length", F.struct("doc_id", "piece"), shares_of(F.col("size"))).select("row.*", "number")
    # Each row of the plan uses up a length, so there are about as many places as lengths.
    places = spark.createDataFrame(
        _places(plan_sequences(dict(counts), capacity)),
        "of_length long, first long, after long, sequences long, sequence long, place long",
    )
    placed = pieces.join(F.broadcast(places), F.expr("length = of_length AND number >= first AND number < after"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("sequence + (number - first) % sequences").alias("sequence_id"),
        F.expr("place + (number - first) div sequences * length").alias("offset"),
    )

"""Removal of long word sequences that occur more than once in the corpus.

A window is ``length`` consecutive words of one document. Words covered by a window whose words
also start anywhere else, in another document or the same one, are removed.

Three passes find the repeated windows without shuffling every window:

1. Each window is represented by the lowest hash among the runs of four fifths of its length. Equal windows have
   equal representatives at equal places, so how often a representative occurs is an upper bound of
   how often its windows do. Every partition sketches these counts in a count-min row, and the
   sketches are merged by range of cells.
2. Windows whose cell was hit at least twice are grouped exactly, by 96-bit hashes of their words.
   Copies within one batch are resolved there and announced once, so a passage that a third of all
   documents share costs a few rows per batch rather than a row per document.
3. Each document gets the spans found for it and drops their words.

The merged sketch has one bit per cell and is sized from the length of the corpus. Up to a fixed limit
every task reads it whole. A larger one stays spread over the tasks that merge it: they tell each document
which of its own cells were hit twice. Either way few unique windows reach step 2.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.remembered import Remembered

_SLICE_BITS = 22  # cells merged as one array
_STREAM_WORDS = 1 << 20  # words hashed at a time; a longer document is taken alone
_ROOM = 48 << 20  # bytes of hashed words remembered by a task
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


class _Hashes(Remembered):
    """Hash of each word, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        return self.keep(word, xxhash.xxh64_intdigest(word))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words: differences of one running polynomial sum."""
    n = len(words)
    if n < length:
        return np.empty(0, np.uint64)
    up, down = np.full(n, _ODD, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    np.multiply.accumulate(up, out=up)
    np.multiply.accumulate(down, out=down)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return _mixed((sums[length:] - sums[:-length]) * down[: n - length + 1])


def _extreme(pick: np.ufunc, x: np.ndarray, length: int) -> np.ndarray:
    """The lowest or highest of every ``length`` consecutive values."""
    have = 1
    while have < length:
        step = min(have, length - have)
        x = pick(x[:-step], x[step:]) if len(x) > step else x[:0]
        have += step
    return x


class _Stream:
    """Several documents' words in one array, with the windows that lie within one document."""

    def __init__(self, ids: list, texts: list[list[bytes]], length: int, hashes: _Hashes, told: np.ndarray):
        self.ids, self.sizes = ids, np.array([len(t) for t in texts], np.int64)
        self.told = told  # repeated cells, if the documents came with them
        self.starts = np.cumsum(self.sizes) - self.sizes
        flat = (w for t in texts for w in t)
        self.words = np.fromiter(map(hashes.__getitem__, flat), np.uint64, int(self.sizes.sum()))
        self.document = np.repeat(np.arange(len(ids)), self.sizes)
        n = max(len(self.words) - length + 1, 0)
        # Windows over the border of two documents don't count.
        self.inside = self.document[:n] == self.document[len(self.words) - n :]
        self.reach = length // 5
        self.runs = _runs(self.words, length - self.reach)
        self.lowest = _extreme(np.minimum, self.runs, self.reach + 1)

    def representatives(self) -> np.ndarray:
        """Places of the runs that are lowest in some window."""
        lows = np.where(self.inside, self.lowest, np.uint64(0))
        edge = np.zeros(self.reach, np.uint64)
        highest = _extreme(np.maximum, np.concatenate([edge, lows, edge]), self.reach + 1)
        return np.flatnonzero(highest == self.runs)


def _streams(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[_Stream]:
    hashes = _Hashes(_ROOM)
    for b in batches:
        ids, texts, size = [], [], 0
        told = np.array([], np.int64) if b.num_columns < 3 else np.unique(b.column(2).flatten().to_numpy(zero_copy_only=False))
        told = told.view(np.uint64)
        for i, t in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary())):
            words = (t.as_py() or b"").split()
            if len(words) < length:
                continue
            if size and size + len(words) > _STREAM_WORDS:
                yield _Stream(ids, texts, length, hashes, told)
                ids, texts, size = [], [], 0
            ids.append(i)
            texts.append(words)
            size += len(words)
        if ids:
            yield _Stream(ids, texts, length, hashes, told)


def _sketch(docs: DataFrame, length: int, bits: int) -> bytes:
    """One bit for each of 2**bits cells: whether two or more representatives fell into it."""
    slice_bits = min(_SLICE_BITS, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _streams(batches, length):
            cells, n = np.unique(s.runs[s.representatives()] >> np.uint64(64 - bits), return_counts=True)
            cells = np.repeat(cells, np.minimum(n, 2))  # twice is enough to know
            part = (cells >> np.uint64(slice_bits)).astype(np.int32)
            low = (cells & np.uint64((1 << slice_bits) - 1)).astype(np.uint32)
            parts, at = np.unique(part, return_index=True)
            packed = [c.tobytes() for c in np.split(low, at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(packed, pa.binary())], ["part", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for b in batches:
            for part, cells in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                total = seen.setdefault(part, np.zeros(1 << slice_bits, np.uint8))
                cells, n = np.unique(np.frombuffer(cells, np.uint32), return_counts=True)
                total[cells] = np.minimum(total[cells] + n, 2)
        for part, total in seen.items():
            row = zlib.compress(np.packbits(total > 1, bitorder="little").tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([row])], ["part", "cells"])

    schema = "part int, cells binary"
    merged = docs.mapInArrow(count, schema).repartition("part").mapInArrow(merge, schema)
    out = bytearray((1 << bits) // 8)
    size = (1 << slice_bits) // 8
    for row in merged.toLocalIterator():  # 2**bits / 8 bytes in all
        out[row.part * size : (row.part + 1) * size] = zlib.decompress(row.cells)
    return bytes(out)


def _told_cells(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """The documents that hold repeated cells of a sketch of 2**bits cells, with a list of these cells.

    Each cell is counted by the task that it is shuffled to, so the sketch may be of any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _streams(batches, length):
            places = s.representatives()
            cells, document = s.runs[places] >> np.uint64(64 - bits), s.document[places]
            order = np.lexsort((document, cells))
            cells, document = cells[order].view(np.int64), document[order]
            _, first, n = np.unique(cells, return_index=True, return_counts=True)
            many = np.repeat(n > 1, n)
            told = cells[first[n > 1]]
            # Cells hit twice here are settled: others hear of them once, and the documents' rows are dealt out.
            own = many & np.append(True, (np.diff(cells) != 0) | (np.diff(document) != 0))[: len(cells)]
            dealt = _mixed(cells[own].view(np.uint64) ^ _mixed(document[own].astype(np.uint64) + s.words[0]))
            ids = pa.array(s.ids).take(pa.array(np.concatenate([document[~many], document[own]])))
            hits = np.repeat(np.array([1, 2], np.int8), [(~many).sum(), own.sum() + len(told)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([cells[~many], dealt.view(np.int64), told])),
                    pa.concat_arrays([pa.array(np.concatenate([cells[~many], cells[own]])), pa.nulls(len(told), pa.int64())]),
                    pa.array(hits), pa.concat_arrays([ids, pa.nulls(len(told), ids.type)]),
                ],
                ["key", "cell", "hits", "told_id"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    cells = docs.mapInArrow(count, f"key long, cell long, hits byte, told_id {id_type}")
    hits = F.sum("hits").over(Window.partitionBy("key"))
    told = cells.withColumn("hits", hits).where("hits > 1 AND cell IS NOT NULL")
    told = told.groupBy("told_id").agg(F.collect_list("cell").alias("cells"))
    return docs.join(told.hint("merge"), docs["doc_id"].eqNullSafe(told["told_id"])).select("doc_id", "text", "cells")


def candidate_windows(docs: DataFrame, length: int = 35, max_sketch_bits: int = 30) -> DataFrame:
    """The windows that the sketch estimates to occur more than once: rows (hash, check, doc_id, span).

    Windows that a task finds repeated on its own are joined to spans, which are negative; a row with span 0 tells
    other tasks of such a window.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # Words have about 6 characters, and 2 of reach + 2 places hold a representative.
    cells = 16 * max(chars, 1) / 6 * 2 / (length // 5 + 2)
    bits = int(max(np.ceil(np.log2(cells)), 16))
    whole = bits <= max_sketch_bits
    if whole:
        sketch = spark.sparkContext.broadcast(_sketch(docs, length, bits))
    else:
        docs = _told_cells(docs, length, bits)

    def repeated(s: _Stream, cells: np.ndarray) -> np.ndarray:
        if not whole:
            return np.isin(cells, s.told)
        bit = np.frombuffer(sketch.value, np.uint8)[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)
        return (bit & 1).astype(bool)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _streams(batches, length):
            at = np.flatnonzero(s.inside & repeated(s, s.lowest >> np.uint64(64 - bits)))
            first = _runs(s.words, length)[at]
            second = _runs(_mixed(s.words), length)[at] >> np.uint64(32)
            order = np.lexsort((second, first))
            at, first, second = at[order], first[order], second[order].astype(np.int64)
            new = np.ones(len(at), bool)
            new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            groups = np.flatnonzero(new)
            many = np.diff(np.append(groups, len(at))) > 1
            single, told = groups[~many], groups[many]
            single = single[np.argsort(at[single])]  # neighbours share most of their row, which compresses
            # Windows found twice here are settled: neighbours join to spans, dealt out by place.
            known = np.sort(at[np.repeat(many, np.diff(np.append(groups, len(at))))])
            cut = np.ones(len(known), bool)
            cut[1:] = (np.diff(known) > 1) | (np.diff(s.document[known]) > 0)
            begin = np.flatnonzero(cut)
            size = np.diff(np.append(begin, len(known))) + length - 1
            begin = known[begin]
            places = np.concatenate([at[single], begin])
            document = s.document[places]
            span = (places - s.starts[document] << 32) + np.concatenate([np.full(len(single), length), size])
            span[len(single) :] *= -1
            ids = pa.array(s.ids).take(pa.array(document))
            keys = np.concatenate([first[single], _mixed(begin.astype(np.uint64) ^ first.sum()), first[told]])
            checks = np.concatenate([second[single], np.zeros(len(begin), np.int64), second[told]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)), pa.array(checks), pa.concat_arrays([ids, pa.nulls(len(told), ids.type)]),
                    pa.array(np.concatenate([span, np.zeros(len(told), np.int64)])),
                ],
                ["hash", "check", "doc_id", "span"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(candidates, f"hash long, check long, doc_id {id_type}, span long")


def repeated_spans(docs: DataFrame, length: int = 35, max_sketch_bits: int = 30) -> DataFrame:
    """Spans of words to remove: rows (doc_id, span), possibly overlapping.

    A span is the place of its first word, from 0, times 2**32 plus its number of words.
    ``max_sketch_bits`` bounds the sketch that every task may read: 2**30 bits are 128 MB, enough for
    about 1.9 GB of text.
    """
    found = candidate_windows(docs, length, max_sketch_bits)
    # Rows that aren't positive stand for windows known to be repeated.
    copies = F.sum(F.when(F.col("span") <= 0, 2).otherwise(1)).over(Window.partitionBy("hash", "check"))
    return found.withColumn("copies", copies).where("copies > 1 AND span != 0").select(
        "doc_id", F.abs("span").alias("span")
    )


def _kept(words: list[bytes], spans: list[int]) -> list[bytes]:
    """The words outside all spans."""
    covered = np.zeros(len(words) + 1, np.int64)
    spans = np.array(spans, np.int64)
    np.add.at(covered, spans >> 32, 1)
    np.add.at(covered, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]


_CUT = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("kept_text", T.StringType())


@F.arrow_udf(_CUT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts.cast(pa.binary()), spans):
        words = (text.as_py() or b"").split()
        kept = _kept(words, found.as_py()) if found.is_valid else words
        rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
    n, removed, kept = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["n_words", "n_removed", "kept_text"],
    )


def _with_cut(docs: DataFrame, length: int, max_sketch_bits: int) -> DataFrame:
    """Rows (row, cut): each document whole, and its words counted and text without repeats."""
    spans = repeated_spans(docs, length, max_sketch_bits).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    whole = docs.select(F.struct("*").alias("row"))
    both = whole.join(spans.hint("merge"), F.col("row.doc_id") == spans["doc_id"], "left")
    return both.select("row", _cut("row.text", "spans").alias("cut"))


def remove_repeats(docs: DataFrame, length: int = 35, max_sketch_bits: int = 30) -> DataFrame:
    """Remove every word covered by a window that occurs more than once.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Words are parted by ASCII
    white space and compared unchanged. Returns one row per document: doc_id, n_words, n_removed
    and kept_text, the kept words joined by one space. Null texts and texts without words have
    none and an empty kept_text; texts shorter than a window stay whole. An empty table gives no
    rows.
    """
    return _with_cut(docs.select("doc_id", "text"), length, max_sketch_bits).select("row.doc_id", "cut.*")


def without_repeats(docs: DataFrame, length: int = 35, max_sketch_bits: int = 30) -> DataFrame:
    """All documents and columns, with repeated windows cut from the texts.

    Texts without repeats stay as they are; the others keep their words joined by one space.
    """
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept_text")).otherwise(F.col("row.text"))
    return _with_cut(docs, length, max_sketch_bits).select(
        *((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns)
    )

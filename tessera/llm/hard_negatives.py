"""Hard negatives: rows that look like an anchor's positives but carry another label.

An anchor's positives are the rows of its own label with the highest inner product. Each positive opens
a window of scores somewhat below its own, and the best rows of other labels in the window are its hard
negatives.

Both steps are joins of anchors with all rows above a score threshold. A task keeps an inverted index of
a slice of rows: for each dimension the rows that have it indexed. The last dimensions of a row are left
out once what remains of its norm can't reach any threshold. Partial scores are summed along the index,
pairs whose remaining norms can't lift them over the threshold are dropped, and the rest are scored
exactly. Thresholds start near the top of a window and are lowered until the window is full; from then
on its worst entry is the threshold. Anchors are taken in blocks that fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ANCHORS = 4096  # anchors of a block, on average
_ROWS = 8192  # rows indexed at a time
_CHUNK = 256  # anchors joined with them at a time
_PANEL = 8  # dimensions that are indexed and summed together
_PAIRS = 1 << 16  # pairs scored exactly at a time
_MERGED = 256  # parts in which a window's finds are merged first
_SLACK = 1e-9  # relative; far above rounding errors
_FAR = np.iinfo(np.int64).max // 2  # beyond every score
_LARGEST = 1 << 27  # components up to this size can't overflow 64 bits in a few hundred dimensions


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of what is left of each vector before each panel and after the last."""
    cuts = range(0, vectors.shape[1] + _PANEL, _PANEL)
    return np.sqrt(np.stack([(vectors[:, c:] ** 2).sum(axis=1) for c in cuts], axis=1)) * (1 + _SLACK)


class _Index:
    """An inverted index of rows for scores from ``reach`` times an anchor's norm.

    A row is listed in a panel of dimensions as long as what is left of its norm can reach that far.
    """

    def __init__(self, rows: np.ndarray, reach: float):
        rows = rows.astype(float)
        rest = _remaining_norms(rows)
        panels = (rest[:, :-1] >= reach).sum(axis=1)
        self.order = np.argsort(-panels, kind="stable")  # the rows of every panel come first
        self.rows, self.rest, self.panels = rows[self.order], rest[self.order], panels[self.order]
        self.listed = [int((panels > p).sum()) for p in range(rest.shape[1] - 1)]

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, row) that may score at least the anchor's ``least``."""
        n = self.listed[0]
        score, left = np.zeros((len(anchors), n)), _remaining_norms(anchors)
        able = np.zeros(score.shape, bool)
        for p, listed in enumerate(self.listed):
            if not listed:
                break
            panel = slice(p * _PANEL, (p + 1) * _PANEL)
            score[:, :listed] += anchors[:, panel] @ self.rows[:listed, panel].T
            last = p + 1 == len(self.listed) or not self.listed[p + 1]
            if last or 2 * p >= len(self.listed):
                end = np.minimum(p + 1, self.panels[:n])
                able = score + left[:, end] * self.rest[np.arange(n), end] >= least[:, None] - 0.5
                if able.mean() < 1 / 16:
                    break
        a, r = np.nonzero(able)
        return a, self.order[r]


def _threshold_join(anchors: np.ndarray, rows: np.ndarray, index: _Index, least: np.ndarray):
    """All (anchor, row, score) with a score of at least the anchor's ``least``."""
    found = []
    a, r = index.candidates(anchors.astype(float), least)
    for at in range(0, len(a), _PAIRS):
        i, j = a[at : at + _PAIRS], r[at : at + _PAIRS]
        score = np.einsum("ij,ij->i", anchors[i], rows[j])
        enough = score >= least[i]
        found.append((i[enough], j[enough], score[enough]))
    return map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 3


class _Windows:
    """The best rows found so far in every anchor's windows [low, high] of scores."""

    def __init__(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool):
        self.anchors, self.ids, self.labels, self.low, self.high = anchors, ids, labels, low, high
        self.k, self.same = k, same
        self.worst = low.copy()  # what a row must score to enter
        self.exists = low <= high
        self.full = ~self.exists
        empty = np.empty(0, np.int64)
        self.found = [[(empty, empty)] * low.shape[1] for _ in ids]
        self.norms = np.sqrt((anchors.astype(float) ** 2).sum(axis=1))

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Enter a slice of rows."""
        longest = np.sqrt((rows.astype(float) ** 2).sum(axis=1).max()) * (1 + _SLACK)
        bottom = -np.ceil(self.norms * longest) - 1
        for at in range(0, len(self.ids), _CHUNK):
            todo = np.arange(at, min(at + _CHUNK, len(self.ids)))
            todo = todo[self.exists[todo].any(axis=1)]
            top = np.minimum(np.where(self.exists[todo], self.high[todo], _FAR).min(axis=1), -bottom[todo])
            step = np.maximum(top - self._floor(todo, bottom), 0) / 8
            while len(todo):
                floor = self._floor(todo, bottom)
                least = np.where(self.full[todo].all(axis=1), floor, np.maximum(np.floor(top - step), floor)).astype(np.int64)
                index = _Index(rows, (least / np.maximum(self.norms[todo], _SLACK)).min())
                if index.listed[0]:
                    self._enter(todo, least, ids, labels, rows, index)
                # With a lower threshold, rows above the last one are found again and count once.
                again = least > self._floor(todo, bottom)
                todo, top, step = todo[again], top[again], 4 * step[again]

    def _floor(self, anchors: np.ndarray, bottom: np.ndarray) -> np.ndarray:
        """The lowest score with which a row can still enter any of the anchors' windows."""
        return np.maximum(np.where(self.exists[anchors], self.worst[anchors], _FAR).min(axis=1), bottom[anchors])

    def _enter(self, todo, least, ids, labels, rows, index) -> None:
        a, r, score = _threshold_join(self.anchors[todo], rows, index, least)
        fits = (labels[r] == self.labels[todo[a]]) == self.same
        fits &= ids[r] != self.ids[todo[a]]
        a, r, score = a[fits], r[fits], score[fits]
        order = np.lexsort((ids[r], -score, a))
        a, found, score = a[order], ids[r[order]], score[order]
        ends = np.searchsorted(a, np.arange(len(todo) + 1))
        for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            if start < end:
                self._merge(todo[i], score[start:end], found[start:end])

    def _merge(self, anchor: int, score: np.ndarray, ids: np.ndarray) -> None:
        for w, (old_score, old_ids) in enumerate(self.found[anchor]):
            # Scores fall; of a window's rows only the first few can matter, but repeats of a row count once.
            begin = np.searchsorted(-score, -self.high[anchor, w])
            end = np.searchsorted(-score, -self.worst[anchor, w], "right")
            if begin < end:
                s, i = np.append(old_score, score[begin:end]), np.append(old_ids, ids[begin:end])
                order = np.lexsort((i, -s))
                s, i = s[order], i[order]
                new = np.append(True, (s[1:] != s[:-1]) | (i[1:] != i[:-1]))
                s, i = s[new][: self.k], i[new][: self.k]
                self.found[anchor][w] = s, i
                if len(s) == self.k:
                    self.worst[anchor, w], self.full[anchor, w] = s[-1], True


def _best_in_windows(rows: DataFrame, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> DataFrame:
    """Rows (anchor, window, rank, vec_id, score): the ``k`` best rows of each window of each anchor."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, size = [], 0
        for b in batches:
            vectors = b.column(2).flatten().to_numpy().reshape(b.num_rows, -1)
            held.append((b.column(0).to_numpy(), b.column(1).to_numpy(), vectors))
            size += b.num_rows
            if size >= _ROWS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield tuple(map(np.concatenate, zip(*held)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(anchors, ids, labels, low, high, k, same)
        for part in slices(batches):
            for at in range(0, len(part[0]), _ROWS):
                windows.add(*(x[at : at + _ROWS] for x in part))
        for anchor, found in enumerate(windows.found):
            for window, (score, vec_id) in enumerate(found):
                if len(score):
                    place = [pa.array(np.full(len(score), x, np.int32)) for x in (anchor, window)]
                    yield pa.RecordBatch.from_arrays([*place, pa.array(vec_id), pa.array(score)], ["anchor", "window", "vec_id", "score"])

    found = rows.mapInArrow(run, "anchor int, window int, vec_id long, score long").distinct()
    order = [F.desc("score"), "vec_id"]
    part = Window.partitionBy("anchor", "window", F.pmod(F.xxhash64("vec_id"), F.lit(_MERGED))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    whole = Window.partitionBy("anchor", "window").orderBy(*order)
    return found.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)


def _mine_block(rows: DataFrame, block: list, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    spark = rows.sparkSession
    ids, labels = (np.array([r[c] for r in block], np.int64) for c in (0, 1))
    anchors = np.array([r[2] for r in block], np.int64)
    rows = rows.where(F.size("embedding") == anchors.shape[1])
    every = np.full((len(ids), 1), _FAR)
    likes = _best_in_windows(rows, anchors, ids, labels, -every, every, positives, True).collect()
    low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
    chosen = []
    for r in likes:  # at most ``positives`` for each anchor of the block
        low[r["anchor"], r["rank"] - 1] = -(-lowest * r["score"] // 100)
        high[r["anchor"], r["rank"] - 1] = highest * r["score"] // 100
        chosen.append((r["anchor"], r["rank"] - 1, int(ids[r["anchor"]]), r["vec_id"], r["score"]))
    found = _best_in_windows(rows, anchors, ids, labels, low, high, negatives, False)
    found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    pairs = spark.createDataFrame(chosen, "anchor int, window int, anchor_id long, positive_id long, positive_score long")
    return found.join(F.broadcast(pairs), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90
) -> DataFrame:
    """The best rows of other labels that score ``lowest`` to ``highest`` percent of each positive.

    ``rows`` and ``anchors`` have vec_id and label (whole numbers) and embedding, an array of whole
    numbers; other columns are ignored. Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score), ranks from 1. Higher scores come first, then smaller ids.

    An anchor is never its own positive. Rows that hold a null anywhere, a component above 2^27 or
    fewer or more components than the anchors take no part. A row that is repeated counts once.
    Windows without rows, and anchors without positives or with none above zero, give no rows.
    """
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<long>")]
    usable = F.expr(f"forall(embedding, x -> x is not null and abs(x) <= {_LARGEST}) and size(embedding) > 0")
    rows, anchors = (
        t.select(*columns).where("vec_id is not null and label is not null and embedding is not null").where(usable)
        for t in (rows, anchors)
    )
    anchors = anchors.dropDuplicates(["vec_id"])
    blocks = anchors.count() // _ANCHORS + 1
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    mined = []
    for b in range(blocks):
        if block := dealt.where(F.col("block") == b).drop("block").collect():
            mined.append(_mine_block(rows, block, positives, negatives, lowest, highest))
    if not mined:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, mined)

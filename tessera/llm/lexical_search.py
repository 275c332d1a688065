"""Ranked search for words in all documents, exact, with ball trees of sparse vectors.

A document's score for an item is an inner product: the weights of the item's terms times the
document's values of these terms, both whole numbers. Each task arranges its documents in ball trees:
a node knows the centroid of its documents and the radius around it that holds them all, which bounds
the score of each of them. Per item, nodes are opened from the highest bound down until no bound
reaches the scores already found; documents of opened leaves are scored exactly.

Only terms of the items matter, so documents are stored once as counts of these terms. Items are
taken in blocks whose terms fit in memory; each block goes through all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

_BLOCK_CELLS = 1 << 21  # items of a block times its different terms
_TREE_ENTRIES, _TREE_VECTORS = 1 << 20, 1 << 15  # term counts and different vectors in one tree
_LEAF = 64  # different vectors in a leaf
_MERGED = 256  # parts in which an item's finds are merged first
_SLACK = 1e-9  # relative; far above the rounding errors of sums of a few thousand doubles
# Letters, digits and all characters beyond ASCII belong to terms; A-Z become a-z, all else a space.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_FOLDED).split() if text else []


def _blocks(items: DataFrame) -> Iterator[tuple[list, dict[bytes, int], list[list[int]]]]:
    """Blocks of items as (item ids, {term: number}, numbers of each item's terms)."""
    whole = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    ids, numbers, found = [], {}, []
    for item_id, text in whole.toLocalIterator():
        terms = set(terms_of(text.encode()))
        if ids and (len(ids) + 1) * len(terms.union(numbers)) > _BLOCK_CELLS:
            yield ids, numbers, found
            ids, numbers, found = [], {}, []
        ids.append(item_id)
        found.append([numbers.setdefault(t, len(numbers)) for t in sorted(terms)])
    if ids:
        yield ids, numbers, found


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Rows (doc_id, n, term, tf): a document's length in terms, and how often it holds numbered ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, ends, term, tf = [], [0], [], []
            for text in b.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                counts = Counter(map(numbers.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                term.extend(counts)
                tf.extend(counts.values())
                ends.append(len(term))
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tf, pa.int32())),
                ],
                ["doc_id", "n", "term", "tf"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, term array<int>, tf array<int>")


class _Vectors:
    """Sparse vectors of whole numbers, one after the other in flat arrays."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, sizes: np.ndarray):
        self.terms, self.values, self.sizes = terms, values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> _Vectors:
        sizes = self.sizes[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes)
        return _Vectors(self.terms[at], self.values[at], sizes)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Each vector's inner product with ``dense``; no vector is empty."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts)


class _Ball:
    """A node: a bound of its documents' scores for every item, and its halves or its vectors."""

    def __init__(self, vectors: _Vectors, rows: np.ndarray, weights: np.ndarray, lengths: np.ndarray):
        centre = np.bincount(vectors.terms, vectors.values, len(weights)) / len(rows)
        squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts)
        size = centre @ centre
        from_centre = squares - 2 * vectors.times(centre) + size
        # Rounded up, so that the ball holds all its vectors and no bound is below a true score.
        radius = math.sqrt(max(from_centre.max(), 0.0) + _SLACK * (squares.max() + size))
        self.bounds = (centre @ weights + radius * lengths) * (1 + _SLACK) + 1
        self.halves, self.vectors, self.rows = (), vectors, rows
        if len(rows) > _LEAF:
            far = self._dense(vectors, int(from_centre.argmax()), len(weights))
            other = self._dense(vectors, int((squares - 2 * vectors.times(far)).argmax()), len(weights))
            order = np.argsort(vectors.times(far - other), kind="stable")
            halves = np.split(order, [len(rows) // 2])
            self.halves = [_Ball(vectors.take(h), rows[h], weights, lengths) for h in halves]
            self.vectors = None

    @staticmethod
    def _dense(vectors: _Vectors, row: int, dimensions: int) -> np.ndarray:
        one = slice(vectors.starts[row], vectors.starts[row] + vectors.sizes[row])
        return np.bincount(vectors.terms[one], vectors.values[one], dimensions)


def _search(root: _Ball, item: int, weights: np.ndarray, ids: list[list], best: list[tuple], k: int) -> list[tuple]:
    """The ``k`` best of ``best`` and the tree's documents for an item, as (-score, doc_id)."""
    queue = [(-root.bounds[item], 0, root)]
    opened = 1
    while queue:
        bound, _, ball = heapq.heappop(queue)
        least = -best[-1][0] if len(best) == k else 1
        if -bound < least:
            break
        for half in ball.halves:
            if half.bounds[item] >= least:
                heapq.heappush(queue, (-half.bounds[item], opened, half))
                opened += 1
        if not ball.halves:
            scores = ball.vectors.times(weights)
            hits = np.flatnonzero(scores >= least)
            found = [(-int(scores[h]), i) for h in hits for i in ids[ball.rows[h]]]
            if found:
                best = heapq.nsmallest(k, best + found)
    return best


def _searched(items: list[list[int]], weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Search stored term counts: rows (item, doc_id, score), the ``k`` best of each task."""
    weights = np.zeros((len(weight), len(items)), np.int64)
    for i, terms in enumerate(items):
        weights[terms, i] = weight[terms]
    lengths = np.sqrt((weights.astype(float) ** 2).sum(axis=0))
    real = weights.astype(float)
    by_item = np.ascontiguousarray(weights.T)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Ball, list[list]]]:
        same: dict[tuple[bytes, bytes], list] = {}
        entries = 0
        for b in batches:
            ids, n = b.column(0).to_pylist(), b.column(1).to_pylist()
            ends = b.column(2).offsets.to_numpy()
            terms, tf = (b.column(c).values.to_numpy().astype(np.int64) for c in (2, 3))
            m = np.array([10 + 90 * x * n_docs // n_terms for x in n], np.int64)
            values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, np.diff(ends)))
            for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                # Equal vectors have equal scores, so only the first k of their ids can be among the best.
                order = start + np.argsort(terms[start:end])
                copies = same.setdefault((terms[order].tobytes(), values[order].tobytes()), [])
                entries += 0 if copies else end - start
                copies.append(ids[i])
                if len(copies) > 2 * k:
                    copies[:] = heapq.nsmallest(k, copies)
                if entries >= _TREE_ENTRIES or len(same) >= _TREE_VECTORS:
                    yield tree(same)
                    same, entries = {}, 0
        if same:
            yield tree(same)

    def tree(same: dict[tuple[bytes, bytes], list]) -> tuple[_Ball, list[list]]:
        terms, values = (np.frombuffer(b"".join(x), np.int64) for x in zip(*same))
        vectors = _Vectors(terms, values, np.array([len(t) // 8 for t, _ in same]))
        return _Ball(vectors, np.arange(len(same)), real, lengths), [heapq.nsmallest(k, c) for c in same.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        id_type = first.schema.field(0).type
        best: list[list[tuple]] = [[] for _ in items]
        for root, ids in trees(chain([first], batches)):
            for i in range(len(items)):
                best[i] = _search(root, i, by_item[i], ids, best[i], k)
        found = [(i, doc_id, -score) for i, b in enumerate(best) for score, doc_id in b]
        if found:
            item, doc_id, score = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), pa.array(doc_id, id_type), pa.array(score, pa.int64())],
                ["item", "doc_id", "score"],
            )

    return run


def _search_block(docs: DataFrame, ids: list, numbers: dict[bytes, int], items: list[list[int]], id_field, k: int) -> DataFrame:
    counts = stored(_term_counts(docs, numbers), "search-terms")
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, df in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holding[term] = df  # one row for each of the block's terms at most
    weight = np.array([int(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = counts.where("size(term) > 0 and doc_id is not null").mapInArrow(
        _searched(items, weight, n_docs, n_terms, k), f"item int, doc_id {id_type}, score long"
    )
    order = [F.desc("score"), "doc_id"]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGED))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {id_field}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: rows (item_id, rank, doc_id, score).

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Ranks start
    from 1, and of equal scores the smaller doc_id comes first. Documents without a term of the item
    are never returned, so an item may have fewer rows, or none if its text is null or has no terms.
    Rows with the same item_id are one item with the terms of all. Documents without an id count in the
    statistics but aren't returned.
    """
    id_field = items.schema["item_id"].dataType.simpleString()
    parts = [_search_block(docs, *block, id_field, k) for block in _blocks(items)]
    if not parts:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {id_field}, rank int, doc_id {id_type}, score long")
    return reduce(DataFrame.unionByName, parts)

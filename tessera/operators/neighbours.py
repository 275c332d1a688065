"""The nearest rows of every row, exact, without comparing all pairs.

Some of the points serve as pivots, and every point belongs to the cell of its nearest pivot. The
nearest points within the cell give each point a radius that holds all its neighbours; it then visits
only those other cells that its radius reaches into. Points with equal values are searched once, so a
value that many rows share costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources.tables import write_table

_CELL = 2000  # different points in a cell, on average
_PIVOTS = 2048  # at most; beyond that cells grow
_CHUNK = 256  # points compared with a cell at a time
_SLACK = 1 + 1e-9  # far above rounding errors


def _points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.subtract.outer(x, y) ** 2 for x, y in zip(a.T, b.T)))


def nearest_rows(df: DataFrame, key: str, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row by Euclidean distance: (key, rank, similar, distance).

    ``key`` is a unique whole number and the ``columns`` hold finite numbers. Ranks count from 1; equal
    distances go by the smaller key. With fewer than ``k`` other rows, all are returned.
    """
    values = F.array(*[F.col(c).cast("double") for c in columns])
    rows = df.select(F.col(key).cast("long").alias("id"), values.alias("x"))
    # No row needs more of the rows equal to it, or to a neighbour, than the first k and itself.
    place = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    first = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    points = first.groupBy("x").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    points = write_table(points, work_dir(df.sparkSession, "points"))
    wanted = int(min(max(points.count() // _CELL, k + 1), _PIVOTS))
    chosen = points.orderBy(F.xxhash64("x"), "x").limit(wanted).select("x").collect()
    pivots = np.array([r[0] for r in chosen], float).reshape(-1, len(columns))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _CHUNK):
                b = whole.slice(at, _CHUNK)
                away = _distances(_points(b["x"]), pivots)
                reach = np.sort(away, axis=1)[:, k] if len(pivots) > k else np.full(len(away), np.inf)
                cell = pa.array(away.argmin(axis=1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([cell, b["x"], b["ids"], pa.array(reach)], ["cell", "x", "ids", "reach"])

    def narrow(cell: pa.Table) -> pa.Table:
        x, reach = _points(cell["x"]), cell["reach"].to_numpy().copy()
        if len(x) > k:
            for at in range(0, len(x), _CHUNK):
                near = np.partition(_distances(x[at : at + _CHUNK], x), k, axis=1)[:, k]  # itself is one of them
                reach[at : at + _CHUNK] = np.minimum(reach[at : at + _CHUNK], near)
        return cell.set_column(3, "reach", pa.array(reach))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = _distances(pivots, pivots)
        for whole in batches:
            for at in range(0, whole.num_rows, _CHUNK):
                b = whole.slice(at, _CHUNK)
                own, away = b["cell"].to_numpy(), _distances(_points(b["x"]), pivots)
                home = away[np.arange(len(own)), own][:, None]
                with np.errstate(divide="ignore", invalid="ignore"):
                    border = (away**2 - home**2) / (2 * between[own])  # distance to the other cell's border
                reached = ~(border > b["reach"].to_numpy()[:, None] * _SLACK + 1e-9 * away)
                i, cell = np.nonzero(reached)
                one = pa.array(i)
                first = pa.array([ids[0] for ids in b["ids"].to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int32)), first.take(one), b["x"].take(one), b["reach"].take(one)], ["cell", "first", "x", "reach"]
                )

    def search(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        out = []
        if visitors.num_rows and cell.num_rows:
            x, ids = _points(cell["x"]), cell["ids"].to_pylist()
            owner, ids = np.repeat(np.arange(len(ids)), [len(i) for i in ids]), np.concatenate(ids)
            reach = visitors["reach"].to_numpy() * _SLACK
            for at in range(0, visitors.num_rows, _CHUNK):
                part = visitors.slice(at, _CHUNK)
                away = _distances(_points(part["x"]), x)[:, owner]
                for i, (first, row) in enumerate(zip(part["first"].to_pylist(), away)):
                    near = np.flatnonzero(row <= reach[at + i])
                    best = near[np.lexsort((ids[near], row[near]))][: k + 1]
                    out.append((np.full(len(best), first), ids[best], row[best]))
        columns = map(np.concatenate, zip(*out)) if out else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table(dict(zip(("first", "similar", "distance"), map(pa.array, columns))))

    members = "cell int, x array<double>, ids array<long>, reach double"
    cells = points.mapInArrow(deal, members)
    cells = write_table(cells.groupBy("cell").applyInArrow(narrow, members), work_dir(df.sparkSession, "cells"))
    visits = cells.mapInArrow(visit, "cell int, first long, x array<double>, reach double")
    found = visits.groupBy("cell").cogroup(cells.groupBy("cell")).applyInArrow(search, "first long, similar long, distance double")
    order = F.row_number().over(Window.partitionBy("first").orderBy("distance", "similar"))
    best = found.withColumn("place", order).where(F.col("place") <= k + 1)
    lists = best.groupBy("first").agg(F.sort_array(F.collect_list(F.struct("distance", "similar"))).alias("near"))
    lists = lists.join(points.select(F.col("ids")[0].alias("first"), "x"), "first").select("x", "near")
    others = F.slice(F.filter("near", lambda n: n["similar"] != F.col("id")), 1, k)
    return rows.join(lists, "x").select("id", F.posexplode(others).alias("place", "n")).select(
        F.col("id").alias(key), (F.col("place") + 1).alias("rank"), "n.similar", "n.distance"
    )

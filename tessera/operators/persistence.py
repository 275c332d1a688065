"""Keeping an input in memory (spilling to disk) for the length of a multi-pass step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@dataclass
class _Kept:
    df: DataFrame
    users: int = 0


_kept: list[_Kept] = []
_changes = Lock()


def _enter(df: DataFrame, level: StorageLevel) -> _Kept | None:
    for entry in _kept:
        if entry.df.sameSemantics(df):
            return entry
    now = df.storageLevel
    if now.useMemory or now.useDisk:
        return None  # persisted by the caller, who also releases it
    _kept.append(_Kept(df.persist(level)))
    return _kept[-1]


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` while the block runs and release it afterwards.

    Spark keeps one copy for all DataFrames with an equal plan, so blocks on such DataFrames, nested
    or in other threads, share it and the last one to end releases it. What the caller has persisted
    stays persisted. Blocks lost with an executor are recomputed from the lineage.
    """
    with _changes:
        entry = _enter(df, level)
        if entry:
            entry.users += 1
    try:
        yield df
    finally:
        with _changes:
            if entry:
                entry.users -= 1
                if not entry.users:
                    _kept.remove(entry)
                    entry.df.unpersist()

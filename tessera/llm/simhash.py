"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles; fingerprints that differ in few
bits are linked, and documents connected by links form one group.

Links are found by equality joins only. Cut into two segments, two fingerprints that differ in at
most three bits have a segment that differs in at most one. So each fingerprint is indexed under
both segments with one bit left out, for every bit: equal keys are candidates, and the full
distance decides. A key that many different fingerprints share is cut again the same way within
the bits that are still free, until at most eight are, so no key's candidates grow without bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import drop_documents, stored

_digest = partial(xxhash.xxh64_intdigest, seed=42)
_SLICE = 1 << 20  # shingles whose bits are counted at a time
_SPREAD = 20_000  # fingerprints indexed in one task
_PAIRS = 1 << 21  # compared pairs held at a time


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text: each bit is 1 if more than half of the shingle hashes set it.

    A-Z are lower-cased, words are parted by ASCII white space, and a text shorter than a shingle
    is one shingle. A text without words, or null, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(_digest, grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint), one per document; the fingerprint is a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def _bits(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x.view(np.uint64))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as (a, b), one at most for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        for k in (root[i], root[j], i, j):
            np.minimum.at(root, k, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _close_pairs(key: np.ndarray, value: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Links between values of equal key; both arrays are sorted by key."""
    at, step, held, size = np.arange(len(key)), 0, [], 0
    while len(at):
        step += 1
        at = at[at + step < len(key)]
        at = at[key[at + step] == key[at]]
        near = at[_bits(value[at] ^ value[at + step]) <= max_bits]
        held.append((value[near], value[near + step]))
        size += len(near)
        if size > _PAIRS or not len(at):
            yield _forest(*map(np.concatenate, zip(*held)))
            held, size = [], 0


def _link_sorted(max_bits: int):
    """Links within each key of batches that arrive sorted by key; a key may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = value = np.empty(0, np.int64)
        for b in batches:
            key = np.concatenate([key, b.column(0).to_numpy()])
            value = np.concatenate([value, b.column(1).to_numpy()])
            if not len(key):
                continue
            whole = np.searchsorted(key, key[-1])
            yield from _as_batches(key[:whole], value[:whole], max_bits)
            key, value = key[whole:], value[whole:]
        yield from _as_batches(key, value, max_bits)

    return run


def _as_batches(key: np.ndarray, value: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    for a, b in _close_pairs(key, value, max_bits):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def link_fingerprints(distinct: DataFrame, max_bits: int = 3, group_limit: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` (0 to 3) apart.

    ``distinct`` has one column of different fingerprints. Fingerprints within reach of each other
    end up connected, directly or over others within reach; not every such pair is listed.
    Keys shared by more than ``group_limit`` fingerprints are cut further.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments guarantee a match for up to 3 differing bits")
    (name,) = distinct.columns
    # Every fingerprint becomes 64 rows, so they are spread by number; the input may lie in a few files.
    tasks = min(distinct.count() // _SPREAD, 10_000) + 1
    level = distinct.repartition(tasks, name).select(
        F.col(name).alias("value"), F.lit(0).cast("long").alias("key"), F.lit(0).alias("start")
    )
    links, width = None, 64
    while True:
        half = width // 2
        mask = (1 << half) - 1
        # Segment 0 or 1 with one bit left out; the other segment is what stays free.
        variants = F.expr(
            f"""explode(transform(sequence(0, {width - 1}), i -> struct(
                xxhash64(key, i, shiftrightunsigned(value, start + {half} * (i div {half}))
                    & {mask}L & ~shiftleft(1L, cast(i % {half} as int))) AS key,
                cast(start + {half} * (1 - i div {half}) as int) AS start)))"""
        )
        keyed = level.select("value", variants.alias("v")).select("v.key", "value", "v.start")
        shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        # Spark takes both sides for as small as the fingerprints they were made from, so it would broadcast one.
        keyed = stored(keyed.join(shared.hint("merge"), "key"), "simhash-keys")
        last = half <= 8
        near = keyed if last else keyed.where(F.col("n") <= group_limit)
        found = (
            near.select("key", "value").repartition("key").sortWithinPartitions("key")
            .mapInArrow(_link_sorted(max_bits), "a long, b long")
        )
        links = found if links is None else links.unionByName(found)
        level = keyed.where(F.col("n") > group_limit).select("value", "key", "start")
        if last or level.isEmpty():
            return links
        width = half


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group near-duplicate documents: rows (doc_id, fingerprint, component_id), one per document.

    ``docs`` needs doc_id and text; other columns are ignored. ``component_id`` is the smallest
    doc_id of the group, the document's own if nothing is near it. Equal texts have equal
    fingerprints and are linked once, however many there are. Texts that are null or have no
    words have fingerprint zero and link like any other. An empty table gives no rows.

    All tables here grow with the corpus, so they are joined by shuffles rather than broadcast.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    classes = stored(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes"
    )
    links = link_fingerprints(classes.select("fingerprint"), max_bits)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = classes.join(parts.hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    heads = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = classes.join(heads.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents that remain when each near-duplicate group keeps its smallest doc_id.

    Null texts and texts without words are near each other, so one of them stays. An empty table stays
    empty.
    """
    return drop_documents(docs, near_duplicates(docs, shingle, max_bits).where("doc_id != component_id"))

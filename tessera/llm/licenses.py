"""Find license notices in documents by how well known notices help to compress them.

Words such as "license" or "copyright" are cues. The words around a cue form a block, which is compressed
on its own and with each template as zstandard dictionary. Templates are ranked by the bytes they save, and
the first one whose wording differs in few enough words is the notice. Similar licenses may save the same but for
a few bytes, so of templates that come this close to the first the one with the fewest differing words wins,
and of equal ones the longest.
Texts are compared word by word, so line breaks and comment signs don't matter.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_texts import common_notices

_CLOSE = 16  # bytes: templates that save this much less than the first may still be the notice
CUES = r"(?i)licen[cs]e|copyright|warrant|creative\W+commons|all\W+rights\W+reserved|public\W+domain"
_CUE = re.compile(CUES, re.ASCII)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def _lower_words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def _places(wanted: np.ndarray, words: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Where in ``words`` a template lies with at most ``most`` missing and added words.

    Places (start, end) don't overlap; those with fewer differences go first.
    """
    n, step = len(words), 1 << 32
    added = np.arange(n + 1) * step
    # For every end: the fewest differences times ``step``, plus the words from the start to the last one.
    best = np.arange(n, -1, -1)
    for w in wanted:
        row = best + step
        np.minimum(row[1:], best[:-1], out=row[1:], where=words == w)
        best = np.minimum.accumulate(row - added) + added
    ends = np.flatnonzero(best < (most + 1) * step)
    free, places = np.ones(n, bool), []
    for cost, end in sorted(zip(best[ends].tolist(), ends.tolist())):
        start = n - cost % step
        if start < end and free[start:end].all():
            free[start:end] = False
            places.append((start, end))
    return places


def _differences(wanted: list[str], words: list[str]) -> list[str]:
    """The fewest missing (-) and added (+) words that turn one list into the other."""
    ids = {w: i for i, w in enumerate({*wanted, *words})}
    there, at = np.array([ids[w] for w in words]), np.arange(len(words) + 1)
    best, missing = at, []
    for w in wanted:
        row = best + 1
        np.minimum(row[1:], best[:-1], out=row[1:], where=there == ids[w])
        row = np.minimum.accumulate(row - at) + at
        missing.append(np.packbits(row == best + 1))
        best = row
    i, j, changed = len(wanted), len(words), []
    while i or j:
        if i and j and wanted[i - 1] == words[j - 1]:
            i, j = i - 1, j - 1
        elif i and missing[i - 1][j >> 3] >> (7 - (j & 7)) & 1:
            i -= 1
            changed.append(f"-{wanted[i]}")
        else:
            j -= 1
            changed.append(f"+{words[j]}")
    return changed[::-1]


class _Templates:
    """Dictionaries made of each template, and the templates' words."""

    def __init__(self, notices: dict[str, list[str]], tolerance: float):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.templates = []
        self.ids: dict[str, int] = {}
        for name, text in sorted((name, text) for name, texts in notices.items() for text in texts):
            words = _lower_words(text)
            raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            ids = np.array([self.ids.setdefault(w, len(self.ids)) for w in words], np.int64)
            self.templates.append((name, words, ids, int(tolerance * len(words)), raw))
        self.counts = np.array([np.bincount(t[2], minlength=len(self.ids)) for t in self.templates])
        self.counts = self.counts.reshape(len(self.templates), len(self.ids))
        self.least = np.array([len(t[1]) - t[3] for t in self.templates])
        self.longest = np.array([len(t[1]) + t[3] for t in self.templates])

    def _possible(self, block: np.ndarray) -> np.ndarray:
        """The templates of which a block holds enough words, in any order, to differ in few."""
        known = np.bincount(block[block >= 0], minlength=len(self.ids))
        return np.flatnonzero(np.minimum(self.counts, known).sum(1) >= self.least)

    def _saved(self, block: bytes, possible: np.ndarray) -> list[tuple[int, int]]:
        """(saved bytes, template), the largest saving first."""
        alone, saved = len(self.plain.compress(block)), []
        for k in possible.tolist():
            # A compressor is too large to keep one for each template.
            primed = zstandard.ZstdCompressor(level=3, dict_data=self.templates[k][4])
            saved.append((alone - len(primed.compress(block)), k))
        return sorted(saved, key=lambda s: (-s[0], s[1]))

    def notices(self, text: str) -> Iterator[tuple[str, int, int, int, list[str]]]:
        """All notices of a text as (name, start, length, saved bytes, differences), from first to last."""
        starts, ids = array("q"), array("q")
        for m in _WORD.finditer(text):
            starts.append(m.start())
            ids.append(self.ids.get(m[0].lower(), -1))
        words, done = np.array(ids, np.int64), 0
        for cue in _CUE.finditer(text):
            at = bisect_right(starts, cue.start()) - 1
            if at < done:
                continue  # inside the last notice
            reach, closer = 0, int(self.longest.max(initial=0))
            while reach != closer:
                # No template that is left reaches further from the cue than this.
                reach = closer
                low, high = max(done, at - reach), at + reach + 1
                possible = self._possible(words[low:high])
                closer = int(self.longest[possible].max(initial=0))
            if not len(possible):
                continue
            high = min(high, len(ids))
            own = _lower_words(text[starts[low] : _WORD.match(text, starts[high - 1]).end()])
            winners, enough = [], None
            for saved, k in self._saved(" ".join(own).encode(), possible):
                if enough is not None and saved < enough:
                    break
                name, wanted, wanted_ids, most, _ = self.templates[k]
                for first, end in _places(wanted_ids, words[low:high], most):
                    if first <= at - low < end:
                        enough = saved - _CLOSE if enough is None else enough
                        changed = _differences(wanted, own[first:end])
                        winners.append((len(changed), first - end, -saved, name, low + first, low + end, changed))
            if winners:
                _, _, saved, name, first, done, changed = min(winners)
                start, stop = starts[first], _WORD.match(text, starts[done - 1]).end()
                yield name, start, stop - start, -saved, changed


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, tolerance: float = 0.2) -> DataFrame:
    """The license notices in every document's whole text.

    ``docs`` needs doc_id and text; other columns are ignored. ``notices`` maps names to
    template texts, by default those of common licenses. Only notices that hold a match of ``CUES`` are found.
    Returns a row per notice: doc_id, license, start and length (in characters, from 0),
    saved_bytes (how much smaller the template makes the words around the notice), and differences, the missing (-) and added (+) words. A notice is confirmed if
    these are at most ``tolerance`` times the template's words. Documents without a notice, null
    and empty texts give no rows.
    """
    notices = common_notices() if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Templates(notices, tolerance)
        for b in batches:
            owner, rows = [], []
            for i, text in enumerate(b.column(1).to_pylist()):
                for notice in templates.notices(text):
                    owner.append(i)
                    rows.append(notice)
            if rows:
                kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string())]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(owner)), *columns], names)

    names = ["doc_id", "license", "start", "length", "saved_bytes", "differences"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, license string, start int, length int, saved_bytes int, differences array<string>"
    return docs.select("doc_id", "text").where(F.col("text").rlike(CUES)).mapInArrow(run, schema)

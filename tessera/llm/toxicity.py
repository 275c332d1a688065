"""Toxic words and documents by a linear-chain conditional random field.

Each word of a text is tagged clean or toxic. A tag depends on the word's own features (the word, its
first and last characters) and on the tag before it. Documents are labelled as a whole, so the
training tags are derived first: in a toxic document, words with a feature that toxic documents
share and clean ones lack are tagged toxic. Forward-backward then gives every word's probability; a
document scores the highest of them and reports where the toxic words are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.remembered import Remembered

_WEIGHTS = 1 << 18  # features are hashed to this many weights
_ROOM = 96 << 20  # bytes of words whose weight a task keeps
_BATCH_WORDS = 1 << 20
_AROUND = b"".join(bytes([c]) for c in range(128) if not chr(c).isalnum())


def word_features(word: bytes) -> list[bytes]:
    """A word without signs around it, in lower case, and its beginnings and endings."""
    text = word.strip(_AROUND).decode("utf-8", "replace").lower()
    parts = [f"={text}"]
    parts += [f"^{text[:n]}" for n in range(3, 8) if len(text) > n]
    parts += [f"{text[-n:]}$" for n in range(3, 6) if len(text) > n]
    return [p.encode() for p in parts]


def _slots(word: bytes) -> list[int]:
    return [xxhash.xxh32_intdigest(f) % _WEIGHTS for f in word_features(word)]


class Chains:
    """Texts of different length walked word by word, all at once, longest first."""

    def __init__(self, sizes: np.ndarray):
        order = np.argsort(-sizes, kind="stable")
        self.first = (np.cumsum(sizes) - sizes)[order]
        # How many texts have a word at each place.
        longest = int(sizes.max(initial=0))
        self.active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), "right")

    def log_odds(self, words: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a toxic tag from the words up to each place, and from those after it."""
        forward, backward = np.zeros_like(words), np.zeros_like(words)
        for at, n in enumerate(self.active):
            i = self.first[:n] + at
            if at:
                x = forward[i - 1]
                forward[i] = words[i] + np.logaddexp(move[0, 1], x + move[1, 1]) - np.logaddexp(move[0, 0], x + move[1, 0])
            else:
                forward[i] = words[i] + move[0, 1] - move[0, 0]  # as after a clean word
        for at in range(len(self.active) - 2, -1, -1):
            i = self.first[: self.active[at + 1]] + at
            x = backward[i + 1] + words[i + 1]
            backward[i] = np.logaddexp(move[1, 0], x + move[1, 1]) - np.logaddexp(move[0, 0], x + move[0, 1])
        return forward, backward


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class ToxicTagger:
    """Weights of the features of a toxic word, and of the moves between tags."""

    weights: np.ndarray
    move: np.ndarray
    known: Remembered = field(default_factory=lambda: Remembered(_ROOM))

    def weight(self, word: bytes) -> float:
        value = self.known.get(word)
        if value is None:
            value = self.known.keep(word, float(self.weights[_slots(word)].sum()))
        return value

    def tag(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The probability of each word of each text to be toxic."""
        sizes = np.array([len(t) for t in texts], np.int64)
        flat = (w for t in texts for w in t)
        words = np.fromiter(map(self.weight, flat), np.float64, int(sizes.sum()))
        forward, backward = Chains(sizes).log_odds(words, self.move)
        return np.split(_chance(forward + backward), np.cumsum(sizes)[:-1])


def _toxic_features(toxic: list[list[bytes]], clean: list[list[bytes]], doubt: float = 0.01) -> set[bytes]:
    """Features that toxic texts share and clean ones lack.

    What counts is the number of different surroundings (the words before and after), not of
    texts: copies of one toxic text share all of its words, but in one surrounding only. A feature
    needs so many that, among all features, not even one would be expected by chance (``doubt``)
    to have them all in toxic texts.
    """
    seen, size = [], []
    for texts in (toxic, clean):
        places = {p for t in texts for p in zip([b"", *t], t, [*t[1:], b""])}
        size.append(len(places))
        often = Counter(w for _, w, _ in places)
        count: Counter[bytes] = Counter()
        for w, n in often.items():
            for f in word_features(w):
                count[f] += n
        seen.append(count)
    if not all(size):
        return set()
    chance = size[0] / sum(size)
    often = np.log(doubt / len(seen[0])) / np.log(chance)
    share = 0.01 * size[1] / size[0]
    return {f for f, n in seen[0].items() if n >= often and seen[1][f] <= share * n}


def train(toxic: list[str], clean: list[str], rounds: int = 40) -> ToxicTagger:
    """Fit the field to labelled texts by gradient steps on the likelihood of their tags."""
    toxic, clean = ([w for t in texts if (w := (t or "").encode().split())] for texts in (toxic, clean))
    signs = _toxic_features(toxic, clean)
    texts = toxic + clean
    tagger = ToxicTagger(np.zeros(_WEIGHTS), np.zeros((2, 2)))
    if not texts:
        return tagger
    sizes = np.array([len(t) for t in texts], np.int64)
    vocabulary: dict[bytes, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for t in texts for w in t])
    slots = [_slots(w) for w in vocabulary]
    owner = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    slots = np.concatenate(slots)
    marked = np.array([not signs.isdisjoint(word_features(w)) for w in vocabulary])
    tags = marked[ids] & (np.arange(len(ids)) < sum(map(len, toxic)))
    follows = np.ones(len(ids), bool)
    follows[np.cumsum(sizes) - sizes] = False
    follows = np.flatnonzero(follows)
    true_moves = np.bincount(2 * tags[follows - 1] + tags[follows], minlength=4).reshape(2, 2)

    chains, total = Chains(sizes), len(ids)
    # Rare toxic words start from their share, so that the first steps need not find it.
    tagger.move[:, 1] = np.log((tags.sum() + 1) / total)
    state = [np.zeros(_WEIGHTS + 4), np.zeros(_WEIGHTS + 4)]
    for step in range(1, rounds + 1):
        words = np.bincount(owner, tagger.weights[slots], len(vocabulary))[ids]
        forward, backward = chains.log_odds(words, tagger.move)
        error = np.bincount(ids, tags - _chance(forward + backward), len(vocabulary))
        # Probability of each pair of neighbouring tags.
        before, after = forward[follows - 1], words[follows] + backward[follows]
        pairs = np.stack([tagger.move[i, j] + i * before + j * after for i in (0, 1) for j in (0, 1)])
        pairs = np.exp(pairs - pairs.max(axis=0))
        moves = (pairs / pairs.sum(axis=0)).sum(axis=1)
        slope = np.concatenate([np.bincount(slots, error[owner], _WEIGHTS), true_moves.ravel() - moves])
        slope -= 0.01 * np.concatenate([tagger.weights, tagger.move.ravel()])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        change = 0.2 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-3)
        tagger.weights = tagger.weights + change[:-4]
        tagger.move = tagger.move + change[-4:].reshape(2, 2)
    return tagger


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, max_chars: int) -> list[list[str]]:
    """Texts of up to ``per_class`` clean and as many toxic documents, chosen by a hash of the id.

    Documents of more than ``max_chars`` characters are not learnt from, which bounds the sample.
    """
    out = []
    for toxic in (0, 1):
        ids = labels.where(F.col("toxic") == toxic).select(F.col("doc_id").alias("label_id"))
        ids = ids.orderBy(F.xxhash64("label_id"), "label_id").limit(per_class)
        rows = docs.where(F.length("text") <= max_chars).join(F.broadcast(ids), F.col("doc_id") == F.col("label_id"))
        out.append([r[0] for r in rows.orderBy("doc_id").select("text").collect()])
    return out


def tag_documents(docs: DataFrame, labels: DataFrame, per_class: int = 1000, max_chars: int = 8000) -> DataFrame:
    """Score every whole text and find its toxic words: rows (doc_id, score, toxic_spans).

    ``docs`` needs doc_id and text; ``labels`` needs doc_id and toxic (1 or 0) for the documents to
    learn from, of which at most ``per_class`` of each kind are read; other columns are ignored.
    ``score`` is the highest probability of any word, 0 for null and empty texts. ``toxic_spans``
    lists (start, length, text) of words likelier toxic than not, in characters from 0. Without
    toxic labels no word is toxic. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    clean, toxic = labelled_sample(docs, labels, per_class, max_chars)
    model = docs.sparkSession.sparkContext.broadcast(train(toxic, clean))

    def found(text: bytes, words: list[bytes], chances: np.ndarray) -> list[dict]:
        spans, at, last = [], 0, -1
        for i in np.flatnonzero(chances > 0.5).tolist():
            # Skip to the word over the words between; a plain search could stop inside another.
            for w in words[last + 1 : i + 1]:
                at = text.index(w, at) + len(w)
            last, word = i, words[i].decode()
            spans.append({"start": len(text[: at - len(words[i])].decode()), "length": len(word), "text": word})
        return spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, held, size = [], [], 0
            texts = b.column(1).cast(pa.binary())

            def settle() -> None:
                for (text, words), chances in zip(held, model.value.tag([w for _, w in held])):
                    rows.append((float(chances.max(initial=0.0)), found(text, words, chances)))

            for t in texts:
                text = t.as_py() or b""
                held.append((text, text.split()))
                size += len(held[-1][1])
                if size > _BATCH_WORDS:
                    settle()
                    held, size = [], 0
            if held:
                settle()
            score, spans = zip(*rows) if rows else ((), ())
            kind = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "text": pa.string()}))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(score, pa.float64()), pa.array(spans, kind)], ["doc_id", "score", "toxic_spans"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, score double, toxic_spans array<struct<start:int,length:int,text:string>>"
    return docs.mapInArrow(run, schema)

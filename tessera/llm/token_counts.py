"""Count the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text; going through them by their end,
only the best score and the number of pieces up to each character are kept. Of equal scores the
piece that starts first wins, as in unigram tokenizers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tessera.llm.remembered import Remembered

_SPACE = "▁"  # written for a space in pieces
_ROOM = 128 << 20  # bytes for remembered counts
_UNKNOWN_PENALTY = 10.0


class UnigramCounter(Remembered):
    """Number of pieces of each part of a text that pieces don't cross, remembered per part.

    ``scores`` maps pieces to scores. A character that no piece covers alone may also stand by
    itself, at a score below all pieces. It counts as its UTF-8 bytes if ``byte_fallback``; otherwise
    such characters in a row are one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        super().__init__(_ROOM)
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {p for p in scores if len(p) == 1}
        self.unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        inner = any(_SPACE in p.lstrip(_SPACE) for p in scores)
        self.parts = re.compile("(?s).+" if inner else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")

    def __missing__(self, part: str) -> int:
        n = len(part)
        score, count = [float("-inf")] * (n + 1), [0] * (n + 1)
        score[0] = 0.0
        unknown: set[int] = set()  # where the best pieces end in a character that stands alone
        # Places of characters that no piece covers alone, each settled once its score is final.
        alone = [] if self.single.issuperset(part) else [i for i in range(n) if part[i] not in self.single]
        alone = alone[::-1]
        for last, (size, piece) in chain(self.pieces.iter(part), [(n, (1, 0.0))]):  # by end, longest first
            while alone and alone[-1] < last:
                self._stand_alone(part, alone.pop(), score, count, unknown)
            if last < n and (total := score[last + 1 - size] + piece) > score[last + 1]:
                score[last + 1] = total
                count[last + 1] = count[last + 1 - size] + 1
        return self.keep(part, count[n])

    def _stand_alone(self, part: str, i: int, score: list[float], count: list[int], unknown: set[int]) -> None:
        if score[i] + self.unknown > score[i + 1]:
            score[i + 1] = score[i] + self.unknown
            count[i + 1] = count[i] + (len(part[i].encode()) if self.byte_fallback else i not in unknown)
            unknown.add(i + 1)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.parts.findall(_SPACE + text.replace(" ", _SPACE))))


def read_vocabulary(path: str) -> tuple[dict[str, float], bool]:
    """Pieces and scores of a SentencePiece model file, and whether it falls back to bytes."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    plain = (i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, ids))


_loaded: dict[str, UnigramCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count every whole text's tokens: rows (doc_id, n_tokens), one per document.

    ``docs`` needs doc_id and text; other columns are ignored. ``vocabulary`` is the path of a
    SentencePiece model file that every executor can read. Its pieces and scores are used as a
    unigram model, also if the file's own model merges pairs instead. Null and empty texts have no tokens; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _loaded:
            _loaded[vocabulary] = UnigramCounter(*read_vocabulary(vocabulary))
        counter = _loaded[vocabulary]
        for b in batches:
            n = [counter.count(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens long")

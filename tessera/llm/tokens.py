"""Token ids of texts, as little-endian 32-bit numbers."""

from __future__ import annotations

import json
import re
import struct

from tokenizers import Tokenizer

from tessera.llm.remembered import Remembered

_WORDS_ROOM, _PARTS_ROOM = 96 << 20, 16 << 20  # bytes for remembered ids
# The split pattern for which words of Latin-1 characters are also split here.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN = re.compile(r"[!-~À-ÿ]+")
_LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class _Parts(Remembered):
    """Ids of single parts in lower case, straight from the tokenizer's merges."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(_PARTS_ROOM)
        self.model, self.bytes = tokenizer.model, tokenizer.pre_tokenizer[1]

    def __missing__(self, part: str) -> bytes:
        plain = part if part.isascii() else self.bytes.pre_tokenize_str(part)[0][0]
        ids = [t.id for t in self.model.tokenize(plain)]
        return self.keep(part, struct.pack(f"<{len(ids)}I", *ids))


class TokenIds(Remembered):
    """Ids of a text's words, which are parted by ASCII white space and looked up here.

    That gives the text's own ids if the tokenizer splits texts into letters, digits and signs and
    drops white space; texts are encoded whole for all other tokenizers. Each different word is encoded
    once while there is room to remember it. Words of Latin-1 characters skip the tokenizer's slower
    general normalisation; all others, and words that may hold special tokens, go through it.
    """

    def __init__(self, path: str):
        super().__init__(_WORDS_ROOM)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = steps[0].get("pattern", {}).get("Regex") == _PATTERN
        self.parts = _Parts(self.tokenizer) if self.by_word else None

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _LATIN.fullmatch(text) and "<|" not in text:
            value = b"".join(map(self.parts.__getitem__, _LATIN_PARTS.findall(text.lower())))
        else:
            value = self._encode(text)
        return self.keep(word, value)

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes | None) -> bytes:
        if not self.by_word:
            return self._encode((text or b"").decode())
        return b"".join(map(self.__getitem__, (text or b"").split()))

    def forget(self) -> None:
        super().forget()
        if self.parts:
            self.parts.forget()


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, loaded once for each Python worker."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]

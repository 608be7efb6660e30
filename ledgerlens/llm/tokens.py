"""Token ids of whole texts, with a per-process cache of words.

Byte-level BPE never merges across the border before a single space that is
followed by a word, so a text's ids are the ids of its words put together.
Natural text repeats its words; encoding each distinct word once is several
times faster than encoding every text as a whole and gives the same ids.
"""

from __future__ import annotations

import os
import re
from array import array

#: White space directly after a space: the tokenizer looks at the whole run, so such texts are encoded whole.
_SPACE_RUN = re.compile(r" \s")


def _byte_alphabet() -> dict[int, int]:
    """Byte-level BPE writes each byte as a printable character: itself, or the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Encodes texts with a ``tokenizers`` file; the dict maps words to their ids as bytes.

    ``max_words`` bounds the cache: a full cache is emptied and filled anew,
    which costs time but never changes an id.  A text that spells a special token
    gets that token's id, as from the tokenizer itself.
    """

    def __init__(self, file: str, max_words: int = 1_500_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(file)
        self._model = self._tokenizer.model
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._alphabet = _byte_alphabet()
        self._max_words = max_words

    def whole(self, text: str) -> bytes:
        """The ids of ``text`` by the tokenizer itself, as little-endian unsigned 32-bit integers."""
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of a space and ``word``."""
        stem = word.rstrip(".,;:!?")
        if not stem.isalpha():
            ids = self.whole(f" {word}")
        elif len(stem) < len(word):  # letters form one unit for BPE, the punctuation after them another
            ids = self[stem] + self._after_word(word[len(stem):])
        else:
            spelled = f" {word}".encode().decode("latin-1").translate(self._alphabet)
            ids = array("I", [t.id for t in self._model.tokenize(spelled)]).tobytes()
        self[word] = ids
        return ids

    def _after_word(self, mark: str) -> bytes:
        key = f" {mark}"  # words hold no space, so this can't be one
        if key not in self:
            self[key] = self.whole(mark)
        return self.get(key)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (None: no ids) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if text[-1] == " " or _SPACE_RUN.search(text) or any(token in text for token in self._special):
            return self.whole(text)
        if len(self) > self._max_words:
            self.clear()
        head, *words = text.split(" ")
        return (self.whole(head) if head else b"") + b"".join(map(self.__getitem__, words))


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(file: str) -> WordTokenizer:
    """This process's tokenizer for ``file``; later tasks in the same worker find its cache filled."""
    if file not in _LOADED:
        _LOADED[file] = WordTokenizer(file)
    return _LOADED[file]

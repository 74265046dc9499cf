"""Token ids of whole texts with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import sys
from array import array
from functools import lru_cache

END = b"\0\0\0\0"
LATIN_END = "ɐ"


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The file's JSON, to be carried to the executors, which need not have the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _as_bytes(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words it has met.

    A byte-level tokenizer with the usual split pattern never joins a space with what stands
    before it, so a text is the concatenation of its words, each with the space before it.
    Texts with other white space after a space or with one of the tokenizer's added tokens, such
    as <|endoftext|>, and other kinds of tokenizer, are encoded in one piece.  At most ``keep``
    words are remembered; the rest are encoded each time.
    """

    def __init__(self, spec: str, keep: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not parts.get("normalizer")
                        and parts["model"].get("type", "BPE") == "BPE"
                        and not parts["model"].get("dropout"))
        self.model = self.tokenizer.model
        # Byte-level vocabularies write a byte as itself where it prints, else as 256, 257, ...
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in prints]
        self.letters = {b: b for b in prints} | {b: 256 + i for i, b in enumerate(others)}
        self.space = chr(self.letters[32])
        self.openers = {i for t, i in self.tokenizer.get_vocab().items() if t.startswith(self.space)}
        self.keep, self.words, self.marks = keep, {}, {}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return _as_bytes(ids)

    def _has_added(self, text: str) -> bool:
        return any(t in text for t in self.added)

    def _plain_word(self, word: str) -> bytes | None:
        """Ids of a space and ``word``, if it is Latin letters with at most one mark behind them."""
        core, mark = (word, "") if word.isalpha() else (word[:-1], word[-1])
        if mark not in ".,;:!?" or not core.isalpha() or not (core.isascii() or max(core) < LATIN_END):
            return None
        known = self.words.get(core) if mark else None
        if known is None:
            letters = (core if core.isascii()
                       else core.encode().decode("latin-1").translate(self.letters))
            known = _as_bytes([t.id for t in self.model.tokenize(self.space + letters)])
        if not mark:
            return known
        if mark not in self.marks:
            self.marks[mark] = self.whole(mark)
        return known + self.marks[mark]

    def _learn(self, words: list[str]) -> None:
        """Encodes words in one call; the only tokens that begin with a space begin a word."""
        joined = " " + " ".join(words)
        ids = self.tokenizer.encode(joined, add_special_tokens=False).ids
        cuts = [i for i, t in enumerate(ids) if t in self.openers]
        if len(cuts) == len(words) and not self._has_added(joined):
            self.words |= {w: _as_bytes(ids[a:b]) for w, a, b in
                           zip(words, cuts, [*cuts[1:], len(ids)])}
        else:
            self.words |= {w: self.whole(" " + w) for w in words}

    def encode(self, text: str) -> bytes:
        """The ids that the tokenizer gives ``text``, with no special tokens put around it."""
        if not self.by_word or self._has_added(text):
            return self.whole(text)
        first, *words = text.split(" ")
        new = set(words).difference(self.words)
        if any(not w or w[0].isspace() for w in new):
            return self.whole(text)
        hard = []
        for w in new:
            ids = self._plain_word(w)
            if ids is None:
                hard.append(w)
            else:
                self.words[w] = ids
        if hard:
            self._learn(hard)
        ids = self.whole(first) + b"".join(map(self.words.__getitem__, words))
        if len(self.words) > self.keep:
            for w in new:
                del self.words[w]
        return ids


@lru_cache(maxsize=1)
def worker_encoder(spec: str, keep: int = 800_000) -> TextEncoder:
    """The encoder of this Python worker, which keeps the words it has learnt from task to task.

    ``keep`` words take about 180 bytes each, held until the worker ends.
    """
    return TextEncoder(spec, keep)

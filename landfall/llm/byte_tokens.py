"""Byte-level BPE token ids of whole texts, one distinct word at a time."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token crosses the gap before a space that a visible character follows.
WORD_GAP = re.compile(r" (?=\S)")


def byte_of_letter() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow in order
    from code point 256.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Token ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, definition: bytes, most_words: int = 600_000):
        import tiktoken

        content = json.loads(definition)
        letters = byte_of_letter()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        vocabulary = {k: v for k, v in content["model"]["vocab"].items() if k not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        if any(vocabulary["".join(m)] != 256 + i for i, m in enumerate(merges)) or any(" " in s for s in special):
            raise ValueError("merge order and token ids differ; this vocabulary is not supported")
        self.encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT,
            mergeable_ranks={bytes(letters[c] for c in token): i for token, i in vocabulary.items()},
            special_tokens=special,
        )
        self.special, self.words, self.most_words = tuple(special), {}, most_words

    def word(self, word: str) -> bytes:
        if any(s in word for s in self.special):
            ids = self.encoding.encode(word, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(word)
        return np.array(ids, "<u4").tobytes()

    def text(self, text: str) -> bytes:
        """Ids of the whole text; words met before are not tokenized again."""
        first, *rest = WORD_GAP.split(text)
        known = self.words
        if len(known) > self.most_words:
            known.clear()
        for w in set(rest).difference(known):
            known[w] = self.word(" " + w)
        return self.word(first) + b"".join(map(known.__getitem__, rest))


@lru_cache(maxsize=1)
def byte_tokens(definition: bytes) -> ByteTokens:
    """The tokenizer of a worker process, kept with its words between tasks."""
    return ByteTokens(definition)

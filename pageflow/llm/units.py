"""Token counts and ids from tokenizer libraries, with each distinct word encoded once per worker.

Both tokenizers here never join characters across the start of a word, so a text
is cut at its spaces, and the pieces of each word are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import Any

#: Unless told otherwise, a worker keeps the last so many distinct words, or up to twice as many, so that memory stays bounded.
KEPT_WORDS = 150_000


class WordCache:
    """Maps words to what ``encode`` returns for a list of them."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], keep: int = KEPT_WORDS):
        self.encode, self.keep = encode, keep
        self.known: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def of(self, words: list[str]) -> Iterable[Any]:
        """The values of ``words``, in order."""
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > self.keep:
                self.known, self.older, new = {}, self.known, set(words)
            again = {w: self.older[w] for w in new if w in self.older}
            fresh = list(new.difference(again))
            self.known.update(again)
            self.known.update(zip(fresh, self.encode(fresh)))
        return map(self.known.__getitem__, words)


def split_at_spaces(text: str, space: str = " ", within: str = r"\s") -> list[str]:
    """Cut ``text`` at each space that follows a character outside ``within``; the space goes.

    Without a leading or double space that equals a plain split, provided that a run
    of other white space never joins the space after it.
    """
    if space + space not in text and not text.startswith(space):
        return text.split(space)
    return re.split(f"(?<=[^{within}]){space}", text)

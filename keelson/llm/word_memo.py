"""Results per word, kept by a task so that repeated words are worked out once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any


class WordMemo:
    """Remembers between `most` and twice as many words; those not seen for long go first."""

    def __init__(self, work_out: Callable[[list[str]], list[Any]], most: int):
        self.work_out, self.most = work_out, most
        self.recent: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def __call__(self, texts: list[list[str]]) -> Callable[[str], Any]:
        """A lookup that knows every word of texts."""
        words = set().union(*texts)
        new = words.difference(self.recent)
        if len(self.recent) + len(new) > self.most:
            self.older, self.recent, new = self.recent, {}, words
        for word in new.intersection(self.older):
            self.recent[word] = self.older[word]
        unknown = list(new.difference(self.older))
        self.recent.update(zip(unknown, self.work_out(unknown)))
        return self.recent.__getitem__


def in_slices(texts: list[str], letters: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of texts of about so many letters, which bounds the memory their words take."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= letters:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]

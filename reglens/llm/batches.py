"""Parts of a batch of texts that fit in memory together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

#: Characters of texts that are worked on at once.
PART_CHARS = 1 << 22


def parts(texts: Sequence[str | None], most: int = PART_CHARS) -> Iterator[slice]:
    """Slices that cover ``texts`` in order, each with about ``most`` characters
    at most; a longer text is a part by itself."""
    return parts_by_size([len(text or "") for text in texts], most)


def parts_by_size(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Slices that cover items of the given ``sizes`` in order, each adding up to
    about ``most`` at most; a larger item is a part by itself."""
    first, size = 0, 0
    for i, n in enumerate(sizes):
        if i > first and size + n + 1 > most:
            yield slice(first, i)
            first, size = i, 0
        size += n + 1
    if len(sizes) > first:
        yield slice(first, len(sizes))

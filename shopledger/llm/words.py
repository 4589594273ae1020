"""Words of a text and bounded slices of a batch, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

#: A word is a run of characters other than the space and the ASCII control blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def folded_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text`` with A-Z lower-cased; none for NULL.

    ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at exactly the
    blanks that ``WORD_PATTERN`` excludes.
    """
    return (text or "").encode().lower().split()


def bounded_slices(texts: list[str], max_chars: int = 1_000_000) -> Iterator[range]:
    """Consecutive index ranges of ``texts`` with about ``max_chars`` characters each.

    Work arrays are sized by characters, not rows, so a batch of very long
    texts needs no more memory than a batch of short ones. A single longer
    text is a range of its own.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield range(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield range(start, len(texts))

"""Vectorised word hashing: 64-bit hashes of all words of many texts in a few array passes.

A word is a run of letters, digits and non-ASCII characters other than spaces and
punctuation, compared in lower case.  In scripts that put no spaces between words, such as
Chinese, Japanese and Thai, each character is a word.
Texts are processed in slabs cut between words, so a very long text needs no more
memory than many short ones, and no text is cut short.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

SLAB_BYTES = 4 << 20
_RANDOM = np.random.default_rng(20_011)
ODD = _RANDOM.integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BREAK, ALONE = 1, 2
# Thai and Lao, Myanmar, Khmer, Tai scripts, kana, Bopomofo and Han.
UNSPACED = ((0xE01, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007),
            (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF),
            (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))
_KIND = np.zeros(0x110000, np.uint8)
for _first, _last in UNSPACED:
    _KIND[_first:_last + 1] = ALONE
# Next line and zero-width space are no spaces by category, yet they end words.
_KIND[[0x85, 0x200B, *(c for c in range(128, 0x20000) if unicodedata.category(chr(c))[0] in "ZP")]] = BREAK


def spaced(text: str) -> str:
    """The text in lower case with plain spaces wherever a word ends at a non-ASCII character."""
    text = text.lower()
    if text.isascii():
        return text
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _KIND[codes]
    codes = np.where(kind == BREAK, np.uint32(32), codes)
    alone = np.flatnonzero(kind == ALONE)
    if len(alone):
        codes = np.insert(codes, np.concatenate([alone, alone + 1]), 32)
    return codes.tobytes().decode("utf-32-le", "surrogatepass")


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread sums of products over all 64 bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def slabs(texts: Iterable[str | None], size: int = SLAB_BYTES) -> Iterator[list[str | None]]:
    """The texts in lists of about ``size`` characters; a longer text has a list of its own or ends one."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text or "")
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def _slab_words(data: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end offsets of the words of one slab."""
    word = member[data]
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    ends = np.flatnonzero(word & ~np.concatenate([word[1:], [False]])) + 1
    sizes = ends - starts
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    powers = np.cumprod(np.full(sizes.max(), BASE))
    return mixed(np.add.reduceat(_VALUES[data[word]] * powers[place], np.cumsum(sizes) - sizes)), starts, ends


def hashed_runs(data: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end offsets of all runs of bytes for which the 256-entry table ``member`` is true."""
    found, at = [(np.zeros(0, np.uint64), np.zeros(0, "i8"), np.zeros(0, "i8"))], 0
    while at < len(data):
        end = min(at + SLAB_BYTES, len(data))
        while end < len(data) and member[data[end]]:
            end += 1
        hashes, starts, ends = _slab_words(data[at:end], member)
        found.append((hashes, starts + at, ends + at))
        at = end
    hashes, starts, ends = map(np.concatenate, zip(*found, strict=True))
    return hashes, starts, ends


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word, ending with the total."""
    encoded = [spaced(t or "").encode("utf-8", "replace") + b" " for t in texts]
    hashes, starts, _ = hashed_runs(np.frombuffer(b"".join(encoded), np.uint8), _WORD)
    borders = np.concatenate([[0], np.cumsum([len(e) for e in encoded], dtype="i8")])
    return hashes, np.searchsorted(starts, borders)


def window_hashes(words: np.ndarray, taken: Sequence[int], seed: int = 0) -> np.ndarray:
    """Hash of the words at the ``taken`` offsets from every position where all of them exist."""
    n = len(words) - max(taken)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, offset in enumerate(taken):
        total += words[offset:offset + n] * ODD[seed * 64 + i]
    return mixed(total)

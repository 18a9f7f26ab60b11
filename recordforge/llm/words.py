"""Vectorised word hashing for batches of texts.

Words are runs of bytes other than the six ASCII white-space characters; A-Z
count as a-z. Each word gets a 64-bit polynomial hash that depends only on its
bytes, so hashes from different tasks can be compared. The buffer is worked
through in windows cut at white space, which keeps memory in proportion to
the number of words however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
WINDOW = 1 << 18
SLICE_BYTES = 1 << 22

_BASE = 0x9E3779B97F4A7C15 | 1
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
#: Bytes of words if ASCII punctuation separates them like white space does.
NO_PUNCTUATION = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, size=256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(n, base, dtype=np.uint64))))


_UP = _powers(_BASE, WINDOW)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), WINDOW)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: bytes, is_letter: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every run of bytes in ``is_letter``, in order."""
    buf = np.frombuffer(data.translate(_FOLD), dtype=np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(buf):
        part = buf[at:at + WINDOW]
        is_word = is_letter[part]
        if at + len(part) < len(buf) and is_word[-1]:
            gaps = np.flatnonzero(~is_word)
            if not len(gaps):  # a word longer than the window
                end = _word_end(buf, at, is_letter)
                starts.append(np.array([at]))
                hashes.append(np.array([_long_hash(buf[at:end])], dtype=np.uint64))
                at = end
                continue
            part, is_word = part[:gaps[-1] + 1], is_word[:gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
        total = np.concatenate(([np.uint64(0)], np.cumsum(_CODES[part] * _UP[:len(part)], dtype=np.uint64)))
        first, last = edges[::2], edges[1::2]
        starts.append(first + at)
        hashes.append((total[last] - total[first]) * _DOWN[first])
        at += len(part)
    if not starts:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate(starts), mix(np.concatenate(hashes))


def _word_end(buf: np.ndarray, at: int, is_letter: np.ndarray) -> int:
    while at < len(buf):
        gaps = np.flatnonzero(~is_letter[buf[at:at + WINDOW]])
        if len(gaps):
            return at + int(gaps[0])
        at += WINDOW
    return len(buf)


def _long_hash(word: np.ndarray) -> int:
    total = 0
    for at in range(0, len(word), WINDOW):
        part = word[at:at + WINDOW]
        total += int(np.sum(_CODES[part] * _UP[:len(part)], dtype=np.uint64)) * pow(_BASE, at, 1 << 64)
    return total % (1 << 64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of about ``limit`` bytes: the index of the first text, and the texts as UTF-8 (null: empty)."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        data = text.as_py() or b""
        if run and size + len(data) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def text_words(run: list[bytes], is_letter: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts in order, and the offset of each text's first word (one more at the end)."""
    starts, hashes = word_hashes(b"\n".join(run), is_letter)
    sizes = np.fromiter(map(len, run), dtype=np.int64, count=len(run))
    return hashes, np.concatenate(([0], np.searchsorted(starts, np.cumsum(sizes + 1))))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text, and the text's index; a shorter text is one run as it is."""
    if not len(words):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    up = _powers(_BASE, width)
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(width, len(words))):
        total[:len(words) - k] += words[k:] * up[k]
    whole = np.arange(len(words)) + width <= bounds[1:][owner]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        a, b = bounds[i], bounds[i + 1]
        total[a] = np.sum(words[a:b] * up[:b - a], dtype=np.uint64) + np.uint64(b - a)
        whole[a] = True
    return mix(total[whole]), owner[whole]

"""MinHash samples of word shingles and the odd sketches folded from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgerline.llm.textbytes import Texts, mix

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
#: Bits of a parity bitmap, stored as words of 64.
SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_SAMPLE_SALTS = _rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)
_BLOCK = 2048


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The distinct hashes of ``width`` consecutive words of each text, ascending.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    starts, ends, first = texts.words()
    words = texts.span_hashes(starts, ends)
    factor = np.uint64(0xA24BAED4963EE407)
    n = len(words)
    rolled = words.copy()
    for step in range(1, width):
        rolled[:n - step] = rolled[:n - step] * factor + words[step:]
    rolled = mix(rolled)
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= width:
            yield np.unique(rolled[low:high - width + 1])
        elif high > low:
            whole = words[low:low + 1].copy()
            for word in words[low + 1:high]:
                whole = whole * factor + word
            yield mix(whole + np.uint64(high - low))
        else:
            yield words[:0]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SAMPLES`` hash functions over a set of shingles."""
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    best = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), _BLOCK):
        values = np.multiply.outer(_FACTORS, low[at:at + _BLOCK]) + _SHIFTS[:, None]
        np.minimum(best, values.min(axis=1), out=best)
    return best


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold rows of MinHash samples into parity bitmaps: a bit is set if an odd number of samples hit it."""
    bits = mix(samples.astype(np.uint64) + _SAMPLE_SALTS) % np.uint64(SKETCH_BITS)
    rows = np.arange(len(samples), dtype=np.int64)[:, None] * SKETCH_BITS
    hits = np.bincount((bits.astype(np.int64) + rows).ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((hits & 1).astype(bool)).view(np.int64).reshape(len(samples), SKETCH_WORDS)


def set_parity(shingles: np.ndarray, words: int) -> np.ndarray:
    """A parity bitmap of the whole set; two of them differ in at most as many bits as the sets in shingles."""
    hits = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((hits & 1).astype(bool)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ``ROWS`` samples; keys of different bands differ."""
    keys = np.broadcast_to(_SAMPLE_SALTS[:BANDS], (len(samples), BANDS)).copy()
    for row in range(ROWS):
        keys = mix(keys + samples[:, row * BANDS:(row + 1) * BANDS])
    return keys.view(np.int64)

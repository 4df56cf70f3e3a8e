"""Fast similarity sketches: minimum-wise signatures filled by rounds of hashed bin placement.

In each of the first ``t`` rounds every set element falls into one hashed bin; in the
next ``t`` rounds all elements fall into the bin of the round. A bin keeps its smallest
(round, hash) value, so every bin is filled after at most ``2 t`` rounds, and a set stops
as soon as its bins are full. The share of equal bins of two sketches estimates the
Jaccard similarity of their sets with strong concentration.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.words import mix, seeds

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def sketches(elements: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values per set; sets lie end to end, ``bounds`` has where each begins.

    Empty sets keep rows of the largest value.
    """
    sets = len(bounds) - 1
    out = np.full(sets * bins, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    round_seeds, width = seeds(2 * bins, start=20_000), np.uint64(bins)
    for i in range(2 * bins):
        if not len(elements):
            break
        hashed = mix(elements ^ round_seeds[i])
        value = (hashed & _LOW) | (np.uint64(i) << _HALF)
        place = ((hashed >> _HALF) * width >> _HALF).astype(np.int64) if i < bins else i - bins
        np.minimum.at(out, owner * bins + place, value)
        open_sets = (out.reshape(sets, bins) == _EMPTY).any(axis=1)
        keep = open_sets[owner]
        if not keep.all():
            elements, owner = elements[keep], owner[keep]
    return out.reshape(sets, bins)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive bins; equal keys mean equal bands."""
    rows = signatures.shape[1] // bands
    factor = seeds(rows, start=30_000) | np.uint64(1)
    grouped = signatures[:, :bands * rows].reshape(-1, bands, rows)
    return mix((grouped * factor).sum(axis=2, dtype=np.uint64) ^ seeds(bands, start=40_000))


def bit_planes(signatures: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of each bin, packed for comparison with XOR and OR.

    A row has one 64-bit word per 64 bins and plane, the planes of the same bins side by side.
    """
    bits = (signatures[:, :, None] >> np.arange(planes, dtype=np.uint64)) & np.uint64(1)
    words = bits.reshape(len(signatures), -1, 64, planes).transpose(0, 1, 3, 2).astype(np.uint8)
    return np.packbits(words, axis=-1).view(np.uint64).reshape(len(signatures), signatures.shape[1] // 64 * planes)

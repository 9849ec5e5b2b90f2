"""SuperMinHash signatures: one correlated permutation of the slots per element.

Element ``d`` puts the value ``j + r`` (``r`` uniform in [0, 1)) into the
``j``-th slot of its own random permutation, for ``j = 0, 1, ...``; a slot keeps
its least value.  Within one element the ranks are drawn without replacement,
which lowers the variance of the similarity estimate on small sets.  Once every
slot of a set holds a value below ``j + 1``, later steps cannot change it and
the set is finished: a set with many more elements than slots takes one step.
"""

from __future__ import annotations

import numpy as np

from latelabel.llm.words import mix

_U64 = np.uint64
_RANK_SHIFT = _U64(56)


def signatures(owner: np.ndarray, code: np.ndarray, n_sets: int, slots: int) -> np.ndarray:
    """Signatures (``n_sets`` x ``slots``) of the sets given as (owner, element hash).

    Sets without elements keep the greatest value in every slot.
    """
    if not 2 <= slots <= 256:
        raise ValueError("slots must be between 2 and 256")
    out = np.full(n_sets * slots, np.iinfo(_U64).max, _U64)
    places = None  # of the elements still at work, their permutation so far
    for step in range(slots):
        if not len(code):
            break
        draw = mix(code + _U64((2 * step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        other = step + (mix(draw) % _U64(slots - step)).astype(np.int64)
        if places is None:
            slot = other
        else:
            rows = np.arange(len(code))
            slot = places[rows, other].astype(np.int64)
            places[rows, other] = places[:, step]
            places[:, step] = slot
        value = (_U64(step) << _RANK_SHIFT) | (draw >> _U64(8))
        np.minimum.at(out, owner * slots + slot, value)
        limit = _U64(step + 1) << _RANK_SHIFT if step < 255 else np.iinfo(_U64).max
        open_sets = out.reshape(n_sets, slots).max(axis=1) >= limit
        alive = open_sets[owner]
        owner, code = owner[alive], code[alive]
        if places is None:
            places = np.tile(np.arange(slots, dtype=np.uint8), (len(code), 1))
            rows, other = np.arange(len(code)), other[alive]
            places[rows, other] = 0
            places[:, 0] = other
        else:
            places = places[alive]
    return out.reshape(n_sets, slots)


def band_codes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` slots; equal slots in a band give equal hashes."""
    n_sets, slots = signature.shape
    bands = signature.reshape(n_sets, slots // rows, rows)
    out = np.zeros((n_sets, slots // rows), _U64)
    for i in range(rows):
        out = mix(out ^ bands[:, :, i])
    return out

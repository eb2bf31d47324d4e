"""Cutting texts into runs of byte windows that can only equal windows of a run with the same key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sluice.llm.hashing import gram_hashes

GRAM = 64
_BLOCK = 1 << 17


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, from running minima of blocks in both directions."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _looping(grams: np.ndarray, least: np.ndarray, width: int, firsts: np.ndarray) -> np.ndarray:
    """Whether a run's key stands at two places in it, without which no two of its windows are equal."""
    edge = np.zeros(width - 1, np.uint64)
    most = ~_sliding_least(~np.concatenate([edge, least, edge]), width)
    keyed = np.flatnonzero(most == grams)  # a piece that is the least of some window around it
    again = (grams[keyed[1:]] == grams[keyed[:-1]]) & (np.diff(keyed) <= width)
    found = np.zeros(len(firsts), bool)
    found[np.searchsorted(firsts, np.maximum(keyed[1:][again] - width + 1, 0), "right") - 1] = True
    return found


def window_runs(text: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring windows with the same key: keys, first starts, numbers of windows,
    and whether a run may hold the same window twice.

    The key of a window is the least hash among its GRAM-byte pieces, so equal
    windows have equal keys wherever they stand, and neighbours mostly share
    one.  Long texts come in blocks, which may part a run.
    """
    last = len(text) - window + 1
    for at in range(0, last, _BLOCK):
        end = min(last, at + _BLOCK)
        grams, width = gram_hashes(text[at:end + window - 1], GRAM), window - GRAM + 1
        least = _sliding_least(grams, width)
        firsts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        yield least[firsts], firsts + at, np.diff(np.append(firsts, end - at)), _looping(grams, least, width, firsts)

"""Periodic runs in word sequences, found on a grammar that Re-Pair builds.

These helpers run inside Arrow batches. A run is a stretch whose words recur at a fixed distance,
its period, at least four times over.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from reviewlens.llm.passages import SequenceHashes

REPEATS = 4  # a run is at least so many periods long
SHORTEST = 6  # and has so many words
COMBINATIONS = 4_000_000  # pairs of a boundary and a period that are tried together


class Nodes(NamedTuple):
    """Stretches ``begin`` to ``end`` of the sequence that a grammar joins at ``middle``."""

    begin: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def recurring_stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs can be: the begins and ends of stretches of at least six words in which every
    three neighbours occur three times or more in their text (or seem to, by a small hash)."""
    if len(words) < SHORTEST:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = words[:-2] * np.uint64(0x9E3779B97F4A7C15) + words[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) + words[2:] * np.uint64(0x165667B19E3779F9)
    mixed = (mixed + text[2:].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xFF51AFD7ED558CCD)
    slot = (mixed >> np.uint64(64 - len(words).bit_length() - 2)).astype(np.int64)
    often = (np.bincount(slot)[slot] >= 3) & (text[2:] == text[:-2])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2] + 2
    long = end - begin >= SHORTEST
    return begin[long], end[long]


def _grammar(symbols: np.ndarray, stretch: np.ndarray) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Re-Pair over all stretches: pairs that occur twice become new symbols, frequent pairs first,
    as long as there are any. In one pass, every pair is replaced wherever it does not compete
    with a more frequent one for a word.

    Returns the new symbols at their first place, and for every place where one was put: its
    number and its begin. What is left of a stretch is joined two by two into one tree.
    """
    begin = np.arange(len(symbols))
    size = np.ones(len(symbols), np.int64)
    base = int(symbols.max()) + 1
    known: dict[int, int] = {}
    nodes: list[tuple[np.ndarray, ...]] = []
    places: list[tuple[np.ndarray, np.ndarray]] = []
    repeated = True
    while len(symbols) > 1:
        inside = stretch[1:] == stretch[:-1]
        if not inside.any():
            break
        pair = symbols[:-1] << 32 | symbols[1:]
        if repeated:
            kinds, which, times = np.unique(pair, return_inverse=True, return_counts=True)
            # Frequency by powers of two, then a hash, so that long repeats shrink evenly.
            rank = np.floor(np.log2(times)).astype(np.uint64) << np.uint64(57)
            rank += (kinds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(8)
            value = np.where(inside & (times[which] > 1), rank[which] + np.uint64(1), np.uint64(0))
            before, after = np.append(np.uint64(0), value[:-1]), np.append(value[1:], np.uint64(0))
            chosen = np.flatnonzero((value > 0) & (value >= before) & (value >= after))
            repeated = len(chosen) > 0
            if not repeated:
                continue
        else:  # the first and second of what is left of each stretch, the third and fourth and so on
            order = np.arange(len(pair))
            first = np.flatnonzero(np.append(True, ~inside))
            chosen = order[inside & ((order - first[np.searchsorted(first, order, "right") - 1]) % 2 == 0)]
        if len(chosen) > 1:  # equal neighbours overlap: take every other one
            chained = np.append(False, np.diff(chosen) == 1)
            order = np.arange(len(chosen))
            chosen = chosen[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
        own, at, back = np.unique(pair[chosen], return_index=True, return_inverse=True)
        was = len(known)
        numbers = np.array([known.setdefault(k, len(known)) for k in own.tolist()], np.int64)
        new = at[numbers >= was]
        left, right = chosen[new], chosen[new] + 1
        nodes.append((numbers[numbers >= was], begin[left], begin[right], begin[right] + size[right]))
        places.append((numbers[back], begin[chosen]))
        symbols[chosen] = base + numbers[back]
        size[chosen] += size[chosen + 1]
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        symbols, stretch, begin, size = symbols[stays], stretch[stays], begin[stays], size[stays]
    if not nodes:
        none = np.zeros(0, np.int64)
        return Nodes(none, none, none), none, none
    number, *spans = map(np.concatenate, zip(*nodes))
    order = np.argsort(number)
    put, where = map(np.concatenate, zip(*places))
    return Nodes(*[s[order] for s in spans]), put, where


def _extent(hashes: SequenceHashes, at: np.ndarray, period: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on (``step`` 1) or before it (-1) equal those a period later."""
    reach = np.zeros(len(at), np.int64)
    jump = 1 << int(room.max(initial=0)).bit_length()
    while jump := jump >> 1:
        further = reach + jump
        fits = np.flatnonzero(further <= room)
        a = at[fits] + (reach[fits] if step > 0 else -further[fits])
        same = hashes.of(a, a + jump) == hashes.of(a + period[fits], a + period[fits] + jump)
        reach[fits[same]] += jump
    return reach


def _crossing(words: np.ndarray, hashes: SequenceHashes, nodes: Nodes, chosen: np.ndarray) -> list[np.ndarray]:
    """``(node, begin, end, period)`` of the runs across the middle of the ``chosen`` nodes."""
    most = (nodes.end[chosen] - nodes.begin[chosen]) // REPEATS
    node = np.repeat(chosen, most)
    period = np.arange(len(node)) - np.repeat(np.cumsum(most) - most, most) + 1
    low, high, last = nodes.begin[node], nodes.end[node], nodes.middle[node] - 1
    # The last word before the middle recurs a period later, or if the run ends before that, earlier.
    later = np.flatnonzero((last + period < high) & (words[last] == words[np.minimum(last + period, len(words) - 1)]))
    sooner = np.flatnonzero((last - period >= low) & (words[last] == words[np.maximum(last - period, 0)]))
    anchor = np.concatenate([last[later], last[sooner] - period[sooner]])
    of = np.concatenate([later, sooner])
    node, period, low, high = node[of], period[of], low[of], high[of]
    # A run goes on for a whole period at least on one side of the anchor.
    right, left = anchor + 2 * period <= high, anchor - period + 1 >= low
    sure = np.zeros(len(of), bool)
    for fits, begin in ((right, anchor), (left, anchor - period + 1)):
        k = np.flatnonzero(fits & ~sure)
        sure[k] = hashes.of(begin[k], begin[k] + period[k]) == hashes.of(begin[k] + period[k], begin[k] + 2 * period[k])
    node, period, low, high, anchor = (x[sure] for x in (node, period, low, high, anchor))
    begin = anchor - _extent(hashes, anchor, period, anchor - low, -1)
    end = anchor + period + _extent(hashes, anchor, period, high - period - anchor, 1)
    long = end - begin >= np.maximum(SHORTEST, REPEATS * period)
    return [x[long] for x in (node, begin, end, period)]


def find_runs(words: np.ndarray, text: np.ndarray) -> pd.DataFrame:
    """``(begin, end, period)`` of all runs in ``words``, the hashes of the words of several texts
    in a row; ``text`` has the number of each word's text. By begin, then period."""
    begin, end = recurring_stretches(words, text)
    if not len(begin):
        return pd.DataFrame({"begin": [], "end": [], "period": []}, dtype=np.int64)
    size = end - begin  # neighbouring stretches may overlap by two words
    stretch = np.repeat(np.arange(len(begin)), size)
    source = np.arange(len(stretch)) - np.repeat(np.cumsum(size) - size, size) + begin[stretch]
    part = words[source]
    nodes, put, where = _grammar(np.unique(part, return_inverse=True)[1].astype(np.int64), stretch)
    hashes = SequenceHashes.of_hashes(part)
    tried = np.flatnonzero(nodes.end - nodes.begin >= SHORTEST)
    work = np.cumsum((nodes.end - nodes.begin)[tried] // REPEATS) // COMBINATIONS
    found = [_crossing(part, hashes, nodes, group) for group in np.split(tried, np.flatnonzero(np.diff(work)) + 1)]
    node, first, last, period = map(np.concatenate, zip(*found))
    # A node's runs lie the same way in every place where the node was put.
    order = np.argsort(put, kind="stable")
    low, high = (np.searchsorted(put[order], node, side) for side in ("left", "right"))
    which = np.repeat(np.arange(len(node)), high - low)
    at = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]
    shift = where[order][at] - nodes.begin[node[which]]
    runs = pd.DataFrame({"begin": first[which] + shift, "end": last[which] + shift, "period": period[which]})
    # Parts of a run that a node cut off lie within the whole run, which another node has.
    runs = runs.sort_values(["period", "begin", "end"], ascending=[True, True, False])
    reached = runs.groupby("period")["end"].cummax().groupby(runs["period"]).shift(fill_value=-1)
    runs = runs[runs["end"] > reached].drop_duplicates(["begin", "end"])  # the smallest period of a run
    offset = source[runs["begin"]] - runs["begin"]
    runs = runs.assign(begin=runs["begin"] + offset, end=runs["end"] + offset)
    return runs.sort_values(["begin", "period"], ignore_index=True)

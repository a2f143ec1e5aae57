"""Remove long byte strings that repeat across documents, by a multi-text suffix order.

The passages that may repeat are indexed together, column by column from their
ends: every round puts one more byte in front of each passage's last suffix,
finds the new suffix's place from the Burrows-Wheeler transform so far, and
merges transform, suffixes and common-prefix marks in one sequential pass.
Neighbours in the final order that agree on a whole window are repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tickforge.llm.repeats import Units, shared_windows, without_repeats

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
UNITS = Units(words=False, window=WINDOW_BYTES, gram=ANCHOR_BYTES)


NONE = np.uint8(255)  # no byte of UTF-8: nothing is in front of the suffix yet


def suffix_order(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of at least ``window`` bytes in order: text number, start, and whether they agree
    with the one before on their first ``window`` bytes."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(window), np.uint8)
    ends = np.cumsum(sizes)
    # Windows at every place of the texts, as one comparable value each.
    windows = np.lib.stride_tricks.sliding_window_view(data, window)
    # The empty suffixes come first, in text order.
    before, at = np.full(len(texts), NONE), ends.astype(np.int32)
    same = np.zeros(len(texts), bool)
    place = np.arange(len(texts))
    for length in range(1, int(sizes.max()) + 1):
        live = np.flatnonzero(sizes >= length)
        byte = data[ends[live] - length]
        before[place[live]] = byte
        # Suffixes follow the order of the bytes in front, and then that of what comes after.
        rank = np.empty(len(before), np.int32)
        rank[np.argsort(before, kind="stable")] = np.arange(len(before), dtype=np.int32)
        new = rank[place[live]] + len(texts)
        by = np.argsort(new)
        put = new[by]
        total = len(before) + len(live)
        old = np.ones(total, bool)
        old[put] = False
        merged = []
        for values, added in ((before, NONE), (at, ends[live[by]] - length), (same, False)):
            column = np.empty(total, values.dtype)
            column[old], column[put] = values, added
            merged.append(column)
        before, at, same = merged
        place[live] = new
        if length >= window:
            # A new suffix may agree with its neighbours on either side; windows must lie within their texts.
            for x in (put, put[put + 1 < total] + 1):
                same[x] = (windows[at[x]] == windows[at[x - 1]]).all(1)
    owner = np.searchsorted(ends, at, "right")
    long = (owner < len(texts)) & (ends[np.minimum(owner, len(texts) - 1)] - at >= window)
    # Between two equal windows lie only suffixes with the same first bytes, within a text or across its end.
    group = np.cumsum(~same)[long]
    owner, at = owner[long], at[long]
    return owner, at - (ends - sizes)[owner], group


def seen_before(passages: list[bytes], anchors: np.ndarray, window: int) -> list[np.ndarray]:
    """For each passage, in order, its windows that also start earlier."""
    seen = [np.zeros(len(p) - window + 1, bool) for p in passages]
    near = shared_windows(passages, anchors, UNITS)
    if len(near):
        owner, start, group = suffix_order([passages[i] for i in near], window)
        order = np.lexsort((start, owner, group))
        for k in order[1:][group[order[1:]] == group[order[:-1]]]:
            seen[near[owner[k]]][start[k]] = True
    return seen


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier; see ``without_repeats``."""
    return without_repeats(docs, UNITS, seen_before)

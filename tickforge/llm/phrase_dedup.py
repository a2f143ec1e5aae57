"""Remove repeated phrases of 20 words across documents, by Aho-Corasick automata.

Recurring passages are confirmed first and dealt to tasks. Each task compiles an
automaton from its share of the phrases and streams the passages around them
through it, which locates every occurrence; all but the first are removed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from tickforge.llm.repeats import Units, shared_windows, without_repeats

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
UNITS = Units(words=True, window=WINDOW_WORDS, gram=ANCHOR_WORDS)
# Passages per automaton; a phrase takes about 10 KB in one.
SHARD_PASSAGES = 4_000


def seen_before(passages: list[bytes], anchors: np.ndarray, window: int) -> list[np.ndarray]:
    """For each passage, in order, its phrases that also start earlier."""
    seen = [np.zeros(p.count(b" ") + 2 - window, bool) for p in passages]
    near = shared_windows(passages, anchors, UNITS)
    near = near[np.argsort(anchors[near], kind="stable")]
    first = 0
    while first < len(near):
        # Passages with one anchor stay in one shard, in their order.
        last = min(first + SHARD_PASSAGES, len(near))
        while last < len(near) and anchors[near[last]] == anchors[near[last - 1]]:
            last += 1
        locate([passages[i] for i in near[first:last]], [seen[i] for i in near[first:last]], window)
        first = last
    return seen


def locate(passages: list[bytes], seen: list[np.ndarray], window: int) -> None:
    """Mark every occurrence of a phrase but its first."""
    machine = ahocorasick.Automaton()
    texts = [f" {p.decode('latin-1')} " for p in passages]
    for i, text in enumerate(texts):
        gaps = [k for k, c in enumerate(text) if c == " "]
        for word in range(len(gaps) - window):
            phrase = text[gaps[word] : gaps[word + window] + 1]
            if phrase not in machine:
                machine.add_word(phrase, (len(phrase), i, word))
    machine.make_automaton()
    for i, text in enumerate(texts):
        for end, (size, of, word) in machine.iter(text):
            at = text.count(" ", 0, end - size + 1)
            if (of, word) != (i, at):
                seen[i][at] = True


def without_repeated_phrases(docs: DataFrame) -> DataFrame:
    """Remove each word covered by a 20-word phrase that also starts earlier; see ``without_repeats``."""
    return without_repeats(docs, UNITS, seen_before)

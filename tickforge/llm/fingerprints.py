"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

All texts share one threshold, so fingerprints of very different lengths can be
compared and merged, and the share of one found in the other estimates containment.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Hashes whose first FRACTION_BITS bits are zero are kept: a quarter of them.
FRACTION_BITS = 2
SIGN = -(1 << 63)


def sketch(text: Column) -> Column:
    """Sorted distinct kept hashes of a text's five-word shingles, as 64-bit integers.

    If all hashes are too high, the least one is kept, so only a wordless text has
    an empty fingerprint. A text of fewer words is one shingle.
    """
    words = F.transform(F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), ""), lambda w: F.xxhash64(w))
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))
    kept = lambda s: one(F.filter(s, low), lambda some: F.when(F.size(some) > 0, F.array_sort(F.array_distinct(some))).otherwise(F.array(least(s))))
    return one(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(one(shingles(w), kept)))


def low(h: Column) -> Column:
    """Whether a hash, as an unsigned number, is below the threshold."""
    return F.shiftrightunsigned(h, 64 - FRACTION_BITS) == 0


def least(hashes: Column) -> Column:
    """The least hash as an unsigned number: flipping the first bit gives signed numbers the same order."""
    flipped = F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(SIGN)))
    return flipped.bitwiseXOR(SIGN)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together, from their fingerprints."""
    return one(F.array_union(a, b), lambda both: one(F.filter(both, low), lambda some: F.when(F.size(some) > 0, F.array_sort(some)).when(F.size(both) > 0, F.array(least(both))).otherwise(both)))


def one(value: Column, use) -> Column:
    """Evaluate a value once and use it in an expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the texts of two fingerprints; two wordless texts are alike."""
    shared = F.size(F.array_intersect(a, b))
    both = F.size(a) + F.size(b) - shared
    return F.when(both == 0, 1.0).otherwise(shared / both)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles found in the second; 1 for a wordless text.

    NULL where the first text is too short to have a hash below the threshold,
    unless the fingerprints are equal.
    """
    share = one(F.filter(part, low), lambda some: F.when(F.size(some) > 0, F.size(F.array_intersect(some, whole)) / F.size(some)))
    return F.when(part == whole, 1.0).when(F.size(part) == 0, 1.0).otherwise(share)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string of hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), " ")


def fingerprinted(rows: DataFrame, **texts: str) -> DataFrame:
    """Add fingerprints of text columns to a table: ``fingerprinted(docs, fingerprint="text")``.

    Each name is a new column, or replaces one of that name; all others stay. Null
    and wordless texts have an empty fingerprint; an empty table stays empty.
    """
    return rows.withColumns({name: sketch(F.coalesce(F.col(text).cast("string"), F.lit(""))) for name, text in texts.items()})

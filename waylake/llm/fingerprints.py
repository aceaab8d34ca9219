"""Homomorphic fingerprints of a text's multiset of paragraphs, as native column expressions.

Each paragraph is hashed to a vector of ``LANES`` integers, and a fingerprint is their element-wise
sum modulo 2**32. It depends on how often each paragraph occurs but not on their order, and a stored
fingerprint can be updated incrementally after an edit without rereading the rest of the text.

The entries of a paragraph's vector are small and have mean 0. Sums therefore rarely overflow, and
the dot product of two fingerprints estimates how many paragraphs the texts share. Fingerprints
resist accidental collisions, but not deliberate collision attacks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

LANES = 128
_ENTRY_BITS = 16


def _wrap_to_int32(lane: Column) -> Column:
    """Reduce a long modulo 2**32 and return it as a signed int."""
    return shiftright(shiftleft(lane, 32), 32).cast("int")


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Compute the ``array<int>`` fingerprint of a text, splitting paragraphs on ``separator``.

    Empty paragraphs are ignored, so a null or empty text gives the zero vector. The result depends
    only on the text, not on other columns or duplicate rows.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")

    def add_paragraph(acc: Column, digest: Column) -> Column:
        def hash_lane(lane: Column) -> Column:
            return shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS).bitwiseOR(1)

        return transform(acc, lambda value, lane: value + hash_lane(lane))

    return aggregate(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        array_repeat(lit(0).cast("long"), LANES),
        add_paragraph,
        lambda acc: transform(acc, _wrap_to_int32),
    )


def add_fingerprints(base: Column | str, delta: Column | str) -> Column:
    """Add ``delta``, the fingerprint of inserted paragraphs, to the fingerprint ``base``."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def delete(base: Column | str, delta: Column | str) -> Column:
    """Subtract ``delta``, the fingerprint of deleted paragraphs, from the fingerprint ``base``."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def sum_fingerprints(fingerprints: Column | str) -> Column:
    """Sum a group's fingerprints into one, with partial aggregation before the shuffle."""
    totals = (
        F.sum(get(fingerprints, lane).cast("decimal(20)")) for lane in range(LANES)
    )
    return array(
        *(_wrap_to_int32(coalesce(t % (1 << 32), lit(0)).cast("long")) for t in totals)
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs (0 to 1) that two texts share from their fingerprints.

    Equal fingerprints score 1. The standard error is at most ``LANES ** -0.5``, about 0.09.
    """

    def sum_lanes(func) -> Column:
        terms = zip_with(
            left, right, lambda a, b: func(a.cast("double"), b.cast("double"))
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    sq_dist = sum_lanes(lambda a, b: (a - b) * (a - b))
    sq_norms = sum_lanes(lambda a, b: a * a + b * b)
    return greatest(1 - sq_dist / greatest(sq_norms, lit(1.0)), lit(0.0))


def to_hex(value: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = transform(
        value, lambda lane: F.right(F.hex(lane.bitwiseOR(1 << 32)), lit(8))
    )
    return lower(array_join(digits, ""))

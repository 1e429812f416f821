"""Document fingerprints from closed syncmers, with built-in functions only.

A text is a sequence of units. A run of ``RUN`` units is an anchor if its least
unit, by hash, lies at either edge of the run. Whether it does depends on the run
alone, not on what surrounds it, so equal passages have equal anchors wherever
they stand. The fingerprint keeps the anchors whose hash lies below a limit: all of
a short text, and one in ``ONE_IN`` of a long one, so it grows with the text. Two
fingerprints are compared below the lower limit of both, where neither lacks any.

Units are words. Texts under ``CHARACTERS_BELOW`` have few of them and also get
anchors over pieces of three characters, for comparing them with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 4
#: So many anchors are always kept, if the text has them.
FEWEST = 64
#: Of a long text, one anchor in so many is kept.
ONE_IN = 4
CHARACTERS_BELOW = 240
_ALL = 1 << 32

_WORDS = r"filter(split({text}, '[ \t-\r]+'), w -> w <> '')"
_PIECES = "transform(sequence(1, greatest(char_length({text}) - 2, 1)), i -> substring({text}, i, 3))"


def anchors(units: str) -> str:
    """SQL for the anchors of an array of units: structs of ``position`` (from 0) and ``hash``.

    Fewer than ``RUN`` units are one anchor as a whole; no unit gives no anchor.
    """
    edges, inside = f"least(h[i], h[i + {RUN - 1}])", ", ".join(f"h[i + {k}]" for k in range(1, RUN - 1))
    run = ", ".join(f"h[i + {k}]" for k in range(RUN))
    # transform(array(x), h -> ...) computes x once and names it h.
    return f"""flatten(transform(array(transform({units}, u -> xxhash64(u))), h ->
        CASE WHEN size(h) = 0 THEN array()
             WHEN size(h) < {RUN} THEN array(named_struct('position', 0, 'hash', xxhash64(h)))
             ELSE transform(filter(sequence(0, size(h) - {RUN}), i -> {edges} <= least({inside})),
                            i -> named_struct('position', i, 'hash', xxhash64({run}))) END))"""


def word_anchors(text: str) -> Column:
    """Anchors over the words of the column ``text``, with their word positions, for matching passages."""
    return F.expr(anchors(_WORDS.format(text=text)))


def _sketch(units: str) -> str:
    """SQL for the kept ``hashes`` in ascending order, and the limit ``below`` which none is missing."""
    hashes = f"sort_array(array_distinct(transform({anchors(units)}, a -> a.hash & {_ALL - 1}L)))"
    limit = f"IF(size(h) <= {FEWEST}, {_ALL}L, greatest({_ALL // ONE_IN}L, h[{FEWEST - 1}] + 1))"
    return f"""transform(array({hashes}), h -> named_struct('hashes', filter(h, x -> x < {limit}), 'below', {limit}))[0]"""


def sketches(text: str) -> Column:
    """Struct of the sketches ``words`` and ``characters`` of the column ``text`` (null: empty text).

    The latter is null for texts that are too long for it.
    """
    full = f"coalesce({text}, '')"
    pieces = f"IF({full} = '', array(), {_PIECES.format(text=full)})"
    return F.expr(
        f"""named_struct('words', {_sketch(_WORDS.format(text=full))},
                         'characters', CASE WHEN char_length({full}) < {CHARACTERS_BELOW} THEN {_sketch(pieces)} END)"""
    )


def fingerprint(sketch: Column) -> Column:
    """The sketches as text, eight hexadecimal digits for each anchor."""
    digits = [
        F.coalesce(F.concat(F.lit(mark), F.array_join(F.transform(sketch[kind]["hashes"], lambda h: F.lpad(F.hex(h), 8, "0")), "")), F.lit(""))
        for mark, kind in (("w", "words"), ("c", "characters"))
    ]
    return F.concat(*digits)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share (0 to 1) of anchors that two texts have in common; 0 if either is null.

    It is twice the common anchors over those of both texts. Of two short texts,
    the greater share of word and character anchors counts.
    """

    def one(kind: str) -> Column:
        limit = F.least(left[kind]["below"], right[kind]["below"])
        a, b = (F.filter(side[kind]["hashes"], lambda h: h < limit) for side in (left, right))
        both = F.size(a) + F.size(b)
        share = F.when(both == 0, F.lit(1.0)).otherwise(2 * F.size(F.array_intersect(a, b)) / both)
        return F.when(left[kind].isNotNull() & right[kind].isNotNull(), share)

    return F.coalesce(F.greatest(one("words"), one("characters")), F.lit(0.0))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``sketch`` and ``fingerprint``. Equal texts have equal fingerprints; null counts as empty."""
    return docs.select("doc_id", sketches("text").alias("sketch")).withColumn("fingerprint", fingerprint(F.col("sketch")))

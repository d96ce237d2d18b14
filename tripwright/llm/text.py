"""Text expressions shared by the corpus operators, built from Spark functions only.

Higher-order functions evaluate their lambda once per array element. An
expensive expression that Spark inlines into a lambda would therefore run
once per element; ``let`` binds it to a variable that is computed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, separators: str, pattern: str) -> Column:
    """The runs between ``separators``; ``pattern`` is a regex for one run of them.

    NULL and texts without a word give an empty array.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(separators))
    return let(
        trimmed,
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, pattern)),
    )


def words(text: Column) -> Column:
    """Words as runs of anything but ASCII white space."""
    return split_words(text, BLANKS, r"[\x20\x09-\x0D]+")


# Matches whose places are summed up together. Lambdas copy an array to extend it, so long ones are built in blocks.
_BLOCK = 64


def locate_all(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches as ``array<struct<gap, hit, start, end>>``.

    Offsets count code points, ``end`` is exclusive, and ``gap`` is the text
    between a match and the one before. ``pattern`` must not match the empty
    string.

    Spark returns the matched strings but not their places, so the pattern is
    extended by the gap before each match, tied to the end of the previous
    match (``\\G``); the places are the running sum of the lengths. The search
    stays linear because a failed attempt cannot restart further on.
    """
    tied = r"(?s)\G(.*?)(" + pattern + ")"
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(tied), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(tied), F.lit(2)).alias("hit"),
    )
    none = F.array().cast("array<struct<gap:string,hit:string,start:int,end:int>>")

    def place(state: Column, piece: Column) -> Column:
        start = state.getField("at") + F.char_length(piece.getField("gap"))
        end = start + F.char_length(piece.getField("hit"))
        found = F.struct(piece.getField("gap").alias("gap"), piece.getField("hit").alias("hit"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state.getField("found"), F.array(found)).alias("found"))

    def blocks(found: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / _BLOCK).cast("int"))
        return F.transform(numbers, lambda n: F.slice(found, n * _BLOCK + 1, F.lit(_BLOCK)))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, p: n + F.char_length(p.getField("gap")) + F.char_length(p.getField("hit")))

    def starts(parts: Column) -> Column:
        return F.aggregate(
            parts,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda s, b: F.struct(
                (s.getField("at") + length(b)).alias("at"), F.concat(s.getField("starts"), F.array(s.getField("at"))).alias("starts")
            ),
            lambda s: s.getField("starts"),
        )

    def places(parts: Column) -> Column:
        return F.flatten(
            F.zip_with(
                parts,
                starts(parts),
                lambda b, at: F.aggregate(b, F.struct(at.alias("at"), none.alias("found")), place, lambda s: s.getField("found")),
            )
        )

    return let(pieces, lambda found: F.when(F.size(found) > 0, let(blocks(found), places)).otherwise(none))


def find_spans(
    text: Column,
    pattern: str,
    kind: str,
    valid: Callable[[Column], Column] | None = None,
    possible: Column | None = None,
) -> Column:
    """Leftmost, non-overlapping matches as ``array<struct<kind, start, end, hit>>``.

    Offsets count code points, ``end`` is exclusive. Matches failing ``valid``
    are dropped without a retry inside them. ``possible`` is a cheap condition
    that holds for every text with a valid match; it defaults to a first search
    for the pattern.
    """
    found = locate_all(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda m: valid(m.getField("hit")))
    spans = F.transform(
        found, lambda m: F.struct(F.lit(kind).alias("kind"), *[m.getField(c).alias(c) for c in ("start", "end", "hit")])
    )
    if possible is None:
        possible = F.regexp_like(text, F.lit(pattern))
    return F.when(possible, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,hit:string>>"))


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with none of these column names taken, and a function that gives renamed columns their names back."""
    moved = {c: f"{c} of caller" for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(moved), lambda out: out.withColumnsRenamed({new: old for old, new in moved.items()})


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s.getField("kind"), s.getField("start").cast("string"), s.getField("end").cast("string")),
        ),
        ",",
    )

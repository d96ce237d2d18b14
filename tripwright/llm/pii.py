"""Personal data: patterns, plus terms that give a protected identity away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A name
that is used with one such identifier and hardly anywhere else tells a reader
who is meant even after the identifier is masked. How surely it does is
measured on the whole corpus (see ``revealing_terms``); names above a threshold
are removed and other words generalised, wherever they stand in the texts that
hold the identifier.

All steps are Spark expressions, joins and aggregations. Counts combine before
each shuffle, so an identifier printed on a third of all documents is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.text import find_spans, let, locate_all, set_aside, split_words
from tripwright.workspace import stored

_SPANS = "array<struct<kind:string,start:int,end:int,hit:string>>"

KINDS = ["email", "ip", "card", "phone", "term", "word"]

# A match may start only where the last one ended or where a run of its first
# characters begins: it would fail everywhere else in that run too. This keeps
# the search linear on very long runs.
_EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_DIGITS = r"[0-9](?:[\x20-]?[0-9]){15}"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Anything but ASCII letters, digits and non-ASCII characters separates terms.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
_BREAK_CHARS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

# A term within this many characters of an identifier stands beside it.
REACH = 40

# How unlikely, in bits, a term's surroundings with an identifier must be by chance.
SURPRISE_BITS = 4


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _ip_parts_in_range(hit: Column) -> Column:
    def small(part: Column) -> Column:
        value = F.ltrim(part, F.lit("0"))
        return (value == "") | F.coalesce(value.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(hit, r"\."), small)


def _passes_luhn(hit: Column) -> Column:
    def checksum(digits: Column) -> Column:
        n = F.char_length(digits)

        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, n - i, F.lit(1)).cast("int")
            doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
            return total + F.when(i % 2 == 1, doubled).otherwise(digit)

        total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add)
        return F.when(n.between(16, 19), total % 10 == 0).otherwise(False)

    return let(_digits(hit), checksum)


def _phone_length(hit: Column) -> Column:
    return F.char_length(_digits(hit)).between(8, 15)


def identifier_spans(text: Column) -> Column:
    """E-mail, IP, card and phone matches of one text, in that order, then by start."""
    return F.concat(
        find_spans(text, _EMAIL, "email", possible=F.contains(text, F.lit("@"))),
        find_spans(text, _IP, "ip", _ip_parts_in_range),
        find_spans(text, _CARD, "card", _passes_luhn, F.regexp_like(text, F.lit(_CARD_DIGITS))),
        find_spans(text, _PHONE, "phone", _phone_length, F.contains(text, F.lit("+"))),
    )


def _content(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _content_key(text: str) -> Column:
    return F.sha2(_content(text).cast("binary"), 256)


def scan_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """``content_key``, ``found`` and, where identifiers were found, the text itself as ``body``.

    The patterns are the costly part of the work, so this runs them once and
    stores the result, which is small beside the texts.
    """
    scanned = docs.select(_content_key(text).alias("content_key"), _content(text).alias("body"), let(_content(text), identifier_spans).alias("found"))
    return stored(scanned.withColumn("body", F.when(F.size("found") > 0, F.col("body"))), "identifiers")


def _capital(term: Column) -> Column:
    return F.left(term, F.lit(1)) != F.lower(F.left(term, F.lit(1)))


def _term_places(body: Column) -> Column:
    """Terms of a text with their places, their neighbours' hash, and whether a capital shows a name."""

    def described(found: Column) -> Column:
        near = lambda i: F.lower(F.get(found, i).getField("hit"))
        return F.transform(
            found,
            lambda t, i: F.struct(
                F.lower(t.getField("hit")).alias("term"),
                t.getField("start").alias("start"),
                t.getField("end").alias("end"),
                F.xxhash64(near(i - 1), near(i + 1)).alias("context"),
                # At the start of a sentence, any word has a capital.
                (_capital(t.getField("hit")) & (i > 0) & ~F.regexp_like(t.getField("gap"), F.lit(r"[.!?:\n]"))).alias("name"),
            ),
        )

    return let(locate_all(body, _TERM), described)


def revealing_terms(
    docs: DataFrame,
    scanned: DataFrame,
    text: str = "text",
    reach: int = REACH,
    name_threshold: float = 0.5,
    word_threshold: float = 0.9,
) -> DataFrame:
    """Places of revealing terms per distinct text: ``content_key``, ``terms``.

    ``scanned`` comes from ``scan_identifiers``. A use of a term counts for the
    nearest identifier of each kind before and after it, at any distance. Of
    all uses of the term, the part that counts for an identifier is how
    surely the term tells it. That is discounted by what could be chance: by
    1/c for c different surroundings, or half that if the term also stands within
    ``reach`` characters of the identifier. So copies of one text prove no
    more than one, and an ordinary word used once proves nothing.

    Names (terms with a capital inside sentences, and nearly always) are
    removed from ``name_threshold`` on. Other words are generalised from
    ``word_threshold`` on if they mostly stand beside the identifier. Either
    happens in every text that holds it, and neither threshold depends on the corpus size. Terms under three characters and
    numbers are never revealing.
    """
    uses = stored(
        docs.select(F.explode(split_words(_content(text), _BREAK_CHARS, _BREAKS + "+")).alias("term"))
        .groupBy(F.lower("term").alias("term"))
        .agg(F.count(F.lit(1)).alias("uses"), F.count_if(_capital(F.col("term"))).alias("capitals")),
        "term-uses",
    )
    holders = scanned.where(F.size("found") > 0)
    texts = holders.groupBy("content_key").agg(F.count(F.lit(1)).alias("copies"), F.first("body").alias("body"), F.first("found").alias("found"))
    places = (
        texts.select("content_key", "copies", F.explode(_term_places(F.col("body"))).alias("t"))
        .select("content_key", "copies", "t.*")
        .where((F.char_length("term") >= 3) & ~F.col("term").rlike("^[0-9]+$"))
    )
    # Only terms used mostly beside identifiers of any kind can tell a single one.
    concentrated = (
        places.groupBy("term")
        .agg(F.sum("copies").alias("held"), F.max("name").alias("name"))
        .join(uses, "term")
        .where(F.col("held") >= name_threshold * F.col("uses"))
        .select("term", "uses", (F.col("name") & (F.col("capitals") >= 0.8 * F.col("uses"))).alias("is_name"))
    )
    candidates = stored(places.drop("name").join(concentrated, "term"), "candidate-terms")

    marks = texts.select("content_key", F.explode("found").alias("s")).select(
        "content_key", F.lower("s.hit").alias("entity"), F.col("s.kind").alias("kind"), F.col("s.start").alias("start"), F.col("s.end").alias("end")
    )
    both = candidates.unionByName(marks, allowMissingColumns=True)
    order = Window.partitionBy("content_key").orderBy("start", "end")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    place = lambda kind: F.when(F.col("kind") == kind, F.struct("entity", "start", "end"))
    nearest = [
        pick(place(kind), ignorenulls=True).over(side) for kind in KINDS[:4] for pick, side in ((F.last, before), (F.first, after))
    ]
    beside = F.least(F.abs(F.col("start") - F.col("e.end")), F.abs(F.col("e.start") - F.col("end"))) <= reach
    pairs = (
        both.withColumn("near", F.array_compact(F.array(*nearest)))
        .where("term IS NOT NULL")
        .select("content_key", "copies", "term", "uses", "is_name", "context", "start", "end", F.explode("near").alias("e"))
        .select("content_key", "copies", "term", "uses", "is_name", "context", "start", F.col("e.entity").alias("entity"), beside.alias("beside"))
        .groupBy("content_key", "copies", "term", "uses", "is_name", "context", "start", "entity")
        .agg(F.max("beside").alias("beside"))
        .groupBy("entity", "term", "uses", "is_name")
        .agg(F.sum("copies").alias("together"), F.count_distinct("context").alias("contexts"), F.avg(F.col("beside").cast("int")).alias("beside"))
    )
    chance = F.when(F.col("beside") > 0, 0.5).otherwise(1.0) / F.col("contexts")
    told = F.col("together") / F.col("uses") * (1 - chance)
    told = F.when(F.col("is_name") | (F.col("beside") >= 0.5), told).otherwise(0)
    # An identifier printed on many texts stands beside many terms by chance. A thousand
    # further texts without it are assumed, so that a small corpus proves something too.
    held_by = marks.groupBy("entity").agg(F.count_distinct("content_key").alias("texts"))
    number = docs.count() + 1_000
    surprising = F.col("contexts") * F.log2(number / F.col("texts")) >= SURPRISE_BITS
    revealing = (
        pairs.where(told >= F.when(F.col("is_name"), name_threshold).otherwise(word_threshold))
        .join(held_by, "entity")
        .where(surprising)
        .select("entity", "term")
    )
    held = candidates.select("content_key", "term").distinct().join(revealing, "term")
    known = held.join(marks.select("content_key", "entity").distinct(), ["content_key", "entity"], "left_semi").select("content_key", "term").distinct()
    kind = F.when(F.col("is_name"), "term").otherwise("word").alias("kind")
    return (
        candidates.join(known, ["content_key", "term"])
        .groupBy("content_key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "term", kind))).alias("terms"))
    )


def find_personal_data(docs: DataFrame, text: str = "text", **disclosure) -> DataFrame:
    """``docs`` plus ``spans``: identifiers by kind and start, then revealing terms.

    One row per input row; NULL text counts as empty and has no spans. Equal
    texts get equal spans, and an empty table gives an empty result.
    ``disclosure`` goes to ``revealing_terms``.
    """
    scanned = scan_identifiers(docs, text)
    terms = revealing_terms(docs, scanned, text, **disclosure)
    as_spans = F.transform(
        F.coalesce(F.col("terms"), F.array().cast("array<struct<start:int,end:int,term:string,kind:string>>")),
        lambda t: F.struct(*[t.getField(c).alias(n) for c, n in (("kind", "kind"), ("start", "start"), ("end", "end"), ("term", "hit"))]),
    )
    rest, restore = set_aside(docs.drop("spans"), "_key", "_same", "_found")
    by_content = (
        scanned.where(F.size("found") > 0)
        .select("content_key", "found")
        .dropDuplicates(["content_key"])
        .join(terms, "content_key", "left")
        .select(F.col("content_key").alias("_same"), F.concat("found", as_spans).cast(_SPANS).alias("_found"))
    )
    return restore(
        rest.withColumn("_key", _content_key(text))
        .join(by_content, F.col("_key") == F.col("_same"), "left")
        .withColumn("spans", F.coalesce("_found", F.array().cast(_SPANS)))
        .drop("_key", "_same", "_found")
    )


def sanitise(found: DataFrame, text: str = "text") -> DataFrame:
    """Replaces identifiers by their kind (``<email>``), names by nothing, other revealing words by ``<word>``.

    ``found`` comes from ``find_personal_data``. Overlapping spans are
    masked as one, by the kind of the one starting first, the longer one on
    ties. NULL text stays NULL.
    """
    ordered = F.sort_array(
        F.transform("spans", lambda s: F.struct(s.getField("start").alias("start"), (-s.getField("end")).alias("minus_end"), s.getField("kind").alias("kind")))
    )

    def replace(state: Column, span: Column) -> Column:
        at, start, end = state.getField("at"), span.getField("start"), -span.getField("minus_end")
        mask = F.when(span.getField("kind") == "term", "").otherwise(F.concat(F.lit("<"), span.getField("kind"), F.lit(">")))
        grown = F.concat(state.getField("parts"), F.array(F.substring(F.col(text), at + 1, start - at), mask))
        longer = F.struct(F.greatest(at, end).alias("at"), state.getField("parts").alias("parts"))
        return F.when(start >= at, F.struct(end.alias("at"), grown.alias("parts"))).otherwise(longer)

    masked = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        replace,
        lambda s: F.concat(F.array_join(s.getField("parts"), ""), F.substring(F.col(text), s.getField("at") + 1, F.char_length(F.col(text)))),
    )
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(F.col(text)))

"""Rule-based quality filter: a threshold table compiled into one projection.

Every rule bounds one ratio of a document. The table below is data; ``judge``
turns any such table into a single Spark expression, so adding a rule changes
neither the plan's shape nor the number of passes. Nothing is shuffled and no
Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.text import BLANKS, let, words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was were with
au aux ce dans de des du elle en est et il la le les ne pas pour par que qui sur un une
auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
como con de del el en es la las los no o para por que se su un una y
""".split()

# (metric, lowest accepted value, highest accepted value); None leaves a side open.
THRESHOLDS = [
    ("n_words", 50, None),
    ("mean_word_length", 2.5, 12.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
    ("repeated_word_ratio", None, 0.5),
]


COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words"]


def repeated_window_words(tokens: Column, size: int = 3) -> Column:
    """How many words lie in a ``size``-word window that the array holds at least twice.

    Windows are compared by their 64-bit hash: sorted by hash, equal windows
    are neighbours, so the cost per document is that of one sort. ``tokens``
    must be a materialized column.
    """
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (size - 1), F.lit(0)))
    windows = F.sort_array(
        F.transform(
            starts,
            lambda w, i: F.struct(
                F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, size)]).alias("h"), i.alias("i")
            ),
        )
    )

    def covered(sorted_windows: Column) -> Column:
        def same(w: Column, k: Column) -> Column:
            return F.coalesce(F.get(sorted_windows, k).getField("h") == w.getField("h"), F.lit(False))

        repeated = F.filter(sorted_windows, lambda w, k: same(w, k - 1) | same(w, k + 1))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w.getField("i"))),
            F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda s, i: F.struct(
                (s.getField("n") + F.least(F.lit(size), i - s.getField("last"))).alias("n"), i.alias("last")
            ),
            lambda s: s.getField("n"),
        )

    return let(windows, covered)


def with_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus a struct column ``metrics`` of counts and ratios of the whole text.

    NULL text counts as empty; ratios of an empty document are 0. Columns of
    ``docs`` are untouched, except one named ``metrics``, which is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    parts = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "metrics"],
        F.struct(
            words(body).alias("words"),
            let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).alias("symbols"),
        ).alias("metrics"),
    )

    def measure(m: Column) -> Column:
        tokens, line = m.getField("words"), m.getField("lines")
        counts = [
            F.size(tokens),
            F.char_length(F.array_join(tokens, "")),
            m.getField("symbols"),
            line.getField("n"),
            line.getField("dup"),
            repeated_window_words(tokens),
            F.size(F.filter(tokens, lambda w: w.isin(STOP_WORDS))),
        ]
        return F.struct(*[c.cast("bigint").alias(k) for k, c in zip(COUNTS, counts, strict=True)])

    def ratios(c: Column) -> Column:
        def per(part: str, whole: str) -> Column:
            return F.coalesce(F.try_divide(c.getField(part), c.getField(whole)), F.lit(0.0))

        return F.struct(
            *[c.getField(k).alias(k) for k in COUNTS],
            per("word_chars", "n_words").alias("mean_word_length"),
            per("n_symbols", "n_words").alias("symbol_ratio"),
            per("n_stop_words", "n_words").alias("stop_word_ratio"),
            per("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
            per("n_repeat_words", "n_words").alias("repeated_word_ratio"),
        )

    return parts.withColumn("metrics", let(let(F.col("metrics"), measure), ratios))


def judge(metrics: Column, thresholds: list[tuple] = THRESHOLDS) -> Column:
    """True where every metric lies within its row of the threshold table."""
    verdict = F.lit(True)
    for name, low, high in thresholds:
        value = metrics.getField(name)
        if low is not None:
            verdict = verdict & (value >= F.lit(low))
        if high is not None:
            verdict = verdict & (value <= F.lit(high))
    return verdict


def apply_rules(docs: DataFrame, text: str = "text", thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """``docs`` plus ``metrics`` and boolean ``kept``; one row per input row.

    Empty and NULL texts are rejected for their length. Repeated rows are
    judged alike.
    """
    return with_metrics(docs, text).withColumn("kept", judge(F.col("metrics"), thresholds))

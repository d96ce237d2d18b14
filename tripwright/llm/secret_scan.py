"""Secret scanning over every historical version of a file, each content once.

A repository or crawl holds the same content under many paths and dates.
Contents are addressed by their SHA-256; a ledger of Parquet files records
which contents were scanned under which version of the rules. A run scans
only the contents the ledger lacks for the current rules, then joins the
findings back to every path that ever held them. All work is Spark
expressions; copies of one content collapse inside each task, before the
shuffle, so a file with millions of copies costs no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.text import find_spans
from tripwright.workspace import path_exists

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# From the BEGIN line to the END line or, where that is missing, over the
# header lines and the lines of key text that follow.
_PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]++ ){0,3}PRIVATE KEY-----"
    r"(?:(?:[^-]++-{1,4}+(?!-))*+[^-]*+-----END (?:[A-Z]++ ){0,3}PRIVATE KEY-----"
    r"|(?:\r?\n[A-Z][A-Za-z-]++:[^\n]*+)*+(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{16,}+)*+(?:\r?\n[A-Za-z0-9+/=]++(?=\s*+\z|\r?\n))?+)"
)


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret: a regular expression and the part that must be long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def valid(self) -> Callable[[Column], Column] | None:
        if self.min_length <= 1:
            return None
        return lambda hit: F.char_length(F.regexp_extract(hit, self.pattern, self.group)) >= self.min_length


RULES = (
    SecretRule("assign", _ASSIGN, group=1, min_length=8),
    SecretRule("access", r"AKIA[A-Z0-9]++", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}+"),
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
)

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    """Changes whenever any rule does, so changed rules see every content again."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Places of secrets in one text, by start and then by the rules' order."""
    def ranked(rank: int, rule: SecretRule) -> Column:
        return F.transform(
            find_spans(text, rule.pattern, rule.kind, rule.valid()),
            lambda s: F.struct(
                s.getField("start").alias("start"),
                F.lit(rank).alias("rank"),
                s.getField("end").alias("end"),
                s.getField("kind").alias("kind"),
            ),
        )

    found = F.concat(*[ranked(rank, rule) for rank, rule in enumerate(rules)])
    return F.transform(
        F.sort_array(found),
        lambda s: F.struct(s.getField("kind").alias("kind"), s.getField("start").alias("start"), s.getField("end").alias("end")),
    )


def scan_versions(
    versions: DataFrame, ledger: str, text: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """``versions`` plus ``blob`` (content address) and ``spans`` (places of secrets).

    ``ledger`` is a folder that runs share: it grows by the contents first
    seen in this run. A run that dies half-way leaves a ledger of complete
    rows; the next run scans what is missing. NULL text is an empty content;
    repeated rows and paths all get their content's findings. Columns of
    ``versions`` named ``blob`` or ``spans`` are replaced.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    folder = f"{ledger}/rules={version}"
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.drop("blob", "spans").withColumn("blob", F.sha2(content.cast("binary"), 256))

    contents = addressed.groupBy("blob").agg(F.any_value(content).alias("content"))
    if path_exists(spark, folder):
        known = spark.read.schema(f"blob string, spans {_SPANS}").parquet(folder)
        contents = contents.join(known.select("blob"), "blob", "left_anti")
    contents.select("blob", secret_spans(F.col("content"), rules).cast(_SPANS).alias("spans")).write.mode(
        "append"
    ).parquet(folder)

    ledger_rows = spark.read.schema(f"blob string, spans {_SPANS}").parquet(folder)
    findings = ledger_rows.where(F.size("spans") > 0).dropDuplicates(["blob"])
    return addressed.join(findings, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS))
    )

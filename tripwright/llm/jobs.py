"""One job per corpus operator over a folder of tables, with production parameters.

Each job reads its whole table, runs the operator, and reduces the operator's
output to a compact digest per document (counts, spans, hashes) that two runs
or two implementations can be compared by.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.arc import convert_to_warc, read_arc, read_warc
from tripwright.llm.conversation_repair import repair_conversations
from tripwright.llm.decontamination import find_overlaps
from tripwright.llm.embedding_dedup import near_embeddings
from tripwright.llm.hard_negatives import mine_hard_negatives
from tripwright.llm.mixing import mix_sources
from tripwright.llm.pii import find_personal_data
from tripwright.llm.quality_classifier import score, train
from tripwright.llm.quality_rules import apply_rules
from tripwright.llm.secret_scan import scan_versions
from tripwright.llm.simhash import near_duplicates
from tripwright.llm.substring_dedup import remove_repeats
from tripwright.llm.text import span_list
from tripwright.llm.token_counts import UnigramVocabulary, count_tokens
from tripwright.workspace import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts per document and the verdict of the threshold table.

    ``base_failed`` marks documents under 50 words or repeating themselves in
    over half their words; they are never kept.
    """
    judged = apply_rules(_table(spark, root, "documents").select("doc_id", "text"))
    m = "metrics."
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        judged.select(
            "doc_id",
            *[m + c for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            F.col("kept").alias("_kept"),
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", F.col("_kept") & ~F.col("base_failed"))
        .drop("_kept")
    )


def _of_kind(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s.getField("kind").isin(kinds))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind and a digest of their places."""
    kinds = ["assign", "access", "hex"]
    scanned = scan_versions(
        _table(spark, root, "documents").select("doc_id", "text"), new_run_dir(spark, "secret-ledger")
    )
    return scanned.select(
        "doc_id",
        *[F.size(_of_kind(F.col("spans"), [k])).cast("bigint").alias(f"n_{k}") for k in kinds],
        _sha256(span_list(_of_kind(F.col("spans"), kinds))).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind and a digest of their places."""
    kinds = ["email", "ip", "card", "phone"]
    found = find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(_of_kind(F.col("spans"), [k])).cast("bigint").alias(f"n_{k}") for k in kinds],
        _sha256(span_list(_of_kind(F.col("spans"), kinds))).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat a benchmark window, and a digest of the items."""
    found = find_overlaps(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark").select("item_id", "text")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("hit_items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes of every document, by source targets."""
    mixed = mix_sources(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary defaults to the one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_table(spark, root, "documents"), UnigramVocabulary.load(path))


# One document in five, by a hash of its ID, is never learnt from.
def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a classifier learnt on the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, _table(spark, root, "labels").where(~_held_out()))
    return score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs, digest_only=True).withColumnRenamed("kept", "kept_sha256")


def _page_id() -> Column:
    """The crawler's page number, which it leaves in a response header."""
    return F.regexp_extract(F.col("http").cast("string"), r"\r\nX-Page-Id: (\d+)\r\n", 1).try_cast("bigint")


def archive_conversion(spark: SparkSession, archives: str) -> DataFrame:
    """Converts a folder of legacy page archives to WARC and sums up what reads back.

    A page whose payload was captured before refers to the first page that
    had it; its payload's size is then that of the page referred to.
    """
    folder = new_run_dir(spark, "warc")
    convert_to_warc(read_arc(spark, archives), folder, order=_page_id())
    captures = read_warc(spark, folder).select(
        _page_id().alias("page_id"),
        "record_id",
        "record_type",
        F.col("refers_to").alias("_original"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
    )
    originals = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes")
    )
    return captures.join(originals, F.col("_original") == F.col("_id"), "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def conversation_repairs(messages: DataFrame) -> DataFrame:
    """Faults, edit letters and a digest of the repaired text of every conversation.

    A digest depends on all that comes before, so a conversation's edits
    stream through one task in order; only its letters are held.
    """
    faults, edits = repair_conversations(messages)
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, letters, digest, empty = None, [], hashlib.sha256(), True
        for batch in batches:
            done = []
            for conv, edit, line in batch.itertuples(index=False):
                if letters and conv != current:
                    done.append((current, "".join(letters), digest.hexdigest()))
                    letters, digest, empty = [], hashlib.sha256(), True
                current = conv
                letters.append(edit)
                if line is not None:
                    digest.update((line if empty else "\n" + line).encode())
                    empty = False
            yield pd.DataFrame(done, columns=["conv", "audit", "repaired_sha256"])
        if letters:
            yield pd.DataFrame([(current, "".join(letters), digest.hexdigest())], columns=["conv", "audit", "repaired_sha256"])

    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    digests = (
        edits.withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
        .repartition("conv")
        .sortWithinPartitions("conv", "position")
        .select("conv", "edit", line.alias("line"))
        .mapInPandas(run, "conv string, audit string, repaired_sha256 string")
    )
    same = F.coalesce(faults["conv_id"].cast("string"), F.lit("")) == digests["conv"]
    return faults.join(digests, same).select(
        F.col("conv_id").cast(kind).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every embedding, within its label."""
    return near_embeddings(_table(spark, root, "embeddings"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five nearest rows of every fiftieth vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)

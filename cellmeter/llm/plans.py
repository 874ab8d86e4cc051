"""Predefined plans that run the corpus operators on a data directory and return compact reports.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``. If a report can be
expressed in DuckDB SQL, the equivalent query is defined next to its plan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import pii
from cellmeter.llm.decontamination import find_contamination
from cellmeter.llm.host_rules import apply_host_rules
from cellmeter.llm.jaccard import find_near_duplicate_groups
from cellmeter.llm.mixing import assign_cyclic_weights, plan_mix
from cellmeter.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from cellmeter.llm.repeats import remove_repeats
from cellmeter.llm.token_store import write_token_store
from cellmeter.llm.tokenizing import Encoder, default_tokenizer_file
from cellmeter.sources.scratch import create_scratch_dir

EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.3
WEIGHT_CYCLE = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token IDs, then read them back by key and report the result."""
    return store_and_verify(read_table(spark, data_dir, "documents"))


def store_and_verify(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store (to a scratch directory by default) and checksum each stored document."""
    spark = docs.sparkSession
    path = path or f"{create_scratch_dir(spark, 'tokens')}/store"
    store = write_token_store(
        docs, path, Encoder(spark, default_tokenizer_file()), EOS_TOKEN_ID
    )
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def find_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and digest exclude obfuscated spans."""
    pii_df = pii.find_pii(read_table(spark, data_dir, "documents"))
    plain_spans = F.filter("spans", lambda span: ~span.disguised)

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_TYPES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 400-byte substrings."""
    cleaned_df = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id",
        (F.length("kept") + _sum_span_lengths("removed")).alias("n_bytes"),
        _sum_span_lengths("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def report_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with 20% ``held_out`` from training for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model on the ``quality`` labels, excluding the holdout set."""
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_model(docs, train_labels)


def evaluate_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using its source as the host."""
    return apply_host_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_rate",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mix_df = plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _sum_span_lengths(col_name: str) -> Column:
    return F.aggregate(
        col_name, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )

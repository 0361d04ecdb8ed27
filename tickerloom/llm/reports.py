"""Reports that run each corpus operator on a data directory's `documents` table, with one narrow row per document.

Reports contain counts and SHA-256 digests instead of full text, so runs can be audited and compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.structs import make_struct
from tickerloom.llm.chat import ChatTemplate, format_chats, assemble_chats
from tickerloom.llm.columns import array_sum, with_struct_fields
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.jaccard import assign_jaccard_groups
from tickerloom.llm.license_texts import BASE_PHRASES, TEMPLATES
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.line_dedup import drop_duplicate_lines
from tickerloom.llm.mixing import mix_sources, assign_cyclic_weights
from tickerloom.llm.quality import fit_quality_model, score_quality
from tickerloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tickerloom.llm.sharding import SHARD_FIELDS, assign_shards
from tickerloom.llm.suffix_dedup import remove_duplicate_substrings
from tickerloom.llm.tables import read_corpus_table


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then recover their turns and loss text from the output alone and hash them."""
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss).text, ""
    )
    parsed = make_struct(
        turns=template.parse(F.col("formatted")), learned=template.unescape(loss_text)
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return with_struct_fields(
        assemble_chats(format_chats(turns, template)), parsed
    ).select(
        "conv_id",
        _count("turns").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        _count("misplaced_turns").alias("n_misplaced"),
        "valid",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed per document when each 100-byte substring keeps only its first occurrence."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        array_sum(F.transform("removed", lambda span: span.end - span.start)).alias(
            "n_removed"
        ),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, score and `kept` flag, using positive labels as the trusted set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(docs, model).select(
        "doc_id", *metric_columns, "base_failed", "kept", "score"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's MIT, Apache and GNU license mentions, all its license labels, and its highest coverage."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    all_matches = F.col("licenses")
    base_matches = F.filter(
        all_matches,
        lambda match: match.template.isin(
            [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
        ),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches.coverage), F.lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_jaccard_groups(docs, shingle_words=3, threshold=0.9).select(
        "doc_id", "n_shingles", "component_id"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in pattern_kinds),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines dropped per document when lines of 10+ characters are kept only in their first document."""
    return drop_duplicate_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        _count("dropped").alias("n_dropped"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, their ids, and the minimum word-level edit distance."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _count("leaks").alias("n_items"),
        F.array_join(F.col("leaks").item_id.cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min(F.col("leaks").edits).alias("fewest_edits"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and the shard's totals, with a limit of 64 MiB of text per shard."""
    return assign_shards(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", *SHARD_FIELDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a corpus-sized mix with cyclic source weights 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def _count(array_column: Column | str) -> Column:
    return F.size(array_column).cast("bigint")

"""Jobs that run each corpus operator on the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.compose import array
from matchform.llm.backoff import backoff_scores
from matchform.llm.corpus import read_documents
from matchform.llm.exact_dedup import deduplicate_stream
from matchform.llm.jaccard_join import near_duplicate_classes
from matchform.llm.line_dedup import remove_repeated_lines
from matchform.llm.mixing import mix_sources
from matchform.llm.packing import pack_documents
from matchform.llm.quality import BASE_RULES, assess_quality
from matchform.llm.substring_dedup import remove_repeated_passages
from matchform.llm.suffix_dedup import remove_repeated_bytes
from matchform.llm.token_counts import count_tokens
from matchform.llm.vocabularies import get_tokenizer_path
from matchform.sources.tables import table_path

__all__ = [
    "quality_report",
    "exact_copies",
    "deduplicated_lines",
    "near_copies",
    "repeated_bytes",
    "repeated_passages",
    "language_model_scores",
    "token_lengths",
    "source_mixture",
    "packed_pieces",
]

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return backoff_scores(read_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a mixture that caps every source's weight at the average."""
    return mix_sources(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that appeared earlier in the corpus."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, length/repetition failure flag and overall filter result."""
    base_rules = array(f"'{rule.name}'" for rule in BASE_RULES)
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return assess_quality(documents).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"arrays_overlap(failed_rules, {base_rules}) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def exact_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each document to the largest id among its exact duplicates, ignoring ASCII case."""
    # The file source requires a directory or a glob; a glob matches either a file or a directory.
    groups = deduplicate_stream(spark, table_path(data_dir, "{documents}"), output)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate classes and link counts at Jaccard 0.8 on five-word shingles."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 13-word passages that occur in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 4096 tokens."""
    model_path = get_tokenizer_path(COUNTING_MODEL, tokenizers)
    counts = count_tokens(read_documents(spark, data_dir), model_path)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_LIMIT} AS over_limit")

"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is written as Parquet before the next one
starts. All but the last return the columns of ``documents`` and drop any others. Null, empty and
short texts fail the quality rules. From the second stage on, rows with a null id are dropped and
duplicate ids are resolved by keeping the maximum text value. Empty input produces empty output at
every stage.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    deduplicate_by_id,
    read_documents,
)
from matchform.llm.jaccard_join import near_duplicate_classes
from matchform.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER
from matchform.llm.line_dedup import remove_repeated_lines
from matchform.llm.mixing import mix_sources
from matchform.llm.packing import pack_documents
from matchform.llm.quality import assess_quality
from matchform.llm.staging import Staging, stage_persistent_table
from matchform.llm.vocabularies import get_tokenizer_path
from matchform.sources.scratch import broadcast_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return (
        assess_quality(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words."""
    return (
        remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(f"n_removed_lines = 0 OR text RLIKE {WORD_PATTERN}")
        .withColumn("n_chars", F.expr("if(n_removed_lines = 0, n_chars, length(text))"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    duplicate_ids = (
        near_duplicate_classes(docs).filter("doc_id != class_id").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents selected for the rebalanced source mixture, in mixture order."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    positions = (
        mix_sources(docs).filter("selected").select("doc_id", "slot", "source_offset")
    )
    return (
        docs.join(positions, "doc_id")
        .orderBy("slot", "source_offset")
        .select(*DOCUMENT_COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in file and row order, or in id order if file metadata is unavailable."""
    try:
        metadata = docs.metadataColumn("_metadata")
        # Part numbers are only padded to five digits, so sorting by name misorders larger tables.
        part_number = F.regexp_extract(metadata.file_name, r"^part-(\d+)", 1).try_cast(
            "bigint"
        )
        sort_key = F.struct(
            part_number.alias("part"), metadata.file_name, metadata.row_index
        )
        docs = docs.select(*DOCUMENT_COLUMNS, sort_key.alias("stored"))
    except AnalysisException:
        docs = docs.select(*DOCUMENT_COLUMNS, F.lit(0).alias("stored"))
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, order_by=["stored"])


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed output."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Staging(spark) as staging:
        for _, stage in upstream_stages:
            docs = staging.table(stage(spark, docs, sf_dir))
        return stage_persistent_table(final_stage(spark, docs, sf_dir))

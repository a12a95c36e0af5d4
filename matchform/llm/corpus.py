"""Schema and helpers for the documents table, and the edge-case rules shared by all operators.

* Null text is treated as an empty string.
* Row-level operators return every row, regardless of its id.
* Operators that compare or order documents require ids. They drop rows with a null id and
  deduplicate by id, keeping the row whose text sorts last.
* Extra columns are ignored or passed through. A result column overwrites one with the same name.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.compose import struct
from matchform.operators.rows import summarize
from matchform.schemas import to_ddl
from matchform.sources.tables import table_path

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# SQL regex literal that matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.schema(to_ddl(DOCUMENT_COLUMNS)).parquet(
        table_path(data_dir, "documents")
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per non-null id. Checks ids first to skip the full shuffle if all are unique."""
    documents = documents.filter("doc_id IS NOT NULL")
    if (
        summarize(documents, ["doc_id"], copies="count(*)")
        .filter("copies > 1")
        .isEmpty()
    ):
        return documents
    sort_key = struct(name for name in DOCUMENT_COLUMNS if name in documents.columns)
    return summarize(
        documents, ["doc_id"], kept=f"max_by(struct(*), {sort_key})"
    ).select("kept.*")


def select_utf8_content(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text as a non-null binary ``content`` column."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS content"
    )


def nest_document(documents: DataFrame, *exprs: str) -> DataFrame:
    """Select SQL expressions, nesting the input row in ``document`` to avoid name collisions."""
    return documents.selectExpr("struct(*) AS document", *exprs)


def unnest_document(df: DataFrame, result_exprs: Mapping[str, str]) -> DataFrame:
    """Undo ``nest_document`` and add SQL result columns, overwriting any with the same name."""
    field_names = df.schema["document"].dataType.names
    columns = {
        name.lower(): F.col("document")[name].alias(name) for name in field_names
    }
    columns |= {name: F.expr(expr).alias(name) for name, expr in result_exprs.items()}
    return df.select(*columns.values())

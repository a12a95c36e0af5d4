"""Round-trip-safe CSV I/O: quotes are doubled, and strings are never trimmed or truncated."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchform.sources.filesystem import FileSystem

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator stops the parser from normalizing line breaks inside a field.
CSV_OPTIONS = CSV_DIALECT | {"lineSep": "\n", "multiLine": "true"}
# An unquoted empty field is null and a quoted one is an empty string. The reader distinguishes
# them only if nullValue is non-empty, so use a sentinel that does not occur in the data.
UNUSED_NULL_SENTINEL = "\uffff"
_EXPORT_DIGITS = 7


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files that have the same header. Empty fields are null.

    If no schema is given, it is inferred, which requires an extra pass over the files.
    """
    reader = spark.read.options(**CSV_OPTIONS, nullValue=UNUSED_NULL_SENTINEL)
    input_paths = paths if isinstance(paths, str) else list(paths)
    return reader.csv(input_paths, schema=schema, inferSchema=schema is None)


def put_export(
    storage: FileSystem, draft: str, folder: str, columns: Sequence[str]
) -> None:
    """Move staged CSV part files into ``folder`` with deterministic names, preserving row order.

    Only files matching the export naming pattern are written, and none are deleted. Stale part
    files from a larger export are truncated to the header, so readers see exactly the new rows.
    """
    staged_names = sorted(
        storage.names(draft, "part-*"), key=lambda name: (len(name), name)
    )
    names = [
        f"part-{index:0{_EXPORT_DIGITS}d}.csv" for index in range(len(staged_names))
    ]
    for staged_name, name in zip(staged_names, names, strict=True):
        storage.put(f"{draft}/{staged_name}", f"{folder}/{name}")
    csv.writer(header := io.StringIO(), lineterminator="\n").writerow(columns)
    for name in set(
        storage.names(folder, f"part-{'[0-9]' * _EXPORT_DIGITS}.csv")
    ) - set(names):
        storage.write_text(f"{folder}/{name}", header.getvalue())

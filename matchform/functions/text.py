"""CSV line parsing and name normalisation."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_AND_COMMA = r'\G((?:[^",]++|"[^"]*+")*+),'


def has_open_quote(line: str) -> str:
    """Check whether a CSV line has an unclosed quote."""
    return f"""regexp_count({line}, '"') % 2 = 1"""


def csv_fields(line: str) -> str:
    """Split a CSV line on unquoted commas and unquote each field.

    ``from_csv`` is unsuitable here: it requires one schema for all rows and hides the field count.
    """
    raw_fields = f"regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA}', 1)"
    is_quoted = """startswith(field, '"') AND endswith(field, '"')"""
    unquoted = (
        """replace(substring(field, 2, length(field) - 2), repeat('"', 2), '"')"""
    )
    return f"transform({raw_fields}, field -> if({is_quoted}, {unquoted}, field))"


def name_key(column: str) -> Column:
    """Normalise a name: apply NFKC, lowercase and collapse whitespace. Accents are preserved.

    Spark has no Unicode normalisation, so this runs in Python. Apply it to distinct names only.
    """

    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: " ".join(unicodedata.normalize("NFKC", name).lower().split()),
            na_action="ignore",
        )

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it twice.
    return normalize_names.asNondeterministic()(column)

"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchform.functions.compose import alias_columns, array, with_optimizer_barrier
from matchform.llm.corpus import WORD_PATTERN, unnest_document, nest_document

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "fr": "de la le et les des en un du une que est pour qui dans par pas sur au avec",
    "es": "de la que el en y los se del las un por con no una su para es al lo",
}


@dataclass(frozen=True)
class QualityRule:
    """A document passes if ``count / per`` lies between ``low`` and ``high``, both included.

    ``count`` and ``per`` are SQL over the counts that ``assess_quality`` lists. The rule does not
    apply where ``per`` is below ``min_per``, too little to judge by, or where the count is null.
    """

    name: str
    count: str
    per: str = "1"
    low: float | None = None
    high: float | None = None
    min_per: int = 1

    def broken(self) -> str:
        """The SQL condition, in decimal arithmetic so that a ratio on its threshold passes."""
        limits = {"<": self.low, ">": self.high}
        outside = " OR ".join(
            f"({self.count}) {sign} {limit}BD * ({self.per})"
            for sign, limit in limits.items()
            if limit is not None
        )
        return f"({self.per}) >= {self.min_per} AND ({outside or 'false'})"


BASE_RULES = (
    QualityRule("too_short", "n_words", low=20),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", high=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", low=2.5, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.3),
    QualityRule("few_stop_words", "n_stop_words", "n_words", low=0.03, min_per=50),
    QualityRule("few_lower_case_words", "n_lower_words", "n_words", low=0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.5, min_per=4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, min_per=4),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3, min_per=4),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add to every row its counts, the names of its ``failed_rules``, and ``kept`` if it has none.

    ==================  ==========================================================================
    n_words             words, which are separated by ASCII white space
    word_chars          code points in words
    n_symbols           characters among ``# * $ % & | < >``
    n_stop_words        stop words of any listed language; null if the row's ``lang`` has no list
    n_lower_words       words that are not just capitals, digits and punctuation
    n_repeat_words      words inside a window of 8 words that the text has more than once
    n_lines             lines that hold a word
    n_dup_lines         such lines that equal an earlier one
    n_bullet_lines      such lines that start with a bullet
    n_ellipsis_lines    such lines that end with an ellipsis
    ==================  ==========================================================================

    Rows are judged alone and whole, in the stage that scans them; null and repeated ids mean
    nothing here. A null or empty text has no words and is too short. Other columns are passed on,
    unless a result has their name. An empty table gives an empty result.
    """
    language = "lang" if "lang" in documents.columns else "NULL"
    rows = nest_document(
        documents, "coalesce(text, '') AS text", f"string({language}) AS lang"
    )
    for step in _INTERMEDIATE_EXPRS:
        rows = rows.selectExpr("*", *alias_columns(step))
    counts = _COUNT_EXPRS | {"n_stop_words": _stop_word_count(stop_words)}
    rows = rows.selectExpr(
        "document",
        with_optimizer_barrier(
            {name: f"bigint({count})" for name, count in counts.items()}
        ),
    )
    verdicts = array(
        f"if({rule.broken()}, {_quote_sql_string(rule.name)}, NULL)" for rule in rules
    )
    rows = rows.selectExpr(
        "*", f"array_compact(CAST({verdicts} AS array<string>)) AS failed"
    )
    results = {name: name for name in counts}
    return unnest_document(
        rows, results | {"failed_rules": "failed", "kept": "size(failed) = 0"}
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stop_word_count(stop_words: Mapping[str, str]) -> str:
    """All lists count, so that a quotation in another language does not look like junk."""
    words = " ".join(stop_words.values()).split()
    spellings = ", ".join(
        map(_quote_sql_string, sorted({*words, *map(str.capitalize, words)}))
    )
    found = f"size(filter(words, word -> word IN ({spellings})))"
    languages = ", ".join(map(_quote_sql_string, stop_words))
    return f"if(lang IN ({languages}), {found}, NULL)" if words else "NULL"


def _double_window_hashes(size: int) -> dict[str, str]:
    """The hashes of windows of twice the size, from those of their two halves."""
    halves = f"hashes{size}"
    later = f"slice({halves}, {size + 1}, size({halves}))"
    joined = f"transform({later}, (h, i) -> shiftleft({halves}[i], {size}) ^ h)"
    return {f"hashes{2 * size}": joined}


# Each step may use the ones before. Windows are spelled out and sorted only in the few texts in
# which two of them have the same hash.
_INTERMEDIATE_EXPRS = (
    {
        "words": f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
    },
    {"hashes1": "transform(words, word -> xxhash64(word))"},
    *map(_double_window_hashes, (1, 2, 4)),
    {"ordered": """if(
            size(array_distinct(hashes8)) < size(hashes8),
            sort_array(transform(hashes8, (h, start) ->
                struct(h, array_join(slice(words, start + 1, 8), ' ') AS passage, start))),
            array())"""},
    {"repeats": """sort_array(filter(ordered, (one, i) ->
            one.passage = get(ordered, i - 1).passage
            OR one.passage = get(ordered, i + 1).passage).start)"""},
)
_COUNT_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": """aggregate(
        transform(repeats, (start, i) -> least(8, start - get(repeats, i - 1))),
        0, (total, added) -> total + added)""",
    "n_lines": "size(lines)",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*[-*•‣◦]'))",
    "n_ellipsis_lines": """size(filter(lines, line ->
        endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))""",
    "n_lower_words": r"size(filter(words, word -> word RLIKE r'[\p{Ll}\p{Lo}]'))",
}

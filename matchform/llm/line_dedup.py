"""Line deduplication by winnowing, in built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest hash of every window of hashes.
Equal runs of lines choose the same minimum, so they are sure to share a fingerprint.
"""

from pyspark.sql import DataFrame

from matchform.llm.corpus import (
    WORD_PATTERN,
    unnest_document,
    nest_document,
    deduplicate_by_id,
)
from matchform.llm.staging import Staging, stage_persistent_table
from matchform.operators.rows import summarize
from matchform.operators.skew import lookup

_LINES = r"split(coalesce(text, ''), '\n')"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 1, gram_lines: int = 1
) -> DataFrame:
    """Delete every run of ``min_lines`` or more lines that also starts earlier in the corpus.

    By default that is every repeated line, alone or in a run, and every line is fingerprinted.
    Earlier means in a document with a smaller id, or further up in the same one. Runs are judged on
    the input. Lines are compared by 64-bit hashes of their exact text; those without a word are
    skipped in matching, and go only if they lie inside a deleted run. ``gram_lines`` is the number
    of lines behind a fingerprint, which changes the work but not the result.

    Returns every document with its new ``text``, its ``n_lines`` before and ``n_removed_lines``.
    Null and empty texts stay as they are, and a text that is all repeats becomes empty. Rows
    without an id are left out, and of rows that share one the greatest text counts. Other columns
    are passed on, unless a result has their name. An empty table gives an empty result.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    documents = deduplicate_by_id(documents)
    with Staging(documents.sparkSession) as staging:
        prints = staging.table(winnow_fingerprints(documents, min_lines, gram_lines))
        counts = summarize(prints, ["fingerprint"], places="count(*)")
        shared = staging.table(counts.filter("places > 1").select("fingerprint"))
        matches = lookup(prints, shared, ["fingerprint"])
        runs = staging.table(_extend_matches(matches, min_lines))
        # Each run meets only the earliest of its equals, so a common run makes no pairs.
        earliest = summarize(
            runs, ["hashes"], earliest="min(struct(doc_id, first_line))"
        )
        later = lookup(runs, staging.table(earliest), ["hashes"]).filter(
            "struct(doc_id, first_line) > earliest"
        )
        covered = (
            "array_distinct(flatten(collect_list(sequence(first_line, last_line))))"
        )
        deletions = stage_persistent_table(
            summarize(later, ["doc_id"], deleted=covered)
        )

    # Deletions grow with the corpus, so they are never broadcast. A hash join sorts no text.
    rows = nest_document(documents, "doc_id").join(
        deletions.hint("shuffle_hash"), "doc_id", "left"
    )
    rows = rows.selectExpr("*", "document.text").selectExpr("*", f"{_LINES} AS lines")
    kept = "transform(array_except(sequence(0, size(lines) - 1), deleted), line -> lines[line])"
    return unnest_document(
        rows,
        {
            "text": rf"if(deleted IS NULL, text, array_join({kept}, '\n'))",
            "n_lines": "bigint(size(lines))",
            "n_removed_lines": "bigint(coalesce(array_size(deleted), 0))",
        },
    )


def winnow_fingerprints(
    documents: DataFrame, min_lines: int, gram_lines: int
) -> DataFrame:
    """One row per selected ``fingerprint``, with the hashed lines around it as its ``context``."""
    reach = min_lines - gram_lines
    hashed = f"""transform({_LINES}, (content, line) ->
        if(content RLIKE {WORD_PATTERN}, struct(line, xxhash64(content) AS hash), NULL))"""
    grams = f"""transform(sequence(1, size(lines) - {gram_lines - 1}), i ->
        xxhash64(slice(lines, i, {gram_lines}).hash))"""
    window = f"slice(grams, i, {reach + 1})"
    minima = f"""transform(sequence(1, size(grams) - {reach}), i ->
        int(i - 1 + array_position({window}, array_min({window}))))"""
    selected = f"""transform(array_distinct({minima}), i -> struct(
        grams[i - 1] AS fingerprint,
        slice(lines, greatest(i - {reach}, 1), least(i - 1, {reach}) + {min_lines}) AS context))"""
    return (
        documents.selectExpr(
            "doc_id", f"explode(array(array_compact({hashed}))) AS lines"
        )
        .filter(f"size(lines) >= {min_lines}")
        .selectExpr("*", f"{grams} AS grams")
        .selectExpr("doc_id", f"inline_outer({selected})")
    )


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Extend each matched fingerprint to ``min_lines`` lines, by every split of up and down.

    A longer repeat is the union of such runs, because each of its windows holds a fingerprint.
    """
    starts = f"explode(sequence(1, size(context) - {min_lines - 1})) AS start"
    return (
        matches.selectExpr("doc_id", "context", starts)
        .selectExpr("doc_id", f"slice(context, start, {min_lines}) AS run")
        .selectExpr(
            "doc_id",
            "run.hash AS hashes",
            "run[0].line AS first_line",
            f"run[{min_lines - 1}].line AS last_line",
        )
    )

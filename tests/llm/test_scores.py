"""Tests for quality rules and language-model scores."""

import math
import random
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from matchform.llm import jobs
from matchform.llm.backoff import backoff_scores
from matchform.llm.quality import QualityRule, assess_quality
from matchform.llm.staging import Staging
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_texts,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_quality_counts_match_brute_force(spark, data_dir):
    counts = {
        i: brute_force.quality_counts(text) for i, text in read_texts(data_dir).items()
    }
    expected = {i: (*c, c[0] < 20 or 100 * c[4] > 30 * c[0]) for i, c in counts.items()}
    report = jobs.quality_report(spark, data_dir)
    assert collect_by_id(report, *COUNT_COLUMNS, "base_failed") == expected
    assert report.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic texts, each built to fail exactly one rule.
    rng = random.Random(6)
    words = generate_prose(rng, 120).split()
    lines = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:30]),
        "word_length": " ".join(word if len(word) < 4 else word * 4 for word in words),
        "symbols": " ".join(f"{word}#" for word in words[:60])
        + " "
        + " ".join(words[60:]),
        "few_stop_words": " ".join(word for word in words if len(word) > 4),
        "few_lower_case_words": " ".join(w.upper() if len(w) > 3 else w for w in words),
        "repeated_lines": "\n".join(f"{line}\nmenu\nhome" for line in lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    texts = dict(
        enumerate([*failing_texts.values(), " ".join(words[:20]), "\n".join(lines)])
    )
    failed_rules = collect_by_id(
        assess_quality(make_documents_df(spark, texts)), "failed_rules"
    )
    assert [failed_rules[i] for i in texts] == [
        *([name] for name in failing_texts),
        [],
        [],
    ]


def test_ratio_threshold_is_inclusive_and_unknown_languages_skip_stop_word_rule(spark):
    documents = make_documents_df(
        spark, {1: "# " * 29 + "a " * 71, 2: "# " * 30 + "a " * 70}
    )
    rules = [
        QualityRule("it's", "n_symbols", "n_words", high=0.29),
        QualityRule("stop", "n_stop_words", low=999),
    ]
    failed_rules = collect_by_id(
        assess_quality(documents, rules, {"fr": "l'eau"}), "failed_rules"
    )
    assert failed_rules == {1: [], 2: ["it's"]}


def test_quality_rules_agree_with_sample_labels(spark, sample):
    labelled_df = jobs.quality_report(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    agreement = labelled_df.filter("n_words >= 20").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert agreement.first()[0] > 0.95


def test_leave_one_out_scores_match_brute_force(spark, data_dir):
    texts = read_texts(data_dir)
    counts = brute_force.ngram_counts(texts.values(), 3)
    expected = {
        i: brute_force.backoff_score(text, counts, brute_force.ngram_counts([text], 3))
        for i, text in texts.items()
    }
    scores = jobs.language_model_scores(spark, data_dir)
    assert collect_by_id(scores, "log10_score") == pytest.approx(expected)


def test_held_out_scores_are_independent_of_block_and_partition_sizes(spark, texts):
    train_texts = {i: text for i, text in texts.items() if i % 2}
    counts = brute_force.ngram_counts(train_texts.values(), 4)
    expected = {
        i: brute_force.backoff_score(text, counts, Counter(), 4, 0.3)
        for i, text in texts.items()
    }
    scores = backoff_scores(
        make_documents_df(spark, texts),
        make_documents_df(spark, train_texts),
        4,
        0.3,
        9000,
        2000,
    )
    assert collect_by_id(scores, "log10_score") == pytest.approx(expected)


def test_backoff_score_matches_hand_computed_value(spark):
    train_df = make_documents_df(spark, {1: "a b c", 2: "a b d", 3: "b c e"})
    (row,) = backoff_scores(
        make_documents_df(spark, {1: "a b c d z"}), train_df
    ).collect()
    # a: 2/(9 + 1). b: 2/2. c: 1/2. d backs off twice to 1/10, and z backs off three times.
    likelihood = 0.2 * 1 * 0.5 * (0.4**2 * 0.1) * (0.4**3 * 0.1)
    assert row[1:] == pytest.approx(
        (5, 3, 1, math.log10(likelihood), likelihood ** (-1 / 5))
    )


def test_staged_text_has_one_block_per_row_group(spark, texts, monkeypatch):
    write_table, row_group_sizes = Staging.table, []

    def spy_table(self, df, **options):
        table = write_table(self, df, **options)
        for file in table.inputFiles() if "data" in table.columns else []:
            footer = pq.read_metadata(urlparse(file).path)
            row_group_sizes.extend(
                footer.row_group(n).num_rows for n in range(footer.num_row_groups)
            )
        return table

    monkeypatch.setattr(Staging, "table", spy_table)
    backoff_scores(
        make_documents_df(spark, texts).coalesce(1), order=1, block_bytes=2000
    )
    assert len(row_group_sizes) > 10 and set(row_group_sizes) == {1}

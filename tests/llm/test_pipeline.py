"""Tests for the corpus pipeline: the output of each stage and recovery from executor loss."""

import random
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchform.llm.corpus import DOCUMENT_COLUMNS, read_documents
from matchform.llm.mixing import mix_sources
from tests.faults import losing_shuffle_output
from tests.llm import brute_force
from tests.llm.corpora import (
    to_arrow_table,
    collect_by_id,
    apply_random_edits,
    generate_prose,
)

CLEAN_DOC_IDS = range(90)
JUNK, MISSING, COPY, QUOTING, NEAR_COPY = range(100, 105)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write clean texts (two thirds from one source) and a case for each stage to filter out."""
    rng = random.Random(9)
    # Single-word lines can repeat by chance, so deduplicate them to keep the texts clean.
    raw_texts = {i: generate_prose(rng, 300) for i in CLEAN_DOC_IDS} | {
        QUOTING: generate_prose(rng, 100)
    }
    texts = {
        i: text for i, (text, _) in brute_force.deduplicate_lines(raw_texts, 1).items()
    }
    unique_text = texts.pop(QUOTING)
    texts |= {JUNK: "buy$$$ " * 50, MISSING: None, COPY: texts[0]}
    texts[QUOTING] = "\n".join([*texts[1].split("\n")[:4], unique_text])
    texts[NEAR_COPY] = apply_random_edits(rng, texts[2].replace("\n", " "), 2)
    sources = pa.array([{0: "books", 1: "news"}.get(i % 6, "web") for i in texts])
    input_dir = tmp_path_factory.mktemp("planted")
    table = to_arrow_table(texts).set_column(3, "source", sources)
    pq.write_table(table, input_dir / "documents.parquet")
    return str(input_dir), {i: texts[i] for i in CLEAN_DOC_IDS} | {QUOTING: unique_text}


@pytest.fixture(scope="module")
def stages(spark, planted, tmp_path_factory):
    """Return each stage's output after a Parquet round trip."""
    data_dir = planted[0]
    output_dir = tmp_path_factory.mktemp("stages")
    docs = read_documents(spark, data_dir)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_each_filter_removes_its_target_and_preserves_clean_texts(stages, planted):
    *filtered_dfs, _ = stages.values()
    assert all(
        dict(df.dtypes) == DOCUMENT_COLUMNS and df.columns == [*DOCUMENT_COLUMNS]
        for df in filtered_dfs
    )
    assert set(collect_by_id(stages["quality_rules"], "text")) == {
        *CLEAN_DOC_IDS,
        COPY,
        QUOTING,
        NEAR_COPY,
    }
    assert set(collect_by_id(stages["line_dedup"], "text")) == {
        *CLEAN_DOC_IDS,
        QUOTING,
        NEAR_COPY,
    }
    assert collect_by_id(stages["jaccard_join"], "text") == planted[1]
    assert collect_by_id(stages["jaccard_join"], "n_chars")[QUOTING] == len(
        planted[1][QUOTING]
    )


def test_rebalanced_mixture_is_packed_in_slot_order(stages):
    mixture = (
        mix_sources(stages["jaccard_join"]).orderBy("slot", "source_offset").collect()
    )
    selected = [row for row in mixture if row.selected]
    assert sum(row.source == "web" for row in selected) / len(
        selected
    ) == pytest.approx(0.5, abs=0.05)
    pieces = stages["packing"].orderBy("sequence_id", "offset").collect()
    assert [i for i, _ in groupby(p.doc_id for p in pieces)] == [
        row.doc_id for row in selected
    ]


def test_part_files_are_packed_in_numeric_order(spark, tmp_path):
    for part_number, doc_id in {2: 30, 99_999: 20, 100_000: 10}.items():
        pq.write_table(
            to_arrow_table({doc_id: "A text."}),
            tmp_path / f"part-{part_number:05}-a.parquet",
        )
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path)), "")
    assert [p.doc_id for p in pieces.orderBy("sequence_id", "offset").collect()] == [
        30,
        20,
        10,
    ]


def test_repeated_shuffle_output_loss_does_not_change_results(spark, stages, planted):
    with losing_shuffle_output(spark, times=10, every=1.5):
        pieces = corpus_pipeline.run(spark, planted[0]).collect()
    assert sorted(pieces) == sorted(stages["packing"].collect())

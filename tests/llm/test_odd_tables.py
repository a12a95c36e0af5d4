"""Test every operator and stage on empty tables, null and duplicate ids, and column name conflicts."""

import random
import re
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchform.llm import jobs
from matchform.llm.backoff import backoff_scores
from matchform.llm.exact_dedup import deduplicate_stream
from matchform.llm.jaccard_join import near_duplicate_classes
from matchform.llm.line_dedup import remove_repeated_lines
from matchform.llm.mixing import mix_sources
from matchform.llm.packing import pack_documents
from matchform.llm.quality import assess_quality
from matchform.llm.substring_dedup import remove_repeated_passages
from matchform.llm.suffix_dedup import remove_repeated_bytes
from matchform.llm.token_counts import count_tokens
from matchform.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import SCHEMA, to_arrow_table, make_documents_df, generate_prose

CONFLICTING_COLUMNS = """content document words lines n_words kept deleted found origin place range_no slot
    digest file row class_id count n_bytes stored _salt""".split()


def exact_copies(documents):
    (file,) = documents.inputFiles()
    return deduplicate_stream(documents.sparkSession, file.rpartition("/")[0])


def stage(function, documents):
    return function(documents.sparkSession, documents.orderBy("doc_id").limit(99), "")


ROW_WISE_OPERATORS = {
    "quality": assess_quality,
    "token_counts": lambda df: count_tokens(
        df, get_tokenizer_path(jobs.COUNTING_MODEL)
    ),
    "quality_rules": partial(stage, corpus_pipeline.filter_quality),
}
ID_KEYED_OPERATORS = {
    "pack": lambda df: pack_documents(
        df, get_tokenizer_path(jobs.PACKING_TOKENIZER), 1
    ),
    "backoff": backoff_scores,
    "mix": mix_sources,
    "lines": remove_repeated_lines,
    "exact": exact_copies,
    "near": near_duplicate_classes,
    "bytes": remove_repeated_bytes,
    "passages": remove_repeated_passages,
    **{name: partial(stage, function) for name, function in corpus_pipeline.STAGES[1:]},
}
OPERATORS = ROW_WISE_OPERATORS | ID_KEYED_OPERATORS


@pytest.fixture(scope="module")
def outcomes(start_cases, spark, tmp_path_factory):
    """Return futures for each selected operator's results on empty, valid and edge-case tables."""
    rng = random.Random(8)
    long_text = generate_prose(rng, 150)
    short_text = generate_prose(rng, 90)
    all_null = pa.Table.from_pylist([{"doc_id": 5}], SCHEMA)
    valid_table = pa.concat_tables(
        [to_arrow_table({1: long_text, 2: short_text, 3: long_text, 4: ""}), all_null]
    )
    edge_case_table = pa.concat_tables(
        [valid_table, to_arrow_table([(None, short_text), (None, None)]), all_null]
    )
    for name in CONFLICTING_COLUMNS:
        edge_case_table = edge_case_table.append_column(
            name, pa.array(["extra"] * len(edge_case_table))
        )
    input_dirs = [tmp_path_factory.mktemp("odd") for _ in range(3)]
    for table, input_dir in zip(
        [SCHEMA.empty_table(), valid_table, edge_case_table], input_dirs
    ):
        pq.write_table(table, input_dir / "documents.parquet")

    def run(name):
        return [
            OPERATORS[name](spark.read.parquet(str(input_dir))).toArrow()
            for input_dir in input_dirs
        ]

    return start_cases(test_odd_rows_have_their_stated_result, run)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_have_their_stated_result(request, outcomes, name):
    empty_result, valid_result, edge_case_result = outcomes.pop(
        request.node.name
    ).result()
    assert (
        len(empty_result) == 0
        and empty_result.schema.types == valid_result.schema.types
    )
    expected = sorted(map(repr, valid_result.to_pylist()))
    actual = edge_case_result.select(valid_result.column_names).to_pylist()
    if name in ROW_WISE_OPERATORS:
        assert any(row["doc_id"] is None for row in actual)
        assert {repr(row) for row in actual if row["doc_id"] is not None} == set(
            expected
        )
    else:
        assert sorted(map(repr, actual)) == expected


def test_duplicate_ids_keep_max_text_and_preserve_extra_columns(spark):
    documents = make_documents_df(spark, [(1, "a"), (1, "b"), (1, None)]).selectExpr(
        "*", "text AS `a.b`"
    )
    (row,) = remove_repeated_lines(documents).collect()
    assert (row.text, row["a.b"], row.n_lines) == ("b", "b", 1)


def test_quality_plan_prunes_columns_and_has_no_shuffle_or_python_udf(spark, sample):
    plan = (
        jobs.quality_report(spark, sample)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "struct<doc_id:bigint,text:string,lang:string>" in plan

"""Tests for building padded training sequences from packed pieces."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from matchform.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER
from matchform.llm.packing import pack_documents, build_padded_sequences
from matchform.llm.staging import stage_persistent_table
from matchform.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import make_documents_df, generate_prose

LENGTH, PAD = 64, 50256
TEXTS = {
    1: generate_prose(random.Random(4), 200),
    2: None,
    3: "",
    4: "Short.",
    5: "Grüße " * 40,
}


@pytest.fixture(scope="module")
def pieces(spark):
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return stage_persistent_table(
        pack_documents(
            make_documents_df(spark, TEXTS), tokenizer_path, END_OF_DOCUMENT, LENGTH
        )
    )


def test_sequences_are_padded_and_round_trip_every_document(pieces):
    ids_by_doc = {doc_id: [] for doc_id in TEXTS}
    for row in (
        build_padded_sequences(pieces, PAD, LENGTH).orderBy("sequence_id").collect()
    ):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [PAD] * (LENGTH - row.n_tokens)
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        ):
            ids_by_doc[doc_id] += ids[start:end]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    assert ids_by_doc == {
        doc_id: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        ]
        for doc_id, text in TEXTS.items()
    }


def test_empty_input_returns_no_sequences(pieces):
    assert (
        build_padded_sequences(pieces.filter("doc_id < 0"), PAD, LENGTH).collect() == []
    )


def test_oversized_sequence_raises_instead_of_truncating(pieces):
    with pytest.raises(PySparkException, match="more than 8 tokens"):
        build_padded_sequences(pieces, PAD, 8).collect()

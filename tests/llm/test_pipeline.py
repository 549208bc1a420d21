"""Tests for the five-stage pipeline from raw documents to packed sequences."""

import numpy as np
import pytest

import corpus_pipeline
from payweave.llm.packing import assemble_sequences
from payweave.llm.queries import END_OF_DOCUMENT_ID, read_documents
from payweave.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    write_documents,
)

CLEAN_DOCS = [
    (100 + n, generate_text(90, 100 + n, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 10)
]
# The credential is fake test data.
SPECIAL_CASE_DOCS = [
    (200, "1234 5678 ---"),
    (201, generate_text(4000, 1)),
    (202, generate_text(4000, 1) + " again"),
    (203, f"{generate_text(200, 2)} {CLEAN_DOCS[0][1]} tail"),
    (204, f"{generate_text(30, 3)} password: not-a-real-secret {generate_text(30, 4)}"),
]


@pytest.fixture(scope="module")
def outputs(spark, tokenizer_dir, tmp_path_factory):
    extra_columns = ("score", "row", "key", "secrets", "passages", "length")
    data_dir = write_documents(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + SPECIAL_CASE_DOCS + EDGE_CASE_ROWS,
        *extra_columns,
    )
    docs = read_documents(spark, data_dir)
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_stages_filter_deduplicate_and_redact_documents(outputs):
    language_filtered, doc_deduped, passage_deduped, redacted = (
        {r.doc_id: r.text for r in rows} for rows in outputs[:4]
    )
    assert 200 not in language_filtered and 202 in language_filtered
    assert language_filtered.keys() - doc_deduped.keys() == {202}
    assert passage_deduped[203] == f"{generate_text(200, 2)} tail"
    assert (
        redacted[204]
        == f"{generate_text(30, 3)} password: [REDACTED] {generate_text(30, 4)}"
    )


def test_clean_documents_are_unchanged_and_n_chars_matches_text(outputs):
    assert set(CLEAN_DOCS) <= {row[:3] for row in outputs[3]}
    assert all(
        row.n_chars == len(row.text) and row.score == "extra" for row in outputs[3]
    )


def test_every_remaining_token_is_packed(outputs, library_ids):
    token_count = sum(len(library_ids(row.text)) + 1 for row in outputs[3])
    assert sum(piece.length for piece in outputs[4]) == token_count


def test_sequences_can_be_assembled_from_packing_output_alone(spark, library_ids):
    texts = {n: generate_text(60, n) for n in range(12)}
    packed_df = corpus_pipeline.packing(
        spark, documents(spark, list(texts.items())), ""
    )
    tokens_by_doc = {}
    for row in assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.tokens, "<i4"), row.offsets[1:])
        tokens_by_doc |= {
            doc_id: piece.tolist() for doc_id, piece in zip(row.doc_ids, pieces)
        }
    assert tokens_by_doc == {
        n: [*library_ids(text), END_OF_DOCUMENT_ID] for n, text in texts.items()
    }


def test_empty_input_returns_no_rows(spark, tokenizer_dir, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []

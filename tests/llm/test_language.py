"""Tests for language identification with a recurrent network."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from payweave.llm import recurrent
from payweave.llm.language import (
    predict_document_probabilities,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from payweave.llm.queries import predicted_languages, read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows, to_sorted_rows

LABELLED_DOCS = [
    (n, generate_text(60, n, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
]
NON_BLANK_ROWS = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*LABELLED_DOCS, (99, None, "west")]), steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = recurrent.GruNetwork(
        *(w.astype(float) for w in recurrent.init_network(3, 4, rng))
    )
    symbols = rng.integers(5, size=(7, 6))
    classes = rng.integers(3, size=6)
    symbols[4:, 0] = recurrent.PADDING
    _, gradient = recurrent.loss_and_gradient(network, symbols, classes)
    for name, weights in network._asdict().items():
        delta = rng.normal(size=weights.shape) * (weights != 0) * 1e-6
        loss_plus, loss_minus = (
            recurrent.loss_and_gradient(
                network._replace(**{name: perturbed}), symbols, classes
            )[0]
            for perturbed in (weights + delta, weights - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-4
        )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_documents(spark, sample_dir).select("doc_id", "lang")
    rows = predicted_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    mislabelled_rows = [
        (n, text, "wrong" if is_held_out(n) else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    expected_df = predicted_languages(
        spark, write_documents(tmp_path / "a", LABELLED_DOCS + EDGE_CASE_ROWS)
    )
    data_dir = write_documents(
        tmp_path / "b", EDGE_CASE_ROWS + mislabelled_rows[::-1], "score", "held_out"
    )
    assert_rows(predicted_languages(spark, data_dir), to_sorted_rows(expected_df))


def test_predictions_use_full_text_and_are_batch_independent(model):
    mixed_text = (
        f"{generate_text(300, 1, 'north')} {generate_text(900, 2, 'south')}".encode()
    )
    texts = [b"", mixed_text, b"sch", b""]
    batch_probs = predict_document_probabilities(model.network, pa.array(texts))
    individual_probs = [
        predict_document_probabilities(model.network, pa.array([text]))[0]
        for text in texts
    ]
    assert batch_probs == pytest.approx(np.array(individual_probs), abs=1e-5)
    assert model.languages == ["east", "north", "south"]
    assert batch_probs[1] == pytest.approx([0, 0.22, 0.78], abs=0.05)


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (12, "12 + 3 😀")]), "score", "row"
    )
    undetermined_df = identify_languages(docs, model).filter(
        "lang_pred = 'und' AND score = 0"
    )
    assert_rows(undetermined_df.select("doc_id"), [(1,), (2,), (3,), (None,), (12,)])
    filtered_df = filter_by_language_score(docs, model, min_score=0.3)
    assert_rows(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "score") for row in NON_BLANK_ROWS],
    )


def test_rejects_even_mix_of_languages(spark, model):
    mixed_text = " ".join(generate_text(200, 1, lang)[:600] for lang in SYLLABLES)
    docs = documents(spark, [(1, mixed_text), (2, generate_text(5, 1))])
    assert_rows(filter_by_language_score(docs, model).select("doc_id"), [(2,)])


def test_handles_unlabelled_and_empty_input(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    untrained_model = fit_language_model(docs)
    predictions_df = identify_languages(docs, untrained_model).select(
        "lang_pred", "score"
    )
    assert_rows(predictions_df.distinct(), [("und", 0.0)])
    assert_rows(
        filter_by_language_score(docs, untrained_model).select("doc_id", "text"),
        NON_BLANK_ROWS,
    )
    assert predicted_languages(spark, write_documents(tmp_path, [])).collect() == []

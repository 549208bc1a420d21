"""Tests for quality rules combined by weak supervision."""

import re
from collections import Counter

import numpy as np
import pytest

from payweave.llm.quality import Rule, fit_label_model, with_quality
from payweave.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
    words,
    write_documents,
)
from tests.support import assert_rows, make_df


def brute_force_quality_metrics(doc_id, text) -> tuple:
    word_pattern, text = r"[^ \t-\r]+", text or ""
    tokens = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(tokens[pos : pos + 3]) for pos in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    text_stats = len(tokens), sum(map(len, tokens)), len(re.findall("[#*$%&|<>]", text))
    base_failed = len(tokens) < 50 or 100 * repeated_word_count > 50 * len(tokens)
    return (
        doc_id,
        *text_stats,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark, sample_dir, tmp_path):
    boundary_texts = [
        generate_text(49, 1),
        generate_text(50, 1),
        "a a a a",
        "a\n \n \na\r\na",
        generate_text(25, 2) + " a" * 25,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts), *read_sample_rows(sample_dir)]
    verdicts_df = quality_verdicts(
        spark, write_documents(tmp_path, rows, "kept", "n_words", "votes")
    )
    assert_rows(
        verdicts_df.drop("kept", "quality"),
        [brute_force_quality_metrics(*row) for row in rows],
    )
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    verdicts_df = (
        quality_verdicts(spark, large_sample_dir)
        .filter("NOT base_failed")
        .drop("quality")
    )
    confusion_matrix = Counter(
        verdicts_df.join(labels_df, "doc_id").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 1.5 * confusion_matrix[0, True]


def test_label_model_recovers_accuracies_and_outperforms_voting_baselines(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.8, "c": 0.65, "d": 0.6, "e": 0.6}
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((100_000, 5)) < list(accuracies.values()), true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.8
    schema = ", ".join(f"{name} int" for name in [*accuracies, "truth"])
    votes_df = make_df(spark, schema, np.hstack([votes, true_labels]).tolist())
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} > 0", f"{name} < 0") for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)

    correct_count = with_quality(votes_df, model).filter("kept = (truth > 0)").count()
    for baseline in (votes.sum(axis=1) >= 0, votes.min(axis=1) >= 0):
        assert correct_count > 1.03 * (baseline == (true_labels[:, 0] > 0)).sum()


@pytest.mark.parametrize("clean_count", [1, 300])
def test_keeps_clean_texts_and_rejects_low_quality_texts(spark, tmp_path, clean_count):
    # Synthetic low-quality texts: excessive symbols, table delimiters and all caps.
    low_quality_texts = [
        "$$$ ".join(words(80, 1)),
        " | ".join(words(80, 2)),
        "!! ".join(words(80, 3)).upper(),
    ]
    texts = low_quality_texts + [generate_text(60 + n, n) for n in range(clean_count)]
    verdicts_df = quality_verdicts(
        spark, write_documents(tmp_path, list(enumerate(texts)))
    )
    assert_rows(verdicts_df.filter("NOT kept").select("doc_id"), [(0,), (1,), (2,)])


def test_keeps_entire_clean_corpus_and_handles_empty_input(spark, tmp_path):
    rows = [(n, generate_text(60 + n, n).replace("an ", "an. ")) for n in range(400)]
    verdicts_df = quality_verdicts(spark, write_documents(tmp_path / "a", rows))
    assert verdicts_df.filter("kept").count() == 400
    assert quality_verdicts(spark, write_documents(tmp_path / "b", [])).collect() == []

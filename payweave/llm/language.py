"""Language identification with a byte-level GRU whose predictions are mean-pooled per document."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from payweave.llm import recurrent
from payweave.llm.batches import (
    flatten_binary_array,
    sizes_to_offsets,
    with_batch_columns,
)
from payweave.llm.documents import text_bytes, text_or_empty

UNDETERMINED = "und"

_HIDDEN_SIZE = 12
_RANDOM_SEED = 7
# Inference splits texts into consecutive fixed-size byte windows and processes them in batches.
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 128, 1024
# Limit on scores per batch; with hundreds of languages, the batch size shrinks to fit.
_MAX_SCORES = 1 << 23
_EXCERPT_BYTES = 1024
# Training cycles through short crops and full-window crops.
_CROP_BYTES = (16, 32, 16, 32, _WINDOW_BYTES)
_BYTES_PER_STEP = 4096
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


class LanguageModel(NamedTuple):
    """A trained language classifier and its class labels."""

    languages: list[str]
    network: recurrent.GruNetwork


def fit_language_model(
    docs_df: DataFrame, max_documents: int = 4000, steps: int = 600
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``max_documents`` rows, sampled by text hash and stratified evenly by
    language. Each row contributes an excerpt of up to 1 KiB from a hash-derived offset. If no rows
    qualify, the model's only class is ``und``.
    """
    excerpts: dict[str, list[bytes]] = {}
    for row in _sample_training_data(docs_df, max_documents).collect():
        excerpts.setdefault(row.lang, []).append(bytes(row.excerpt))
    languages = sorted(excerpts) or [UNDETERMINED]
    rng = np.random.default_rng(_RANDOM_SEED)
    network = recurrent.init_network(len(languages), _HIDDEN_SIZE, rng)
    if len(languages) > 1:
        corpora = pa.array([b"\n".join(excerpts[language]) for language in languages])
        recurrent.train(
            network,
            _generate_training_batches(corpora, rng),
            np.linspace(0.04, 0.001, steps).tolist(),
        )
    return LanguageModel(languages, network)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the class with the highest mean per-byte probability, and its ``score``.

    Reads only the text column and requires no shuffle. A text that is null or has no letters gets
    ``und`` with score 0. Ties resolve to the first language in sorted order. Rows are processed
    independently, so ids, duplicates and empty input need no special handling.
    """
    labels = np.array(model.languages, object)

    def predict(texts: pa.Array) -> pa.StructArray:
        probs = predict_document_probabilities(model.network, texts)
        predictions = np.where(
            probs.any(axis=1), labels[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(predictions == UNDETERMINED, 0, probs.max(axis=1).clip(0, 1))
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    input_bytes = when(_has_letter(), text_bytes()).otherwise(lit(b""))
    return with_batch_columns(
        docs_df, input_bytes, predict, "lang_pred string, score double"
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows, unchanged, whose text scores at least ``min_score`` for a known language.

    An untrained model cannot score texts, so it drops only those without letters.
    """
    if model.languages == [UNDETERMINED]:
        return docs_df.filter(_has_letter())
    scored_df = identify_languages(
        docs_df.select("text", struct("*").alias("row")), model
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.filter(is_accepted).select("row.*")


def predict_document_probabilities(
    network: recurrent.GruNetwork, texts: pa.Array
) -> np.ndarray:
    """Return each text's class probabilities averaged over its bytes, or zeros if it is empty."""
    data, offsets = flatten_binary_array(texts)
    sizes = np.diff(offsets)
    window_counts = -(-sizes // _WINDOW_BYTES)
    doc_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        offsets[doc_indices]
        + (np.arange(len(doc_indices)) - sizes_to_offsets(window_counts)[doc_indices])
        * _WINDOW_BYTES
    )
    totals = np.zeros((len(texts), network.outputs.shape[1]))
    batch_size = min(
        _WINDOWS_AT_ONCE, _MAX_SCORES // _WINDOW_BYTES // totals.shape[1] + 1
    )
    for batch_start in range(0, len(doc_indices), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        sequences = _encode_padded_sequences(
            data, starts[batch], offsets[doc_indices[batch] + 1], _WINDOW_BYTES
        )
        window_sums = recurrent.predict_position_probabilities(network, sequences).sum(
            axis=0, dtype=np.float64
        )
        np.add.at(totals, doc_indices[batch], window_sums.T)
    return totals / np.maximum(sizes, 1)[:, None]


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_training_data(docs_df: DataFrame, max_documents: int) -> DataFrame:
    labelled_df = docs_df.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    # The sample cannot have more languages than documents, so collect at most max_documents rows.
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .head(max_documents)
    )
    sample_fraction = create_map(
        *(
            lit(x)
            for lang, count in lang_counts
            for x in (lang, max_documents / len(lang_counts) / count)
        )
    ).cast("map<string, double>")[col("lang")]
    uniform_hash = pmod(xxhash64("text"), lit(2**52)) / 2**52
    max_offset = greatest(F.length(text_bytes()) - _EXCERPT_BYTES, lit(0))
    start = pmod(F.hash("text"), max_offset + 1) + 1
    return (
        labelled_df.filter((uniform_hash < sample_fraction) & _has_letter())
        .select("lang", substring(text_bytes(), start, _EXCERPT_BYTES).alias("excerpt"))
        .distinct()
        .orderBy(xxhash64("excerpt"), "lang")
        .limit(max_documents)
    )


def _generate_training_batches(
    corpora: pa.Array, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of random crops and their labels indefinitely, from one corpus per language."""
    data, offsets = flatten_binary_array(corpora)
    while True:
        for length in _CROP_BYTES:
            labels = rng.integers(len(corpora), size=_BYTES_PER_STEP // length)
            starts = rng.integers(offsets[labels], offsets[labels + 1])
            yield _encode_padded_sequences(
                data, starts, offsets[labels + 1], length
            ), labels


def _encode_padded_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends,
        _LOWERCASE_TABLE[data.take(positions, mode="clip")],
        recurrent.PADDING,
    )

"""Score text quality with weak supervision, learning rule accuracies from unlabelled data.

Each rule is a labelling function that votes good or bad, or abstains. Assuming the rules are
conditionally independent given the true label, expectation-maximisation (EM) estimates each rule's
vote distribution per class (Dawid and Skene, 1979). A text's quality score is its posterior
probability of being good, so a single weak rule cannot reject it.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from payweave.llm.batches import with_row_columns
from payweave.llm.documents import text_bytes

BAD, ABSTAIN, GOOD = -1, 0, 1
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_lower",
    "n_upper",
    "n_marks",
    "n_plain_words",
)

# Capped because up to 3 ** len(rules) vote patterns are collected to the driver.
_MAX_RULES = 12
_SYMBOL_BYTES = list(b"#*$%&|<>")
_NON_ALPHA_BYTES = [byte for byte in range(33, 127) if not chr(byte).isalpha()]
_NON_WORD_CHAR_BYTES = [*b" \t\n\v\f\r", *range(0x80, 0xC0)]
# Per-rule pseudo-counts (bad, abstain, good) for bad and good texts. They break class symmetry and
# dominate on small inputs, assuming a rule catches only some bad texts and rarely flags good ones.
_PRIOR_VOTES = np.array([[4.0, 2.0, 4.0], [0.3, 2.0, 7.7]])


class Rule(NamedTuple):
    """A labelling function defined by two SQL predicates on the signals; abstains if neither holds."""

    name: str
    good: str
    bad: str


DEFAULT_RULES = (
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2 * n_words + 1 AND 14 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("marks", "n_marks < 0.08 * word_chars", "n_marks >= 0.12 * word_chars"),
    Rule("capitals", "n_upper < 0.15 * n_lower", "n_upper > 0.4 * n_lower"),
    Rule(
        "plain_words", "n_plain_words > 0.7 * n_words", "n_plain_words <= 0.6 * n_words"
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.35 * n_words",
    ),
)


class LabelModel(NamedTuple):
    """The prior probability of a good text, and vote probabilities indexed by (rule, class, vote)."""

    rules: Sequence[Rule]
    good_share: float
    vote_chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = (
            self.vote_chances
            * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }


def with_signals(docs_df: DataFrame) -> DataFrame:
    """Add the quality signals, counted over the full text; all are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_marks`` all ASCII digits and punctuation, and ``n_lower`` and
    ``n_upper`` the ASCII letters. ``n_plain_words`` counts words not ending in an ASCII digit or
    punctuation. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs more than
    once. Rows are processed independently, regardless of id.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_row_columns(docs_df, text_bytes(), _compute_signals, schema)


def fit_label_model(
    signals_df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    num_iterations: int = 1000,
) -> LabelModel:
    """Fit the label model with EM on all rows, including duplicates; empty input returns the prior.

    Only the row count per vote pattern is collected, as it is a sufficient statistic for the model.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be 1 to {_MAX_RULES} rules")
    patterns = sorted(
        signals_df.select(_build_votes_column(rules).alias("v"))
        .groupBy("v")
        .count()
        .collect()
    )
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules), 1)
    one_hot_votes = (votes == [BAD, ABSTAIN, GOOD]).astype(float)
    pattern_counts = np.array([count for _, count in patterns], float)

    vote_counts = np.zeros((len(rules), 2, 3))
    class_counts = np.zeros(2)
    for _ in range(num_iterations):
        smoothed_counts = vote_counts + _PRIOR_VOTES
        vote_probs = smoothed_counts / smoothed_counts.sum(axis=2, keepdims=True)
        model = LabelModel(
            rules, (class_counts[1] + 1) / (class_counts.sum() + 2), vote_probs
        )
        prior, weights = _log_odds(model)
        posterior = 1 / (
            1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot_votes, weights))
        )
        expected_counts = pattern_counts * np.array([1 - posterior, posterior])
        vote_counts = np.einsum("cp,prv->rcv", expected_counts, one_hot_votes)
        class_counts = expected_counts.sum(axis=1)
    return model


def with_quality(
    signals_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``votes``, the posterior ``quality``, and ``kept`` (``quality >= min_probability``)."""
    prior, weights = _log_odds(model)
    vote_weights = (
        lit(rule_weights)[col("votes")[i] + 1]
        for i, rule_weights in enumerate(weights.tolist())
    )
    return (
        signals_df.withColumn("votes", _build_votes_column(model.rules))
        .withColumn("quality", 1 / (1 + exp(-sum(vote_weights, lit(prior)))))
        .withColumn("kept", col("quality") >= min_probability)
    )


def _build_votes_column(rules: Sequence[Rule]) -> Column:
    return array(
        *(
            when(expr(r.bad), BAD).when(expr(r.good), GOOD).otherwise(ABSTAIN)
            for r in rules
        )
    )


def _log_odds(model: LabelModel) -> tuple[float, np.ndarray]:
    """Return the prior log odds of a good text and the log-likelihood ratio per rule and vote."""
    prior = math.log(model.good_share / (1 - model.good_share))
    return prior, np.log(model.vote_chances[:, 1] / model.vote_chances[:, 0])


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    byte_counts = np.bincount(data, minlength=256)
    last_byte_counts = np.bincount(data[:-1][data[1:] == ord(" ")], minlength=256)
    return (
        len(words),
        len(data) - byte_counts[_NON_WORD_CHAR_BYTES].sum(),
        byte_counts[_SYMBOL_BYTES].sum(),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        byte_counts[ord("a") : ord("z") + 1].sum(),
        byte_counts[ord("A") : ord("Z") + 1].sum(),
        byte_counts[_NON_ALPHA_BYTES].sum(),
        len(words) - last_byte_counts[_NON_ALPHA_BYTES].sum(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    trigrams = zip(words, words[1:], words[2:])
    first_indices = np.fromiter(
        map({}.setdefault, trigrams, range(len(words))), np.int64
    )
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3)))

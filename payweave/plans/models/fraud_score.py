"""Supervised fraud models: a point-in-time payment score and an interpretable scorecard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from payweave.concurrency import run_concurrently
from payweave.feeds import ROLES
from payweave.functions.measures import finite_positive_or_null, percent, row_count
from payweave.functions.parsing import CLEAN, CONFIRMED
from payweave.functions.times import timestamp_ntz_literal
from payweave.operators.enrich import attach_labels, attach_parties, build_party_context
from payweave.operators.history import attach_parties_as_of, build_party_timeline
from payweave.operators.lookups import (
    highest_risk,
    deduplicate_accounts,
    get_reported_payment_labels,
    filter_reports_as_of,
)
from payweave.plans.defaults import LABEL_CUTOFF
from payweave.plans.features.habits import attach_last_activity
from payweave.plans.labels.training_set import is_mature
from payweave.plans.models.logistic import ModelStore, fit_logistic, fit_with_penalty
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize, new_scratch_path

TRAINING_CUTOFF = datetime(2025, 5, 1)
SCORE_BANDS = 20

_AMOUNT_THRESHOLDS = (0, 20, 50, 100, 250, 1000)
_AGE_THRESHOLDS_DAYS = (90, 180)
_IS_NIGHT_SQL = "hour(timestamp) < 6"


def context_features() -> dict[str, str]:
    """Return binary features of a payment and its parties' opening dates and risk flags.

    Amounts and ages are encoded as threshold indicators, which capture non-linear effects and are
    robust to outliers.
    """
    features = {"night": _IS_NIGHT_SQL}
    for threshold in _AMOUNT_THRESHOLDS:
        features[f"amount_over_{threshold}"] = (
            f"amount > {threshold} AND NOT isnan(amount)"
        )
    for role in ROLES:
        age_sql = f"datediff(to_date(timestamp), to_date({role}_opening_date))"
        features |= {
            f"{role}_younger_than_{days}d": f"{age_sql} < {days}"
            for days in _AGE_THRESHOLDS_DAYS
        }
        features[f"{role}_undated"] = f"{role}_opening_date IS NULL"
        features[f"{role}_flagged"] = f"{role}_risk_flag > {CLEAN}"
        features[f"{role}_confirmed"] = f"{role}_risk_flag = {CONFIRMED}"
    return features


def behaviour_features() -> dict[str, str]:
    """Return binary features of the payer's latest activity, from ``attach_last_activity``."""
    recently_received_sql = "timestamp - last_received.timestamp <= INTERVAL 12 HOURS"
    similar_amount_sql = "try_divide(amount, last_received.amount) BETWEEN 0.8 AND 1"
    return {
        "in_burst": "timestamp - last_sent_at <= INTERVAL 10 MINUTES",
        "just_received": recently_received_sql,
        "passes_on": f"{recently_received_sql} AND {similar_amount_sql}",
    }


def fraud_score_model(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on labels that are mature at the cutoff, save the model and score later payments.

    Features are computed as of each payment's timestamp, for both training and scoring.
    """
    tables = RawTables(spark, tables_dir)
    payments = tables.payments.drop("payment_reference", "chunk_id", "received_at")
    in_scoring_period = col("timestamp") >= timestamp_ntz_literal(cutoff)
    payments_with_activity, timeline = run_concurrently(
        spark,
        lambda: attach_last_activity(
            payments.filter(is_mature(cutoff) | in_scoring_period), payments
        ),
        lambda: build_party_timeline(tables.account_snapshots, tables.risk_batches),
    )
    enriched = materialize(
        attach_parties_as_of(payments_with_activity, timeline, col("timestamp"))
    )
    features = context_features() | behaviour_features()
    labels = get_reported_payment_labels(
        filter_reports_as_of(tables.fraud_reports, cutoff)
    )
    model = fit_logistic(
        attach_labels(enriched.filter(is_mature(cutoff)), labels), features
    )
    ModelStore(spark, store_dir or new_scratch_path(spark, "models")).save(
        cutoff, model
    )
    return enriched.filter(in_scoring_period).select(
        "arrival_seq", "payment_id", model.probability().alias("score")
    )


def compute_calibration(scored: DataFrame, num_bands: int = SCORE_BANDS) -> DataFrame:
    """Compare ``score`` with ``fraud_flag`` in equal-width score bands, keyed by ``min_score``.

    ``alert_pct``, ``precision`` and ``recall`` use the band's ``min_score`` as the alert threshold.
    """
    band_index = least(floor(col("score") * num_bands), lit(num_bands - 1))
    counts = scored.groupBy((band_index / num_bands).alias("min_score")).agg(
        row_count().alias("payment_count"),
        count_if("fraud_flag").alias("fraud_count"),
        F.sum("score").alias("expected_frauds"),
    )
    cumulative_window = Window.orderBy(desc("min_score"))
    global_window = Window.partitionBy()
    payment_sum = F.sum("payment_count")
    fraud_sum = F.sum("fraud_count")
    return counts.withColumns(
        {
            "alert_pct": percent(
                payment_sum.over(cumulative_window), payment_sum.over(global_window)
            ),
            "precision": fraud_sum.over(cumulative_window)
            / payment_sum.over(cumulative_window),
            "recall": try_divide(
                fraud_sum.over(cumulative_window), fraud_sum.over(global_window)
            ),
        }
    )


def fraud_score_calibration(
    spark: SparkSession, tables_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Evaluate post-cutoff scores against fraud reports, to help choose an alert threshold."""
    labels = get_reported_payment_labels(RawTables(spark, tables_dir).fraud_reports)
    return compute_calibration(
        attach_labels(fraud_score_model(spark, tables_dir, cutoff=cutoff), labels)
    )


def fraud_scorecard_fit(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = LABEL_CUTOFF,
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Fit log-odds weights relating amount, hour, payee account age and risk flags to fraud.

    Uses current risk flags, which leak future information, so the scorecard is explanatory and
    must not be used for prediction. Weights are null unless mature payments contain both classes.
    """
    tables = RawTables(spark, tables_dir)
    has_valid_amount = finite_positive_or_null(col("amount")).isNotNull()
    payments = tables.payments.filter(is_mature(cutoff) & has_valid_amount)
    parties = build_party_context(
        deduplicate_accounts(tables.accounts), highest_risk(tables.risk_feed)
    )
    labels = get_reported_payment_labels(
        filter_reports_as_of(tables.fraud_reports, cutoff)
    )
    features = {
        "log_amount": "log1p(amount)",
        "night": _IS_NIGHT_SQL,
        "src_flagged": f"src_risk_flag > {CLEAN}",
        "dest_flagged": f"dest_risk_flag > {CLEAN}",
        "young_payee": "timestamp < dest_opening_date + INTERVAL 90 DAYS",
    }
    training_data = attach_labels(attach_parties(payments, parties), labels)
    model = fit_with_penalty(training_data, features, l2_penalty)
    weight = when(lit(model.saw_both_labels), col("weight"))
    return model.to_rows(spark).select("term", weight.alias("weight"), "row_count")

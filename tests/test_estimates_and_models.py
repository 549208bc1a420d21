"""Test jobs that have no SQL spec against brute-force results or held-out payments."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from payweave.plans.consolidation.unified import unified_payments
from payweave.plans.models.anomalies import payment_anomaly_scores
from payweave.plans.models.fraud_score import (
    TRAINING_CUTOFF,
    compute_calibration,
    fraud_score_calibration,
    fraud_score_model,
    fraud_scorecard_fit,
)
from payweave.plans.models.logistic import ModelStore
from payweave.plans.models.segments import account_segments
from payweave.plans.reports.activity import (
    approx_active_accounts,
    approx_amount_quantiles,
)
from payweave.plans.specs import load_spec_sql
from payweave.sources.deliveries import read_table_stream
from payweave.streaming.serving import MODEL_CUTOFFS, FraudScoring
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    area_under_roc,
    assert_rows,
    at,
    make_df,
    make_payment,
    to_sorted_rows,
    run_sql,
    write_tables,
)

IS_FRAUD = "(payment_id IN (SELECT payment_id FROM fraud_reports)) IS TRUE"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def compute_auc(scores, tables_dir):
    labels = dict(
        to_sorted_rows(
            run_sql(tables_dir, f"SELECT arrival_seq, {IS_FRAUD} FROM payments")
        )
    )
    return area_under_roc(
        *zip(*((row.score, labels[row.arrival_seq]) for row in scores))
    )


def test_active_account_estimates(stressed, tables_dir):
    accounts_by_day = defaultdict(set)
    payment_counts = defaultdict(int)
    sql = "SELECT timestamp, src_account_id, dest_account_id FROM payments WHERE timestamp NOTNULL"
    for time, *parties in to_sorted_rows(run_sql(tables_dir, sql)):
        accounts_by_day[time.date()] |= set(parties) - {None}
        payment_counts[time.date()] += 1

    result = to_sorted_rows(approx_active_accounts(stressed, tables_dir))
    assert {day: count for day, count, *_ in result} == payment_counts
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 30), estimates):
            exact_count = len(
                set().union(
                    *(
                        accounts_by_day[day - timedelta(days=n)]
                        for n in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(0.03 * exact_count, 1)


def test_amount_quantile_estimates(stressed, tables_dir):
    sql = f"""SELECT CAST(date_trunc('month', timestamp) AS DATE), {IS_FRAUD}, list(amount)
              FROM payments WHERE timestamp NOTNULL AND isfinite(amount) GROUP BY 1, 2"""
    groups = {
        (month, flag): amounts
        for month, flag, amounts in to_sorted_rows(run_sql(tables_dir, sql))
    }
    result = to_sorted_rows(approx_amount_quantiles(stressed, tables_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for month, flag, count, *estimates in result:
        amounts = np.array(groups[month, flag])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (amounts < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (amounts <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_scorecard_weights_match_newton_solver(spark, tables_dir):
    sql = f"""
        SELECT
            (payment_id IN (
                SELECT payment_id FROM fraud_reports WHERE fraud_reported_date <= '2025-07-01'
            )) IS TRUE AS label,
            1 AS intercept,
            ln(1 + amount) AS log_amount,
            hour(timestamp) < 6 AS night,
            src_risk_flag > 0 AS src_flagged,
            dest_risk_flag > 0 AS dest_flagged,
            (timestamp < dest_opening_date + INTERVAL 90 DAY) IS TRUE AS young_payee
        FROM ({load_spec_sql(unified_payments)})
        WHERE timestamp <= '2025-05-02' AND isfinite(amount) AND amount > 0"""
    training_pdf = run_sql(tables_dir, sql).to_pandas().astype(float)
    labels = training_pdf.pop("label").to_numpy()
    features = training_pdf.to_numpy()
    ridge = np.diag([0] + [0.001 * len(training_pdf)] * 5)
    weights = np.zeros(6)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * fitted * (1 - fitted)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (fitted - labels) + ridge @ weights
        )

    result = fraud_scorecard_fit(spark, tables_dir).collect()
    assert {row.row_count for row in result} == {len(training_pdf)}
    expected = pytest.approx(dict(zip(training_pdf.columns, weights)), abs=0.002)
    assert {row.term: row.weight for row in result} == expected


def test_scorecard_weights_are_null_for_single_class_input(spark, tmp_path):
    result = fraud_scorecard_fit(
        spark, write_tables(tmp_path, payments=[make_payment(1), make_payment(2)])
    )
    assert_rows(result.select("weight", "row_count"), [(None, 2)] * 6)


def test_fraud_model_meets_holdout_auc_threshold_and_is_saved(
    spark, sample_dir, tmp_path
):
    scores = fraud_score_model(spark, sample_dir, str(tmp_path)).collect()
    holdout = run_sql(
        sample_dir, "SELECT arrival_seq FROM payments WHERE timestamp >= '2025-05-01'"
    )
    assert_rows(holdout, [(row.arrival_seq,) for row in scores])
    assert compute_auc(scores, sample_dir) > 0.82
    assert (
        ModelStore(spark, str(tmp_path)).load(TRAINING_CUTOFF).weights["dest_flagged"]
        > 0
    )


def test_calibration_bins_and_alert_thresholds(spark):
    rows = [
        (0.0, False),
        (0.2, True),
        (0.1, False),
        (0.5, False),
        (0.75, True),
        (1.0, True),
    ]
    expected = [
        (0.0, 3, 1, 0.3, 100.0, 3 / 6, 1.0),
        (0.5, 1, 0, 0.5, 50.0, 2 / 3, 2 / 3),
        (0.75, 2, 2, 1.75, 100 / 3, 1.0, 2 / 3),
    ]
    assert_rows(
        compute_calibration(
            make_df(spark, "score double, fraud_flag boolean", rows), 4
        ),
        expected,
    )


def test_predicted_fraud_count_is_close_to_observed(spark, large_sample_dir):
    # Use the large sample: a few mule accounts dominate the total in the smaller one.
    calibration_pdf = fraud_score_calibration(spark, large_sample_dir).toPandas()
    assert calibration_pdf.expected_frauds.sum() == pytest.approx(
        calibration_pdf.fraud_count.sum(), rel=0.1
    )


def drop_rows_after(tables, cutoff, payment_time, report_time):
    """Filter the tables to rows with a non-null timestamp at or before ``cutoff``.

    ``payment_time`` and ``report_time`` are the timestamp column indexes for payments and fraud
    reports. Account snapshots and risk batches use their last column.
    """
    time_indexes = {
        "payments": payment_time,
        "fraud_reports": report_time,
        "account_snapshots": -1,
        "risk_batches": -1,
    }
    return {
        name: [row for row in tables[name] if row[index] and row[index] <= cutoff]
        for name, index in time_indexes.items()
    }


def test_fraud_scores_do_not_leak_future_data(stressed, awkward_dir, tmp_path):
    truncated_tables = drop_rows_after(
        generate_edge_case_tables(), at("2025-05-16"), payment_time=6, report_time=2
    )
    truncated_tables["fraud_reports"] = [
        row for row in truncated_tables["fraud_reports"] if row[2] <= TRAINING_CUTOFF
    ]
    truncated_scores, full_scores = (
        dict(
            fraud_score_model(stressed, input_dir)
            .select("arrival_seq", "score")
            .collect()
        )
        for input_dir in (write_tables(tmp_path, **truncated_tables), awkward_dir)
    )
    assert all(0 <= score <= 1 for score in full_scores.values())
    assert len(truncated_scores) > 100
    assert truncated_scores == pytest.approx(
        {seq: full_scores[seq] for seq in truncated_scores}, abs=1e-6
    )


def score_stream(spark, tables_dir, state_dir, cutoffs=MODEL_CUTOFFS):
    job = FraudScoring(spark, str(state_dir), tables_dir, cutoffs)
    job.catch_up(read_table_stream(spark, f"{tables_dir}/payments.parquet", "payments"))
    return job


def test_each_monthly_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    job = score_stream(spark, sample_dir, tmp_path)
    scores_by_cutoff = defaultdict(list)
    for row in job.result().collect():
        scores_by_cutoff[row.model_cutoff].append(row)
    assert {row.score for row in scores_by_cutoff[None]} == {None}
    for cutoff in MODEL_CUTOFFS:
        assert job.models.load(cutoff).fraud_count > 0
        assert compute_auc(scores_by_cutoff[cutoff], sample_dir) > 0.78


def test_streaming_scores_are_unaffected_by_later_arrivals(
    spark, awkward_dir, tmp_path
):
    truncated_tables = drop_rows_after(
        generate_edge_case_tables(), at("2025-05-16"), payment_time=-1, report_time=-1
    )
    input_dirs = {
        "early": write_tables(tmp_path / "past", **truncated_tables),
        "late": awkward_dir,
    }
    truncated_scores, full_scores = (
        dict(job.result().select("arrival_seq", "score").collect())
        for name, input_dir in input_dirs.items()
        for job in [score_stream(spark, input_dir, tmp_path / name, [TRAINING_CUTOFF])]
    )
    assert len(set(truncated_scores.values())) > 20
    assert truncated_scores == pytest.approx(
        {seq: full_scores[seq] for seq in truncated_scores}, abs=1e-6
    )


def test_segments_converge_to_compact_clusters(spark, tables_dir):
    accounts_pdf = account_segments(spark, tables_dir).toPandas()
    sql = """SELECT unnest([src_account_id, dest_account_id]) AS id, unnest([true, false]) AS sent,
                    CASE WHEN isfinite(amount) THEN greatest(amount, 0) ELSE 0 END AS counted
             FROM payments"""
    totals_sql = f"""SELECT id, count(*) FILTER (sent), count(*) FILTER (NOT sent),
                        sum(counted * sent::INT), sum(counted * (NOT sent)::INT)
                 FROM ({sql}) WHERE id NOTNULL GROUP BY id"""
    assert_rows(
        run_sql(tables_dir, totals_sql), accounts_pdf.iloc[:, :5].to_numpy().tolist()
    )

    points = np.log1p(accounts_pdf.iloc[:, 1:5].astype(float))
    centroids = points.groupby(accounts_pdf.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = (
        (points.to_numpy() - centroids.loc[accounts_pdf.segment].to_numpy()) ** 2
    ).sum(axis=1)
    assert set(centroids.index) <= set(range(8))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_accounts_than_segments(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, payments=[make_payment(1, "A", "B"), make_payment(2, "C", "D")]
    )
    segments = dict(
        account_segments(spark, input_dir).select("account_id", "segment").collect()
    )
    assert segments["A"] == segments["C"] != segments["B"] == segments["D"]


def test_injected_outliers_get_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(0)

    def make_typical_payment(seq, **overrides):
        time = at("2025-01-01 10:00") + timedelta(
            days=rng.randrange(90), hours=rng.randrange(8)
        )
        parties = {"src": f"A{rng.randrange(10)}", "dest": f"B{rng.randrange(10)}"}
        return make_payment(
            seq, **{"amount": rng.uniform(30, 50), "time": time, **parties, **overrides}
        )

    rows = [make_typical_payment(seq) for seq in range(500)] + [
        make_typical_payment(-1, amount=9000.0),
        make_typical_payment(-2, time=at("2025-02-01 03:30")),
        make_typical_payment(-3, dest="NEW", time=at("2025-02-01 12:00"), amount=40.0),
        make_payment(-4, None, None, None, None),
    ]
    input_dir = write_tables(
        tmp_path, payments=rows, accounts=[(1, "NEW", "2025-01-31")]
    )
    scores = {
        row.arrival_seq: row
        for row in payment_anomaly_scores(spark, input_dir).collect()
    }
    assert set(sorted(scores, key=lambda seq: -scores[seq].score)[:3]) == {-1, -2, -3}
    assert scores[-1].main_reason.startswith("amount")
    assert [scores[seq].main_reason for seq in (-2, -3, -4)] == [
        "time_of_day",
        "young_payee",
        None,
    ]


def test_unsupervised_anomaly_scores_meet_fraud_auc_threshold(spark, sample_dir):
    assert (
        compute_auc(payment_anomaly_scores(spark, sample_dir).collect(), sample_dir)
        > 0.7
    )


def test_every_edge_case_payment_gets_an_anomaly_score(spark, awkward_dir):
    scores = [row.score for row in payment_anomaly_scores(spark, awkward_dir).collect()]
    assert len(scores) == len(generate_edge_case_tables()["payments"])
    assert all(math.isfinite(score) and score >= 0 for score in scores)


@pytest.mark.parametrize(
    "job",
    [
        account_segments,
        approx_active_accounts,
        approx_amount_quantiles,
        fraud_score_model,
        payment_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows(job(spark, empty_dir), [])

"""Point-in-time history and as-of joins for accounts and payments.

A validity period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open).
Window functions run on data already deduplicated to one row per account and snapshot, so window
size scales with the number of deliveries rather than with data volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from payweave.feeds import FRAUD, ROLES
from payweave.functions.parsing import CLEAN, CONFIRMED, SUSPICIOUS, repair_risk_flag
from payweave.functions.times import (
    EPOCH,
    MICROSECOND,
    epoch_micros,
    timestamp_ntz_literal,
)
from payweave.operators.enrich import explode_by_party
from payweave.operators.hot_keys import join_lookups
from payweave.operators.joins import (
    is_estimated_larger,
    join_lookup,
    join_sparse,
    prefilter_by_keys,
    with_row_based_size_estimate,
    union_all,
    filter_not_null,
)
from payweave.operators.lookups import (
    deduplicate_accounts,
    report_sort_key,
    get_reported_payment_labels,
)
from payweave.operators.running import aggregate_as_of, running_max
from payweave.storage.scratch import materialize, materialize_with_count


def build_snapshot_periods(
    snapshots: DataFrame,
    account_ids: DataFrame | None = None,
    snapshot_times: DataFrame | None = None,
) -> DataFrame:
    """Build one period per account in each snapshot, valid until the next snapshot arrives.

    ``account_ids`` optionally restricts the result to those ``account_id`` values. If the distinct
    ``snapshot_at`` values are already available, pass them as ``snapshot_times`` to avoid a scan.
    """
    if snapshot_times is None:
        snapshot_times = snapshots.select("snapshot_at").distinct()
    next_snapshot_at = lead("snapshot_at").over(Window.orderBy("snapshot_at"))
    intervals = snapshot_times.withColumn("valid_to", next_snapshot_at)
    accounts = deduplicate_accounts(
        _filter_by_accounts(snapshots, account_ids), within=["snapshot_at"]
    )
    return join_lookup(accounts, intervals, ["snapshot_at"]).selectExpr(
        "account_id", "opening_date", "snapshot_at AS valid_from", "valid_to"
    )


def merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge each account's contiguous periods that have the same opening date."""
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    is_contiguous = lag("valid_to").over(account_window).eqNullSafe(col("valid_from"))
    is_same_date = (
        lag("opening_date").over(account_window).eqNullSafe(col("opening_date"))
    )
    return (
        periods.withColumn(
            "starts_at", when(~(is_contiguous & is_same_date), col("valid_from"))
        )
        .withColumn("run_start", F.max("starts_at").over(account_window))
        .groupBy("account_id", "opening_date", "run_start")
        .agg(max_by("valid_to", "valid_from").alias("valid_to"))
        .withColumnRenamed("run_start", "valid_from")
    )


def detect_snapshot_changes(
    snapshots: DataFrame,
    account_ids: DataFrame | None = None,
    snapshot_times: DataFrame | None = None,
) -> DataFrame:
    """Return one row for each account that a snapshot ``added``, ``changed`` or ``removed``.

    All accounts in the first snapshot count as added. The old opening date is null for additions,
    and the new one is null for removals.
    """
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    periods = build_snapshot_periods(
        snapshots, account_ids, snapshot_times
    ).withColumns(
        {
            "was_listed": lag("valid_to")
            .over(account_window)
            .eqNullSafe(col("valid_from")),
            "stays_listed": lead("valid_from")
            .over(account_window)
            .eqNullSafe(col("valid_to")),
            "previous_date": lag("opening_date").over(account_window),
        }
    )
    boundary_changes_expr = """stack(2,
        valid_from,
        CASE WHEN NOT was_listed THEN 'added'
             WHEN NOT previous_date <=> opening_date THEN 'changed' END,
        IF(was_listed, previous_date, NULL),
        opening_date,
        valid_to, IF(stays_listed, NULL, 'removed'), opening_date, NULL
    ) AS (snapshot_at, change, old_opening_date, new_opening_date)"""
    return (
        periods.selectExpr("account_id", boundary_changes_expr)
        .filter("change IS NOT NULL")
        .select(
            "snapshot_at",
            "account_id",
            "change",
            "old_opening_date",
            "new_opening_date",
        )
    )


def get_flag_onsets(risk_batches: DataFrame) -> DataFrame:
    """Return when each account was first seen, first at least suspicious, and first confirmed.

    Risk flags never decrease, so these three timestamps describe an account's full flag history.
    """
    received_at = col("received_at")
    return (
        filter_not_null(risk_batches, "account_id")
        .withColumn("flag", repair_risk_flag(col("risk_flag")))
        .groupBy("account_id")
        .agg(
            F.min(received_at).alias("listed_at"),
            F.min(when(col("flag") >= SUSPICIOUS, received_at)).alias("suspicious_at"),
            F.min(when(col("flag") == CONFIRMED, received_at)).alias("confirmed_at"),
        )
    )


def build_risk_periods(risk_batches: DataFrame) -> DataFrame:
    """Build one validity period for each ``risk_flag`` that an account has had."""
    levels = f"""stack(3, {CLEAN}, listed_at, suspicious_at,
                          {SUSPICIOUS}, suspicious_at, confirmed_at,
                          {CONFIRMED}, confirmed_at, NULL) AS (risk_flag, valid_from, valid_to)"""
    return (
        get_flag_onsets(risk_batches)
        .selectExpr("account_id", levels)
        .filter("NOT valid_from <=> valid_to")
    )


def build_party_timeline(
    snapshots: DataFrame,
    risk_batches: DataFrame,
    account_ids: DataFrame | None = None,
    snapshot_times: DataFrame | None = None,
) -> DataFrame:
    """Build periods in which an account's ``opening_date`` and ``risk_flag`` are both constant.

    Merging the two histories means payments need only one join per party. See
    ``build_snapshot_periods`` for ``account_ids`` and ``snapshot_times``.
    """
    date_changes = detect_snapshot_changes(
        snapshots, account_ids, snapshot_times
    ).selectExpr(
        "account_id", "snapshot_at AS valid_from", "snapshot_at", "new_opening_date"
    )
    risk_periods = build_risk_periods(_filter_by_accounts(risk_batches, account_ids))
    flag_changes = risk_periods.filter(col("risk_flag") > CLEAN).drop("valid_to")
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    return materialize(
        union_all([date_changes, flag_changes])
        .select(
            "account_id",
            max_by("new_opening_date", "snapshot_at")
            .over(account_window)
            .alias("opening_date"),
            F.max("risk_flag").over(account_window).alias("risk_flag"),
            "valid_from",
            lead("valid_from").over(account_window).alias("valid_to"),
        )
        .filter("NOT valid_from <=> valid_to")
    )


def build_timeline_for_payments(
    payments: DataFrame, as_of: Column, snapshots: DataFrame, risk_batches: DataFrame
) -> DataFrame:
    """Run ``build_party_timeline`` for only a small payment batch's accounts and ``as_of`` range."""
    time_range = Observation()
    metrics = epoch_micros(F.min(as_of)).alias("first"), epoch_micros(
        F.max(as_of)
    ).alias("last")
    parties, party_count = materialize_with_count(
        explode_by_party(payments.observe(time_range, *metrics))
        .select("account_id")
        .distinct()
    )
    snapshot_times = None
    # Spark may optimize the observation away if there are no payments.
    if party_count and time_range.get["first"] is not None:
        start, end = (
            EPOCH + time_range.get[bound] * MICROSECOND for bound in ("first", "last")
        )
        snapshots, snapshot_times = _get_effective_snapshots(snapshots, start, end)
    flags = prefilter_by_keys(risk_batches, parties, "account_id")
    return build_party_timeline(
        snapshots,
        flags,
        with_row_based_size_estimate(parties, party_count),
        snapshot_times,
    )


def attach_parties_as_of(
    payments: DataFrame, periods: DataFrame, as_of: Column
) -> DataFrame:
    """Join the payer's and payee's account attributes that were valid at ``as_of``.

    If no period matches, the attributes are null and the risk flag is clean. A period with a null
    ``valid_from`` matches any time before its end, and is the only kind to match a null ``as_of``.
    """
    lookups, conditions = {}, {}
    for role in ROLES:
        start = col(f"{role}_valid_from")
        end = col(f"{role}_valid_to")
        key = f"{role}_account_id"
        lookups[key] = periods.toDF(*(f"{role}_{name}" for name in periods.columns))
        conditions[key] = (start.isNull() | (start <= as_of)) & coalesce(
            as_of < end, lit(True)
        )
    validity_columns = [
        f"{role}_{bound}" for role in ROLES for bound in ("valid_from", "valid_to")
    ]
    joined = join_lookups(payments, lookups, conditions).drop(*validity_columns)
    default_flags = {f"{role}_risk_flag": CLEAN for role in ROLES}
    return joined.fillna(default_flags) if "risk_flag" in periods.columns else joined


def first_flag_arrivals(risk_batches: DataFrame) -> DataFrame:
    """Return the first ``received_at`` per account and repaired flag, enough to rebuild history."""
    flag = repair_risk_flag(col("risk_flag")).alias("risk_flag")
    return risk_batches.groupBy("account_id", flag).agg(
        F.min("received_at").alias("received_at")
    )


def first_report_arrivals(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the earliest ``received_at`` of each."""
    return reports.groupBy(*FRAUD.columns).agg(
        F.min("received_at").alias("received_at")
    )


def attach_labels_received_before(
    payments: DataFrame, reports: DataFrame, time_col: str
) -> DataFrame:
    """Label each payment using the reports received strictly before its ``time_col`` value.

    Few payments are ever reported, so the as-of join uses only their ids and times, and the rest
    are not shuffled. Each side is prefiltered by the other's ids, larger side first, so that
    neither a long report history nor a payment backlog is scanned more than once.
    """
    join_keys = ["payment_id"]
    payment_times = payments.select(*join_keys, time_col)
    if is_estimated_larger(payment_times, reports):
        payment_times = materialize(
            prefilter_by_keys(payment_times, reports, "payment_id")
        )
        reports = materialize(prefilter_by_keys(reports, payment_times, "payment_id"))
    else:
        reports = materialize(prefilter_by_keys(reports, payment_times, "payment_id"))
        payment_times = prefilter_by_keys(payment_times, reports, "payment_id")
    probes = materialize(
        join_lookup(
            payment_times, get_reported_payment_labels(reports), join_keys, "semi"
        ).distinct()
    )
    arrivals = materialize(
        join_lookup(reports, probes.select(join_keys), join_keys, "semi")
        .groupBy(*join_keys, col("received_at").alias(time_col))
        .agg(F.max(report_sort_key()).alias("report"))
    )
    labels = aggregate_as_of(
        probes,
        arrivals,
        join_keys,
        time_col,
        inclusive=False,
        label=running_max("report"),
    )
    labels = materialize(labels.filter(isnotnull("label")))
    labelled = join_sparse(
        payments,
        {"payment_id": labels},
        lambda df: join_lookup(df, labels, [*join_keys, time_col]),
    )
    return labelled.select(
        *payments.columns,
        isnotnull("label").alias("fraud_flag"),
        "label.fraud_type",
        "label.fraud_reported_date",
    )


def _get_effective_snapshots(
    snapshots: DataFrame, start: datetime, end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the snapshot rows in effect between ``start`` and ``end``, and their distinct times."""
    snapshot_at = col("snapshot_at")
    timestamps = (
        snapshots.filter(snapshot_at <= timestamp_ntz_literal(end))
        .agg(collect_set(snapshot_at))
        .first()[0]
    )
    lower_bound = max((time for time in timestamps if time <= start), default=start)
    effective_times = array(
        *(timestamp_ntz_literal(time) for time in timestamps if time >= lower_bound)
    )
    snapshot_times = snapshots.sparkSession.range(1, numPartitions=1).select(
        explode(effective_times.cast("array<timestamp_ntz>")).alias("snapshot_at")
    )
    return (
        snapshots.filter(
            snapshot_at.between(
                timestamp_ntz_literal(lower_bound), timestamp_ntz_literal(end)
            )
        ),
        snapshot_times,
    )


def _filter_by_accounts(df: DataFrame, account_ids: DataFrame | None) -> DataFrame:
    if account_ids is None:
        return filter_not_null(df, "account_id")
    return join_lookup(df, account_ids, ["account_id"], "semi")

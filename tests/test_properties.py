"""Property-based tests for consolidation invariants."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from payweave.feeds import ACCOUNTS, FRAUD, RISK
from payweave.operators.enrich import consolidate
from payweave.operators.lookups import highest_risk, deduplicate_accounts, latest_labels
from payweave.sources.tables import TABLE_SCHEMAS
from tests.support import assert_rows, make_df, make_payment, to_sorted_rows

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

keys = st.sampled_from([None, "A", "a", "B"])
times = st.sampled_from([None, datetime(2025, 1, 1), datetime(2025, 1, 2)])
flags = st.sampled_from([None, "0", "1", "2.0", "9", "high"])


def rows(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=8, max_size=30)


@few_examples
@given(rows(keys, flags), rows(keys, keys, times), st.integers(2, 8))
def test_merging_overlapping_batches_matches_full_aggregation(
    spark, risk, reports, split_index
):
    for aggregate, feed, records in [
        (highest_risk, RISK, risk),
        (latest_labels, FRAUD, reports),
    ]:
        first_df, second_df, full_df = (
            aggregate(make_df(spark, feed.schema, batch))
            for batch in (records[:split_index], records[split_index - 2 :], records)
        )
        assert_rows(aggregate(second_df.unionByName(first_df)), to_sorted_rows(full_df))


@few_examples
@given(
    rows(keys, keys, keys),
    rows(keys, times),
    rows(keys, flags),
    rows(keys, keys, times),
)
def test_consolidate_returns_each_payment_once_with_valid_flags(
    spark, ids, accounts, risk, reports
):
    payment_rows = [
        make_payment(seq, src, dest, payment_id=key)
        for seq, (key, src, dest) in enumerate(ids)
    ]
    payments_df = make_df(spark, TABLE_SCHEMAS["payments"], payment_rows)
    account_rows = [(line_no, *account) for line_no, account in enumerate(accounts)]
    unified = consolidate(
        payments_df,
        deduplicate_accounts(
            make_df(spark, f"line_no bigint, {ACCOUNTS.schema}", account_rows)
        ),
        highest_risk(make_df(spark, RISK.schema, risk)),
        latest_labels(make_df(spark, FRAUD.schema, reports)),
    ).toArrow()
    assert_rows(unified.select(payments_df.columns), to_sorted_rows(payments_df))
    for row in unified.to_pylist():
        assert {row["src_risk_flag"], row["dest_risk_flag"]} <= {0, 1, 2}
        assert row["fraud_flag"] == any(
            key and key == row["payment_id"] for key, _, _ in reports
        )

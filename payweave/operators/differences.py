"""Find the payments that two versions of the lookups would enrich differently."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif

from payweave.concurrency import run_concurrently
from payweave.functions.parsing import CLEAN
from payweave.operators.enrich import attach_context
from payweave.operators.lookups import report_sort_key
from payweave.storage.scratch import materialize


class LookupVersion(NamedTuple):
    """One version of the lookups, as ``party_context`` and ``latest_labels`` give them."""

    parties: DataFrame
    labels: DataFrame


def mark_differences(
    payments: DataFrame, old: LookupVersion, new: LookupVersion
) -> DataFrame:
    """Say for each payment whether the two versions give it different values.

    Adds ``opening_differs``, ``risk_differs`` and ``label_differs``. The lookups are compared
    first, so that the payments are joined only to the keys that differ.
    """
    parties = _find_changed_keys(
        old.parties,
        new.parties,
        "account_id",
        opening_differs=col("opening_date"),
        risk_differs=nullif("risk_flag", lit(CLEAN)),
    )
    labels = _find_changed_keys(
        old.labels, new.labels, "payment_id", label_differs=report_sort_key()
    )
    # Once written they have a known size, so a few changes are broadcast and shuffle no payment.
    parties, labels = run_concurrently(
        payments.sparkSession,
        partial(materialize, parties),
        partial(materialize, labels),
    )
    return attach_context(payments, parties, labels, few_parties=True).select(
        *payments.columns,
        expr(
            "(src_opening_differs OR dest_opening_differs) IS TRUE AS opening_differs"
        ),
        expr("(src_risk_differs OR dest_risk_differs) IS TRUE AS risk_differs"),
        expr("label_differs IS TRUE AS label_differs"),
    )


def affected_payments(
    payments: DataFrame, old: LookupVersion, new: LookupVersion
) -> DataFrame:
    """The payments, unchanged, that the two versions give different values."""
    marked = mark_differences(payments, old, new)
    return marked.filter("opening_differs OR risk_differs OR label_differs").select(
        payments.columns
    )


def _find_changed_keys(
    old: DataFrame, new: DataFrame, key: str, **values: Column
) -> DataFrame:
    """The keys with a value that differs, and a flag per value; an absent key has nulls."""
    before, after = (
        side.select(
            key, *(value.alias(f"{age}_{name}") for name, value in values.items())
        )
        for age, side in (("old", old), ("new", new))
    )
    flags = [f"NOT old_{name} <=> new_{name} AS {name}" for name in values]
    return (
        before.join(after, key, "full")
        .selectExpr(key, *flags)
        .filter(" OR ".join(values))
    )

"""Enrich payments with account, risk and fraud context."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from payweave.feeds import (
    CONTEXT_COLUMNS,
    ROLES,
    STRING_TYPE,
    TIMESTAMP_TYPE,
    UNIFIED_COLUMNS,
    MissingFeedError,
)
from payweave.functions.parsing import CLEAN
from payweave.operators.hot_keys import join_lookups
from payweave.operators.joins import is_small, union_all
from payweave.storage.scratch import materialize


def consolidate(
    payments: DataFrame,
    accounts: DataFrame | None,
    risk: DataFrame | None,
    labels: DataFrame | None,
    allow_absent: bool = False,
) -> DataFrame:
    """Add the seven context columns to every payment without dropping or duplicating rows.

    Each lookup must have one row per key, as returned by ``operators.lookups``. A ``None`` lookup
    raises ``MissingFeedError`` unless ``allow_absent`` is set, in which case its columns get their
    default values.
    """
    lookups = {"accounts": accounts, "risk": risk, "fraud": labels}
    missing_feeds = [name for name, lookup in lookups.items() if lookup is None]
    if missing_feeds and not allow_absent:
        raise MissingFeedError(
            f"cannot consolidate without these feeds: {', '.join(missing_feeds)}"
        )

    parties = build_party_context(accounts, risk)
    if risk_only := accounts is None and risk is not None:
        # Unmatched accounts default to clean, so only the few flagged accounts need to be joined.
        parties = parties.filter(col("risk_flag") != CLEAN)
    elif parties is not None and not is_small(parties):
        # Materialize so the lookup is aggregated once for both roles and has a known size.
        parties = materialize(parties)
    enriched = attach_context(payments, parties, labels, few_parties=risk_only)
    if missing_feeds:
        enriched = _with_default_context(enriched)
    return enriched.select(*payments.columns, *CONTEXT_COLUMNS)


def build_party_context(
    accounts: DataFrame | None, risk: DataFrame | None
) -> DataFrame | None:
    """Merge both lookups into one row per account, so each party needs only one join."""
    if accounts is None or risk is None:
        return risk if accounts is None else accounts
    return (
        union_all([accounts, risk])
        .groupBy("account_id")
        .agg(
            F.max("opening_date").alias("opening_date"),
            F.max("risk_flag").alias("risk_flag"),
        )
    )


def attach_context(
    payments: DataFrame,
    parties: DataFrame | None,
    labels: DataFrame | None,
    roles: Sequence[str] = ROLES,
    few_parties: bool = False,
) -> DataFrame:
    """Left-join an account lookup, with columns prefixed by role, and a label table to payments.

    Unmatched parties get nulls and a clean ``risk_flag``. A false ``fraud_flag`` means the payment
    has not been reported yet.

    Labels use a sparse join, which shuffles only the payments that may match. Set ``few_parties``
    to do the same for an account lookup that covers few accounts.
    """
    lookups = {
        f"{role}_account_id": parties.toDF(
            *(f"{role}_{name}" for name in parties.columns)
        )
        for role in (() if parties is None else roles)
    }
    if labels is not None:
        lookups["payment_id"] = labels
    lookup_columns = {name for lookup in lookups.values() for name in lookup.columns}
    defaults = {f"{role}_risk_flag": CLEAN for role in ROLES} | {"fraud_flag": False}
    sparse_keys = list(lookups) if few_parties else ["payment_id"]
    return join_lookups(payments, lookups, sparse=sparse_keys).withColumns(
        {
            name: coalesce(name, lit(value))
            for name, value in defaults.items()
            if name in lookup_columns
        }
    )


def attach_party(payments: DataFrame, lookup: DataFrame, role: str) -> DataFrame:
    """Apply ``attach_context`` for a single role, without labels."""
    return attach_context(payments, lookup, None, [role])


def attach_parties(payments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Apply ``attach_context`` for payer and payee, without labels."""
    return attach_context(payments, lookup, None)


def attach_labels(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply ``attach_context`` for labels only."""
    return attach_context(payments, None, labels)


def select_unified_columns(enriched: DataFrame, *leading_columns: str) -> DataFrame:
    """Select any ``leading_columns``, then the 13 unified table columns in schema order."""
    return enriched.select(*leading_columns, *UNIFIED_COLUMNS)


def explode_by_party(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each payment into one row per ``role``, with ``account_id`` and ``counterparty_id``."""
    return payments.selectExpr(
        """stack(2, 'src', src_account_id, dest_account_id, 'dest', dest_account_id, src_account_id)
           AS (role, account_id, counterparty_id)""",
        *extra_columns,
    )


def _with_default_context(enriched: DataFrame) -> DataFrame:
    null_timestamp = lit(None).cast(TIMESTAMP_TYPE)
    defaults = {
        **{f"{role}_opening_date": null_timestamp for role in ROLES},
        **{f"{role}_risk_flag": lit(CLEAN) for role in ROLES},
        "fraud_flag": lit(False),
        "fraud_type": lit(None).cast(STRING_TYPE),
        "fraud_reported_date": null_timestamp,
    }
    return enriched.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in enriched.columns
        }
    )

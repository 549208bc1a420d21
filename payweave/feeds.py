"""Schemas of the four input feeds and of the unified table built from them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

STRING_TYPE = "string"
DOUBLE_TYPE = "double"
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class Feed:
    """An input feed definition: its file name and its required columns with their types."""

    name: str
    file_stem: str
    columns: Mapping[str, str]

    @property
    def file_name(self) -> str:
        return f"{self.file_stem}.csv"

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


# File names and required columns (in standard order), as agreed with the upstream providers.
PAYMENTS = Feed(
    "payments",
    "payment_transactions",
    {
        "payment_id": STRING_TYPE,
        "src_account_id": STRING_TYPE,
        "dest_account_id": STRING_TYPE,
        "payment_reference": STRING_TYPE,
        "amount": DOUBLE_TYPE,
        "timestamp": TIMESTAMP_TYPE,
    },
)
ACCOUNTS = Feed(
    "accounts",
    "account_details",
    {"account_id": STRING_TYPE, "opening_date": TIMESTAMP_TYPE},
)
RISK = Feed(
    "risk", "external_risk_feed", {"account_id": STRING_TYPE, "risk_flag": STRING_TYPE}
)
FRAUD = Feed(
    "fraud",
    "historical_fraud_cases",
    {
        "payment_id": STRING_TYPE,
        "fraud_type": STRING_TYPE,
        "fraud_reported_date": TIMESTAMP_TYPE,
    },
)
RISK_BATCH_PREFIX = "risk_feed_batch_"

FEEDS = (PAYMENTS, ACCOUNTS, RISK, FRAUD)
COLUMN_TYPES = {name: dtype for feed in FEEDS for name, dtype in feed.columns.items()}

# Column name prefixes for the two parties to a payment: payer and payee.
ROLES = ("src", "dest")

# Columns of the unified table, in the order that downstream consumers expect.
CONTEXT_COLUMNS = {
    "src_opening_date": TIMESTAMP_TYPE,
    "dest_opening_date": TIMESTAMP_TYPE,
    "src_risk_flag": "int",
    "dest_risk_flag": "int",
    "fraud_flag": "boolean",
    "fraud_type": STRING_TYPE,
    "fraud_reported_date": TIMESTAMP_TYPE,
}
CONTEXT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CONTEXT_COLUMNS.items())
UNIFIED_COLUMNS = (*PAYMENTS.columns, *CONTEXT_COLUMNS)
UNIFIED_SCHEMA = f"{PAYMENTS.schema}, {CONTEXT_SCHEMA}"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class MissingFeedError(ValueError):
    """Raised when a consolidation run is missing a required feed."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing.

    Matching is case-sensitive. Column order and extra columns are ignored.
    """
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def parse_feed_settings(entries: Iterable[str]) -> dict[str, str]:
    """Parse ``FEED=VALUE`` entries into a dict by feed name; a bare value sets the default."""
    settings = dict(
        entry.split("=", 1) if "=" in entry else ("", entry) for entry in entries
    )
    feed_names = [feed.name for feed in FEEDS]
    if unknown := settings.keys() - {"", *feed_names}:
        raise ValueError(f"unknown feeds: {', '.join(sorted(unknown))}")
    return {
        name: value
        for name in feed_names
        if (value := settings.get(name, settings.get("")))
    }

"""Reporting dates and other defaults shared across jobs."""

from datetime import datetime, timedelta

# End of the reporting period. Fraud reports dated later are not yet used as labels.
LABEL_CUTOFF = datetime(2025, 7, 1)

# Expected lag between a payment and its fraud report.
MIN_LAG_DAYS, MAX_LAG_DAYS = 30, 60

# A payment with no fraud report after this period is assumed to be legitimate.
LABEL_MATURITY = timedelta(days=MAX_LAG_DAYS)

# Payments should reach the serving table within this time.
FRESHNESS_MINUTES = 15
FRESHNESS_SLA = timedelta(minutes=FRESHNESS_MINUTES)

PREVIEW_ROWS = 5

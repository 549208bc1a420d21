"""Detect drift from the payment distribution that models and limits were tuned on."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    first,
    lit,
    log,
    zip_with,
)

from payweave.functions.measures import finite, row_count
from payweave.functions.times import month_start
from payweave.operators.joins import filter_not_null
from payweave.operators.running import exact_quantiles
from payweave.sources.tables import RawTables

NUM_BINS = 10


def amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of amounts against the first month.

    Bins are the first month's deciles. Add-one smoothing keeps the PSI finite when a bin is empty.
    """
    payments = RawTables(spark, tables_dir).payments.select(
        month_start("timestamp").alias("month_start"),
        finite(col("amount")).alias("amount"),
    )
    payments = filter_not_null(payments, "month_start", "amount")
    amount_bin = sum(
        ((col("amount") > edge).cast("int") for edge in _cuts(payments)), lit(0)
    )

    bin_shares = [
        ((count_if(col("bin") == index) + 1) / (row_count() + NUM_BINS))
        for index in range(NUM_BINS)
    ]
    monthly_shares = (
        payments.withColumn("bin", amount_bin)
        .groupBy("month_start")
        .agg(row_count().alias("payment_count"), array(*bin_shares).alias("shares"))
        .withColumn("baseline", first("shares").over(Window.orderBy("month_start")))
    )
    psi_terms = zip_with("shares", "baseline", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return monthly_shares.select("month_start", "payment_count", psi.alias("psi"))


def _cuts(payments: DataFrame) -> list[float]:
    """Return the nine deciles of the first month's amounts, or an empty list for empty input."""
    first_month = payments.agg(F.min("month_start")).scalar()
    probabilities = {
        f"cut_{index}": Fraction(index, NUM_BINS) for index in range(1, NUM_BINS)
    }
    baseline = payments.filter(col("month_start") == first_month)
    deciles = exact_quantiles(
        baseline, ["month_start"], "amount", **probabilities
    ).first()
    return [deciles[name] for name in probabilities] if deciles else []

"""Segment accounts into peer groups with k-means clustering."""

import math
import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, least, lit, log1p, var_pop, when

from payweave.functions.measures import finite_positive_or_null, total
from payweave.operators.enrich import explode_by_party
from payweave.operators.joins import filter_not_null
from payweave.sources.tables import RawTables
from payweave.storage.scratch import materialize_observed

_MEASURES = ("sent_count", "received_count", "sent_amount", "received_amount")

# K-means stops when no centroid moves by more than this fraction of the overall standard deviation.
_CONVERGENCE_TOLERANCE = 0.005


def account_segments(
    spark: SparkSession, tables_dir: str, segments: int = 8
) -> DataFrame:
    """Cluster accounts by the log-scaled count and total amount of payments sent and received."""
    parties = filter_not_null(
        explode_by_party(RawTables(spark, tables_dir).payments, "amount"), "account_id"
    )
    is_sender = col("role") == "src"
    amount = finite_positive_or_null(col("amount"))
    feature_columns = [
        log1p(least(measure, lit(sys.float_info.max))) for measure in _MEASURES
    ]
    accounts, metrics = materialize_observed(
        parties.groupBy("account_id").agg(
            count_if(is_sender).alias("sent_count"),
            count_if(~is_sender).alias("received_count"),
            total(when(is_sender, amount)).alias("sent_amount"),
            total(when(~is_sender, amount)).alias("received_amount"),
        ),
        sum(map(var_pop, feature_columns)).alias("variance"),
    )
    if not metrics["variance"]:
        return accounts.withColumn("segment", lit(0))

    account_features = accounts.withColumn(
        "features", array_to_vector(array(*feature_columns))
    )
    kmeans = KMeans(
        k=segments,
        predictionCol="segment",
        tol=_CONVERGENCE_TOLERANCE * math.sqrt(metrics["variance"]),
        maxIter=100,
        seed=0,
        # The block solver fails when there are fewer distinct points than segments.
        solver="row",
    )
    return kmeans.fit(account_features).transform(account_features).drop("features")

"""Customer segmentation by recency, order count and revenue (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import to_amount
from ordermill.models.artifacts import save_and_reload, with_features
from ordermill.operators.summaries import customer_totals
from ordermill.scratch import materialize_and_count
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop


def segment_customers(
    shop: Shop, today: date, num_segments: int, store: FolderStore
) -> DataFrame:
    """Assign each buyer a ``segment`` using k-means on log-transformed, standardised RFM features.

    The log transform prevents a few very large accounts from forming their own clusters.
    """
    recency = F.greatest(F.datediff(F.lit(today), F.max("order_date")), F.lit(0))
    buyers = customer_totals(shop, recency_days=recency).select(
        "customer_id",
        "recency_days",
        "total_orders",
        to_amount("cents").alias("total_revenue"),
    )
    buyers, buyer_count = materialize_and_count(buyers, "buyers")
    if not buyer_count:
        return buyers.withColumn("segment", F.lit(0))

    revenue = F.greatest("total_revenue", F.lit(0.0))
    features_df = with_features(
        buyers,
        [F.log1p("recency_days"), F.log("total_orders"), F.log1p(revenue)],
        "measures",
    )
    stages = [
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct buyers than segments.
        KMeans(
            k=num_segments,
            predictionCol="segment",
            solver="row",
            seed=1,
            maxIter=30,
            tol=0.02,
        ),
    ]
    model = save_and_reload(
        Pipeline(stages=stages).fit(features_df), store, "customer_segments"
    )
    return model.transform(features_df).select(*buyers.columns, "segment")

"""K-means clustering of stocks by volatility and traded value."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.returns import with_returns
from tickerloom.session import materialize
from tickerloom.sources.tables import read_table

NUM_KMEANS_RUNS = 5


def compute_risk_metrics(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute the mean absolute return and mean traded value per symbol.

    Only symbols with at least `min_returns` returns and positive values for both metrics are included.
    """
    return (
        with_returns(prices)
        .groupBy("symbol")
        .agg(
            F.count("daily_return").alias("returns"),
            F.expr("avg(abs(daily_return)) AS mean_move"),
            F.expr(
                "avg(close_price * volume) FILTER (WHERE volume > 0) AS mean_traded_value"
            ),
        )
        .where(f"returns >= {min_returns} AND mean_move > 0 AND mean_traded_value > 0")
        .drop("returns")
    )


def with_cluster(metrics: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a k-means `cluster` column. Both metrics span orders of magnitude, so they are log-scaled and standardised.

    If a poor initialisation leaves a cluster empty, the fit is retried with another seed.
    """
    features = materialize(
        metrics.withColumn(
            "logs", F.expr("array(ln(mean_move), ln(mean_traded_value))")
        )
    )
    num_clusters = features.select("logs").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return features.drop("logs").withColumn("cluster", F.lit(0))
    features = features.withColumn("logs", array_to_vector("logs"))
    features = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    for seed in range(NUM_KMEANS_RUNS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=200, tol=1e-3
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features).selectExpr(
        *metrics.columns, "prediction AS cluster"
    )


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's mean absolute return, mean traded value and assignment to one of five clusters."""
    return with_cluster(
        compute_risk_metrics(read_table(spark, data_dir, "stock_prices"))
    )

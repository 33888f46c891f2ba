"""Customer segmentation using clustering instead of fixed score bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from salesloom.functions.dates import date_literal
from salesloom.plans.revenue import order_totals
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, open_star

# K-means converges when no centroid moves more than this many standard deviations.
TOLERANCE = 0.02


def rfm_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with orders using k-means on recency, frequency and monetary value.

    The features are log-transformed and standardized so that neither bulk buyers nor differences
    in units dominate the clustering. Cluster ids are arbitrary.
    """
    star = open_star(spark, source)
    customers = materialized(
        order_totals(star)
        .groupBy("customer_id")
        .agg(
            datediff(date_literal(star.latest_order_date), F.max("order_date")).alias(
                "recency"
            ),
            count("*").alias("frequency"),
            zeroifnull(F.sum("net")).alias("monetary"),
        )
        .join(star.customers.select("customer_id"), "customer_id")
    )
    if customers.isEmpty():
        return customers.withColumn("cluster", lit(0))
    spend = greatest("monetary", lit(0))
    log_features = array_to_vector(
        array(log1p("recency"), log("frequency"), log1p(spend))
    )
    features_df = customers.withColumn("logs", log_features)
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=clusters, seed=seed, tol=TOLERANCE, solver="row", predictionCol="cluster"
    )
    return (
        kmeans.fit(scaled_df).transform(scaled_df).select(*customers.columns, "cluster")
    )

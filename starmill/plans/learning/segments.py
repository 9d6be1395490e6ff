"""RFM (recency, frequency, monetary) segmentation of loyalty members."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starmill.functions.money import TOTAL
from starmill.retail.members import member_activity
from starmill.retail.tables import read_table

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("recency_days", "frequency", "monetary")
MAX_ITERATIONS = 50
# Convergence threshold: k-means stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def customer_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster members into five segments using k-means on log-transformed, standardised RFM features.

    Segments are numbered in ascending order of spend so that labels are comparable across runs.
    """
    members = member_activity(read_table(spark, data_dir, "raw_sales"))
    members = members.withColumn("monetary", greatest("monetary", lit(0).cast(TOTAL)))
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    member_count, *stats = members.agg(
        count("*"), *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if not member_count:
        return members.withColumn("segment", lit(0))

    standardised = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    member_features = members.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    # Use the row solver: the block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=NUM_SEGMENTS, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    ).fit(member_features)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda i: centroids[i][FEATURE_COLUMNS.index("monetary")],
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(member_features).select(
        *members.columns, segment.cast("int").alias("segment")
    )

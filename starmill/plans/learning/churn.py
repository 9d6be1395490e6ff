"""Churn prediction for loyalty members."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from starmill.functions.conditions import all_not_null
from starmill.retail.sales import is_member, sale_date
from starmill.retail.tables import read_table
from starmill.sources.scratch import materialize

CUTOFF_DATE = date(2025, 10, 1)
HORIZON_DAYS = 90
REGULARISATION = 0.001


def customer_churn_scores(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Return each member's probability of making no purchase in the 90 days from the cutoff, with the actual outcome.

    Trains a logistic regression on a snapshot taken 90 days before the cutoff, whose labels are known by the cutoff.
    This prevents data leakage from later sales.
    """
    purchase_days = (
        read_table(spark, data_dir, "raw_sales")
        .filter(is_member() & all_not_null("order_datetime"))
        .select("customer_id", sale_date())
        .distinct()
    )
    training_cut_off = cut_off - timedelta(days=HORIZON_DAYS)
    snapshots = _with_features(
        materialize(
            _build_labeled_snapshots(purchase_days, [training_cut_off, cut_off])
        )
    )
    training_set = snapshots.filter(col("cut_off") == training_cut_off)
    scoring_set = snapshots.filter(col("cut_off") == cut_off)

    num_examples, num_churned = training_set.agg(
        count("*"), count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        model_columns = {
            "features": array_to_vector(col("features")),
            "label": col("churned").cast("double"),
        }
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(
            training_set.withColumns(model_columns)
        )
        # Send only the coefficients to the executors. The model summary references the session, which cannot be
        # serialized once any of its queries has used observe().
        terms = (
            col("features")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        risk = 1 / (1 + exp(-(sum(terms) + model.intercept)))
    else:
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        risk = lit((num_churned + 1) / (num_examples + 2))
    return scoring_set.select(
        "customer_id", "recency_days", "frequency", "churned", risk.alias("churn_risk")
    )


def _build_labeled_snapshots(
    purchase_days: DataFrame, cut_offs: list[date]
) -> DataFrame:
    """Compute purchase history metrics and the churn label for each cutoff and member with a purchase before it."""
    age_days = datediff("cut_off", "sale_date")
    return (
        purchase_days.withColumn("cut_off", explode(lit(cut_offs)))
        .groupBy("cut_off", "customer_id")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(age_days > 0).alias("frequency"),
            count_if(age_days.between(1, HORIZON_DAYS)).alias("recent_frequency"),
            (~bool_or(age_days.between(1 - HORIZON_DAYS, 0))).alias("churned"),
        )
        .filter(col("frequency") > 0)
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    # Inactivity is a stronger signal for frequent buyers, so scale recency by the member's own visit rate.
    missed_visits = col("recency_days") * col("frequency") / col("tenure_days")
    feature_columns = [
        "recency_days",
        "tenure_days",
        "frequency",
        "recent_frequency",
        missed_visits,
    ]
    return snapshots.withColumn("features", array(*map(log1p, feature_columns)))

"""Repeat purchase prediction and customer segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_double
from tillhouse.models.stored import save_model
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import create_literal_df, union_all
from tillhouse.plans.analysis.customers import customer_totals
from tillhouse.session import materialize, run_concurrently
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Warehouse

# A sale with more customers than this is a bulk booking, whose timestamp is a weak signal for any one customer.
MAX_BUYERS = 10
BEHAVIOUR_FEATURES = (
    "log_sales",
    "log_recent_sales",
    "log_days_silent",
    "log_days_known",
    "log_missed_sales",
)
KMEANS_STARTS = 3


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2022,
    training_years: int = 3,
) -> DataFrame:
    """Predict the probability that each existing customer buys in `year` and write it to `repeat_purchase`.

    Training examples come from the preceding `training_years`: each customer's features as of 1 January, computed over
    their full history, labelled by whether they bought during that year. The ROC AUC for `year` is saved alongside
    that of a recency-only baseline.
    """
    star = StarSchema.open(spark, data_dir)
    sales = materialize(
        star.lines_with("user_uuid", "date_uuid")
        .select("user_uuid", "date_uuid")
        .distinct()
    )
    sale_times = star.sales().join(
        sales.groupBy("date_uuid").agg(F.count("*").alias("buyers")), "date_uuid"
    )
    dated_sales = skew_join(sales, sale_times, "date_uuid", spread_by="user_uuid")
    features = materialize(
        build_customer_features(dated_sales, range(year - training_years, year + 1))
    )
    model = _fit_repeat_model(features.filter(F.col("year") < year))

    scored = materialize(
        model.transform(features.filter(F.col("year") == year)).select(
            *features.columns, vector_to_array("probability")[1].alias("probability")
        )
    )
    aucs = [
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scored.withColumn("score", score)
        )
        for score in (F.col("probability"), -F.col("log_days_silent"))
    ]
    warehouse = Warehouse(spark, output_dir)
    save_model(
        warehouse,
        "repeat_purchase",
        model,
        create_literal_df(spark, [aucs], "auc double, baseline_auc double"),
    )
    predictions = scored.select(
        "user_uuid", "earlier_sales", "bought_again", "probability"
    )
    return warehouse.replace("repeat_purchase", predictions)


def build_customer_features(sales: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build each customer's `BEHAVIOUR_FEATURES` at the start of each year after their first sale, with its label.

    Bulk bookings count as sales, but determine recency and tenure only for customers with no other earlier sales.
    They never produce a positive training label.
    """
    days_before = F.datediff(
        F.make_date("year", F.lit(1), F.lit(1)), F.col("sold_at").cast("date")
    )
    days_ago = F.when(days_before > 0, days_before)
    is_individual = F.col("buyers") <= MAX_BUYERS
    in_year = F.year("sold_at") == F.col("year")
    individual_days_ago = F.when(is_individual, days_ago)
    customer_stats = (
        sales.withColumn("year", F.explode(F.lit(list(years))))
        .groupBy("user_uuid", "year")
        .agg(
            F.count(days_ago).alias("earlier_sales"),
            F.count_if(individual_days_ago <= 365).alias("recent_sales"),
            F.coalesce(F.min(individual_days_ago), F.min(days_ago)).alias(
                "days_silent"
            ),
            F.coalesce(F.max(individual_days_ago), F.max(days_ago)).alias("days_known"),
            F.max(in_year).alias("bought_again"),
            F.max(in_year & is_individual).cast("double").alias("label"),
        )
        .filter(F.col("earlier_sales") > 0)
    )
    # Inactivity is a stronger signal for frequent buyers, so estimate the sales missed at their historical rate.
    missed_sales = (
        F.col("days_silent")
        * F.col("earlier_sales")
        / (F.col("days_known") - F.col("days_silent") + 365)
    )
    raw_features = (
        "earlier_sales",
        "recent_sales",
        "days_silent",
        "days_known",
        missed_sales,
    )
    log_features = {
        name: F.log1p(feature)
        for name, feature in zip(BEHAVIOUR_FEATURES, raw_features)
    }
    return customer_stats.withColumns(log_features)


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 5,
    today: date = date(2023, 1, 1),
) -> DataFrame:
    """Cluster customers on log recency, frequency and monetary value (RFM) and write them to `customer_segments`.

    Segments are numbered in ascending order of value. `segment_centres` holds each segment's size and mean features.
    """
    rfm_columns = ("recency_days", "sale_count", "total_sales")
    customers = materialize(
        customer_totals(StarSchema.open(spark, data_dir)).select(
            "user_uuid",
            F.datediff(F.lit(today), "last_sale").alias("recency_days"),
            "sale_count",
            as_double("total_sales"),
        )
    )
    log_features = {name: F.log1p(F.greatest(name, F.lit(0))) for name in rfm_columns}
    stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features.values())
    ).first()
    standardised = [
        (col - (mean or 0.0)) / (std or 1.0)
        for col, (mean, std) in zip(log_features.values(), stats)
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*standardised)))

    warehouse = Warehouse(spark, output_dir)
    segmented = _with_segments(features, segments).select(*customers.columns, "segment")
    staged_segments = warehouse.stage("customer_segments", segmented)
    centres = (
        warehouse.scan(staged_segments)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            *(F.avg(col).alias(f"log_{name}") for name, col in log_features.items()),
        )
    )
    warehouse.commit(staged_segments, warehouse.stage("segment_centres", centres))
    return warehouse.read("customer_segments")


def _fit_repeat_model(train_df: DataFrame) -> PipelineModel:
    # Add one example of each class with near-zero weight, so the fit is well defined even with little or no history.
    prior = create_literal_df(
        train_df.sparkSession, [(0.0, 1e-3), (1.0, 1e-3)], "label double, weight double"
    )
    examples = union_all(
        [
            train_df.select(*BEHAVIOUR_FEATURES, "label", F.lit(1.0).alias("weight")),
            prior,
        ]
    ).fillna(0.0)
    stages = [
        VectorAssembler(inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"),
        LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(examples)


def _with_segments(features: DataFrame, segments: int) -> DataFrame:
    """Add `segment` from the lowest-cost k-means run, numbering clusters by the last feature of their centres."""
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    models = run_concurrently(
        features.sparkSession,
        lambda seed: KMeans(k=segments, seed=seed, tol=1e-2).fit(features),
        range(KMEANS_STARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = best_model.clusterCenters()
    clusters_by_value = sorted(
        range(len(centres)), key=lambda cluster: centres[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_value), F.col("prediction")) - 1
    return best_model.transform(features).withColumn("segment", segment.cast("int"))

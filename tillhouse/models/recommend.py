"""Item-to-item recommendations based on consecutive first-time purchases.

Each purchase is paired only with the next in its customer's history, so the cost is linear in the number of purchases,
and no step collects a long history or all buyers of a product in one task. To keep the many intermediate rows small,
customers are identified by a numeric surrogate key and products by their popularity rank (`place`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import unpack_key
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import OrderedSpans
from tillhouse.session import materialize, run_concurrently
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.tables import PRODUCTS

# Smoothing term added to a product's buyer count, to shrink the neighbour scores of rarely bought products.
PRIOR_BUYERS = 20
# Number of candidates that a task can aggregate in memory without spilling.
CANDIDATES_PER_TASK = 500_000
# Candidates for customers who own more products than this are distributed across tasks to avoid skew.
LONG_HISTORY_THRESHOLD = 2_000


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2022,
    count: int = 10,
    confidence: float = 0.01,
) -> DataFrame:
    """Recommend `count` products that each customer had not bought before `year`, and write them to `recommendations`.

    One product is a neighbour of another if at least a `confidence` share of the latter's buyers bought the two
    consecutively; weaker associations are treated as noise. Short lists are filled with the most popular products.
    `recommendations_quality` compares the hits (recommendations bought in `year`) with a popularity-only baseline.
    """
    star = StarSchema.open(spark, data_dir).packed()
    grouped_lines = star.dated(star.lines_with("user_uuid")).groupBy(
        "user_uuid", "product_code"
    )
    purchases = materialize(
        star.attach(
            grouped_lines.agg(F.min("sold_at").alias("sold_at")), star.keys(PRODUCTS)
        )
    )
    train_df = purchases.filter(F.year("sold_at") < year)
    popularity_df, customers_df = run_concurrently(
        spark,
        lambda build_index: materialize(build_index(train_df)),
        [popularity_chart, _index_customers],
    )

    def add_surrogate_keys(df: DataFrame) -> DataFrame:
        with_rank_df = skew_join(
            df, popularity_df.drop("buyers"), "product_code", spread_by="user_uuid"
        )
        return skew_join(
            with_rank_df, customers_df, "user_uuid", spread_by="place", keys_like=df
        )

    histories = OrderedSpans.by_ranges(
        add_surrogate_keys(train_df).select("customer", "sold_at", "place", "owned"),
        ["sold_at", "place"],
        within=["customer"],
    )
    model_dfs = [
        compute_product_neighbours(histories, popularity_df, confidence),
        recommend_most_popular(histories.rows, customers_df, count),
    ]
    neighbours_df, baseline_df = run_concurrently(spark, materialize, model_dfs)
    top_k_df = materialize(
        recommend_from_neighbours(histories.rows, neighbours_df, baseline_df, count)
    )

    with_natural_keys_df = skew_join(
        top_k_df, popularity_df.drop("buyers"), "place", spread_by="customer"
    ).join(customers_df, "customer")
    recommendations_df = with_natural_keys_df.select(
        unpack_key(F.col("user_uuid")).alias("user_uuid"),
        "recommendation_rank",
        "product_code",
    )
    metrics_df = _compute_hits(
        top_k_df,
        baseline_df,
        add_surrogate_keys(purchases.filter(F.year("sold_at") == year)),
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_all(
        {"recommendations": recommendations_df, "recommendations_quality": metrics_df}
    )
    return warehouse.read("recommendations")


def popularity_chart(purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count (`buyers`) and 1-based popularity rank (`place`)."""
    counts_df = purchases.groupBy("product_code").agg(F.count("*").alias("buyers"))
    ordered_spans = OrderedSpans.by_ranges(
        counts_df.withColumn("descent", -F.col("buyers")), ["descent", "product_code"]
    )
    return ordered_spans.with_running_sums(place=F.lit(1)).rows.drop("descent")


def compute_product_neighbours(
    histories: OrderedSpans, popularity_df: DataFrame, confidence: float
) -> DataFrame:
    """For each product (`place`), list the products that enough of its buyers bought immediately before or after it.

    The score is that share of buyers, stored as integer millionths so that sums are exact. A purchase has at most two
    neighbours, so a product's shares sum to less than 2 and its list is shorter than 2 / `confidence` at any scale.
    """
    transitions_df = histories.with_next("next", ["place"]).rows.filter(
        F.isnotnull("next")
    )
    symmetric_pairs = F.stack(
        F.lit(2), "place", "next.place", "next.place", "place"
    ).alias("place", "other")
    share = F.col("count") / (F.col("buyers") + PRIOR_BUYERS)
    score = F.ceil(1e6 * share)
    return (
        skew_join(
            transitions_df.select(symmetric_pairs).groupBy("place", "other").count(),
            popularity_df,
            "place",
            keys_like=histories.rows,
        )
        .filter(share >= confidence)
        .groupBy("place")
        .agg(
            F.collect_list(
                F.struct(F.col("other").alias("place"), score.alias("score"))
            ).alias("neighbours")
        )
    )


def recommend_most_popular(
    owned_df: DataFrame, customers_df: DataFrame, count: int
) -> DataFrame:
    """Return the `count` most popular products that each customer does not own, without a cross join.

    The k-th has popularity rank k plus the number of owned products with fewer than k unowned products ranked above.
    """
    top_owned_df = owned_df.filter(F.col("place") <= F.col("owned") + count).select(
        "customer", "place"
    )
    ranked_df = (
        OrderedSpans.by_ranges(top_owned_df, ["place"], within=["customer"])
        .with_running_sums(nth=F.lit(1))
        .rows
    )
    unowned_above = F.col("place") - F.col("nth")
    top_unowned_ranks = F.array(
        *(k + F.count_if(unowned_above < k) for k in range(1, count + 1))
    )
    return (
        ranked_df.unionByName(
            customers_df.select("customer", "owned"), allowMissingColumns=True
        )
        .groupBy("customer")
        .agg(F.max("owned").alias("owned"), top_unowned_ranks.alias("places"))
        .select("customer", "owned", F.posexplode("places").alias("index", "place"))
        .select(
            "customer",
            "owned",
            (F.col("index") + 1).alias("recommendation_rank"),
            "place",
        )
    )


def recommend_from_neighbours(
    owned_df: DataFrame, neighbours_df: DataFrame, popular_df: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` unowned products, ranked by total neighbour score and then popularity.

    Candidates far outnumber purchases, so they are shuffled by customer as two arrays per purchase. They are exploded
    only in the task that aggregates and ranks them, and the partition count scales with the number of candidates.
    """
    # Sort by score so that equal values are adjacent and compress well.
    sorted_neighbours = F.sort_array(
        F.transform(
            "neighbours", lambda neighbour: F.struct(neighbour.score, neighbour.place)
        )
    )
    neighbour_arrays_df = neighbours_df.select(
        "place",
        sorted_neighbours.cast("array<struct<score:int,place:int>>").alias("offers"),
    ).select(
        "place",
        F.col("offers.place").alias("places"),
        F.col("offers.score").alias("scores"),
    )
    # Popular products are fallback candidates with a score of zero. A null score excludes an already owned product.
    product_array = F.array(F.col("place").cast("int"))
    null_score_array = F.array(F.lit(None).cast("int"))
    neighbour_candidates_df = skew_join(
        owned_df, neighbour_arrays_df, "place", "left", spread_by="customer"
    ).select(
        "customer",
        "owned",
        F.coalesce(F.concat(product_array, "places"), product_array).alias("place"),
        F.coalesce(F.concat(null_score_array, "scores"), null_score_array).alias(
            "score"
        ),
    )
    candidates_df = neighbour_candidates_df.union(
        popular_df.select("customer", "owned", product_array, F.array(F.lit(0)))
    )

    sizes_df = (
        owned_df.groupBy("place")
        .count()
        .join(
            neighbours_df.select("place", F.size("neighbours").alias("size")), "place"
        )
    )
    num_candidates = (
        (sizes_df.agg(F.sum(F.col("count") * F.col("size"))).first()[0] or 0)
        + owned_df.count()
        + popular_df.count()
    )
    num_partitions = max(
        owned_df.sparkSession.sparkContext.defaultParallelism,
        num_candidates // CANDIDATES_PER_TASK + 1,
    )
    has_long_history = F.col("owned") > LONG_HISTORY_THRESHOLD
    repartitioned_df = candidates_df.filter(~has_long_history).repartition(
        num_partitions, "customer"
    )
    return _rank_candidates(repartitioned_df, count).union(
        _rank_candidates(candidates_df.filter(has_long_history), count)
    )


def _rank_candidates(candidates_df: DataFrame, count: int) -> DataFrame:
    """Explode, aggregate and rank `place` and `score` arrays. Input partitioned by customer needs no shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("customer").orderBy(F.desc("score"), "place")
    )
    return (
        candidates_df.select("customer", F.inline(F.arrays_zip("place", "score")))
        .groupBy("customer", "place")
        .agg(
            F.sum("score").alias("score"),
            F.every(F.isnotnull("score")).alias("allowed"),
        )
        .filter("allowed")
        .withColumn("recommendation_rank", rank)
        .filter(F.col("recommendation_rank") <= count)
        .select("customer", "recommendation_rank", F.col("place").cast("bigint"))
    )


def _index_customers(purchases: DataFrame) -> DataFrame:
    """Return each customer's product count and surrogate key. The key is nondeterministic, so materialize before use."""
    counts_df = purchases.groupBy("user_uuid").agg(F.count("*").alias("owned"))
    return counts_df.withColumn("customer", F.monotonically_increasing_id())


def _compute_hits(
    recommendations_df: DataFrame, baseline_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    is_model = F.col("is_model")
    return (
        recommendations_df.select("customer", "place", F.lit(True).alias("is_model"))
        .union(baseline_df.select("customer", "place", F.lit(False)))
        .join(holdout_df, ["customer", "place"])
        .agg(
            F.count_if(is_model).alias("hits"),
            F.count_if(~is_model).alias("baseline_hits"),
        )
    )

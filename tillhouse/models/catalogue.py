"""Impute missing catalogue attributes from product names.

Both models are trained on products added before `cutoff` and evaluated on the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.stored import save_model
from tillhouse.operators.rows import create_literal_df, all_not_null
from tillhouse.session import materialize
from tillhouse.sources.landed import read_table
from tillhouse.warehouse.rules import CATEGORIES, PRODUCT_RULES
from tillhouse.warehouse.store import Warehouse

CUTOFF_DATE = date(2010, 1, 1)
# Number of feature hashing buckets, which bounds model size regardless of catalogue size.
NUM_WORD_FEATURES = 2**16
# Range of log prices that fit in a decimal(12,2).
LOG_PRICE_RANGE = (-5.0, 23.0)


def tokenize_product_name() -> Column:
    """Return the distinct lowercase words in `product_name`."""
    name = F.lower(F.coalesce("product_name", F.lit("")))
    return F.array_distinct(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def classify_product_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Predict a category for every row with a product name and write the result to `product_category`.

    Rows rejected for an invalid category are included. The accuracy baseline always predicts the majority class.
    """
    raw = read_table(spark, data_dir, PRODUCT_RULES.source).filter(
        all_not_null("product_name")
    )
    category = F.when(PRODUCT_RULES.filter.keeps(), F.col("category"))
    is_train = category.isNotNull() & (F.col("date_added") < cutoff).eqNullSafe(True)
    products = materialize(
        PRODUCT_RULES.convert(raw).select(
            "row_index",
            category.alias("category"),
            is_train.alias("trained_on"),
            tokenize_product_name().alias("words"),
        )
    )

    # Add each category name as a synthetic example, so every class is present regardless of the training data.
    synthetic_rows = [(name, name.split("-")) for name in CATEGORIES]
    synthetic_examples = create_literal_df(
        spark, synthetic_rows, "category string, words array<string>"
    )
    examples = (
        products.filter("trained_on")
        .select("category", "words")
        .union(synthetic_examples)
    )
    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
            ),
            # Most hash buckets are empty, so add-one smoothing would outweigh the observed word counts.
            NaiveBayes(smoothing=0.02),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=list(CATEGORIES),
            ),
        ]
    ).fit(
        examples.withColumn(
            "label", F.array_position(F.lit(list(CATEGORIES)), F.col("category")) - 1
        )
    )

    warehouse = Warehouse(spark, output_dir)
    columns = ["row_index", "category", "trained_on", "predicted_category"]
    predictions = warehouse.replace(
        "product_category", model.transform(products).select(columns)
    )
    majority_class = examples.agg(F.mode("category", deterministic=True)).first()[0]
    metrics = predictions.filter(all_not_null("category") & ~F.col("trained_on")).agg(
        F.count("*").alias("held_out_rows"),
        F.avg((F.col("category") == F.col("predicted_category")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("category") == majority_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    save_model(warehouse, "product_category", model, metrics)
    return predictions


def with_price_features(products: DataFrame) -> DataFrame:
    """Add the price model's feature columns, derived only from `product_name`, `category` and `weight`."""
    has_weight = (F.col("weight") > 0).eqNullSafe(True)
    return products.withColumns(
        {
            "words": F.array_append(
                tokenize_product_name(), F.concat(F.lit("category:"), "category")
            ),
            "weighed": has_weight.cast("double"),
            "log_weight": F.when(has_weight, F.log("weight")).otherwise(0.0),
        }
    )


def estimate_product_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Estimate each product's price by ridge regression on log price and write the result to `product_price`.

    Estimates can be used to impute unparseable prices, and a large deviation from the listed price suggests a typo.
    The error baseline predicts each category's mean log price. If there are no training rows, all estimates are null.
    """
    price = F.col("product_price")
    columns = ["row_index", "product_price", "trained_on"]
    products = materialize(
        with_price_features(
            PRODUCT_RULES.read(read_table(spark, data_dir, PRODUCT_RULES.source))
        )
        .withColumn(
            "trained_on",
            ((price > 0) & (F.col("date_added") < cutoff)).eqNullSafe(True),
        )
        .select(
            *columns,
            "category",
            "words",
            "weighed",
            "log_weight",
            F.log(price).alias("label"),
        )
    )
    train_df = products.filter("trained_on")
    warehouse = Warehouse(spark, output_dir)
    train_count = train_df.count()
    if not train_count:
        null_estimate = F.lit(None).cast("double").alias("estimated_price")
        return warehouse.replace(
            "product_price", products.select(*columns, null_estimate)
        )

    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="words", outputCol="word_counts", numFeatures=NUM_WORD_FEATURES
            ),
            VectorAssembler(
                inputCols=["word_counts", "weighed", "log_weight"], outputCol="features"
            ),
            # The L2 penalty is equivalent to about two examples per word, so its effect shrinks as the catalogue grows.
            LinearRegression(regParam=2 / train_count, standardization=False),
        ]
    ).fit(train_df)
    min_log_price, max_log_price = map(F.lit, LOG_PRICE_RANGE)
    estimate = F.exp(
        F.least(F.greatest("prediction", min_log_price), max_log_price)
    ).alias("estimated_price")
    scored = model.transform(products)

    category_means = train_df.groupBy("category").agg(F.avg("label").alias("typical"))
    held_out = scored.filter(all_not_null("label") & ~F.col("trained_on")).join(
        category_means, "category", "left"
    )
    metrics = held_out.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("log_error"),
        F.avg(F.abs(F.col("label") - F.col("typical"))).alias("baseline_log_error"),
    )
    save_model(warehouse, "product_price", model, metrics)
    return warehouse.replace("product_price", scored.select(*columns, estimate))

"""Forecast a year of monthly sales per category as trend * seasonality * category share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.rows import union_all
from tillhouse.session import materialize
from tillhouse.warehouse.star import StarSchema
from tillhouse.warehouse.store import Warehouse

# Weight of each year relative to the following year when fitting the trend.
YEARLY_DECAY = 0.95
# A month is an outlier if its absolute sales exceed this multiple of the medians for both its year and calendar month.
OUTLIER_FACTOR = 3


def forecast_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2022
) -> DataFrame:
    """Forecast monthly sales per category for `year` from prior years, and write them to `sales_forecast`.

    Monthly sales for a single category are noisy, so trend and seasonality are fitted across all categories.
    `sales_forecast_quality` compares the absolute error with a baseline that repeats the previous year.
    """
    star = StarSchema.open(spark, data_dir)
    monthly_sales_df = materialize(
        star.priced(star.dated(star.lines), "category")
        .groupBy(
            "category",
            F.year("sold_at").alias("year"),
            F.month("sold_at").alias("month"),
        )
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("sales"))
    )

    def sum_sales_for_year(sales_year: int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("year") == sales_year, F.col("sales")))
        ).cast("double")

    forecast_df = materialize(
        union_all(
            [
                forecast_year(monthly_sales_df.filter(F.col("year") < year), year),
                monthly_sales_df,
            ]
        )
        .groupBy("category", "month")
        .agg(
            sum_sales_for_year(year).alias("actual_sales"),
            F.max("forecast_sales").alias("forecast_sales"),
            sum_sales_for_year(year - 1).alias("last_year"),
        )
        .filter(F.isnotnull("forecast_sales"))
    )
    actual = F.col("actual_sales")
    metrics_df = forecast_df.agg(
        F.sum(F.abs(actual - F.col("forecast_sales"))).alias("absolute_error"),
        F.sum(F.abs(actual - F.col("last_year"))).alias("baseline_error"),
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_all(
        {
            "sales_forecast": forecast_df.drop("last_year"),
            "sales_forecast_quality": metrics_df,
        }
    )
    return warehouse.read("sales_forecast")


def forecast_year(history_df: DataFrame, year: int) -> DataFrame:
    """Return `forecast_sales` per category and month, given `lines` and `sales` per category, year and month."""
    adjusted_df = materialize(_scale_down_outlier_months(history_df))
    (total_sales,) = adjusted_df.agg(F.sum("sales")).first()

    def compute_sales_shares(group_col: str, output_col: str) -> DataFrame:
        return adjusted_df.groupBy(group_col).agg(
            F.greatest(
                F.try_divide(F.sum("sales"), F.lit(total_sales)), F.lit(0.0)
            ).alias(output_col)
        )

    seasonality_df = compute_sales_shares("month", "season")
    category_months_df = compute_sales_shares("category", "share").withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    forecast = (
        _forecast_annual_total(adjusted_df, seasonality_df, year)
        * F.col("share")
        * F.zeroifnull("season")
    )
    return category_months_df.join(seasonality_df, "month", "left").select(
        "category", "month", forecast.alias("forecast_sales")
    )


def _scale_down_outlier_months(history_df: DataFrame) -> DataFrame:
    """Scale outlier months to their calendar month's median, so one bulk order or refund cannot distort the trend."""
    month_total = F.col("month_total")
    seasonal_median = F.col("usual_in_season")
    is_outlier = F.abs(month_total) > OUTLIER_FACTOR * F.greatest(
        seasonal_median, "usual_in_year", F.lit(0)
    )
    scale = F.when(is_outlier, seasonal_median / month_total).otherwise(1.0)
    return (
        history_df.withColumn(
            "month_total",
            F.sum("sales").over(Window.partitionBy("year", "month")).cast("double"),
        )
        .withColumn(
            "usual_in_year", F.median(month_total).over(Window.partitionBy("year"))
        )
        .withColumn(
            "usual_in_season", F.median(month_total).over(Window.partitionBy("month"))
        )
        .withColumns(
            {
                "sales": F.col("sales") * scale,
                "lines": F.ceil(F.col("lines") * F.abs(scale)),
            }
        )
        .select(history_df.columns)
    )


def _forecast_annual_total(
    history_df: DataFrame, seasonality_df: DataFrame, year: int
) -> float:
    """Forecast total sales for `year` as the mean of a linear and an exponential trend fitted to all years.

    A year with missing months is scaled up by their seasonal share, and gets less weight because it has fewer lines.
    """
    annual_df = (
        history_df.groupBy("year", "month")
        .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
        .join(seasonality_df, "month")
        .groupBy((F.col("year") - year).alias("offset"))
        .agg(
            F.sum("lines").alias("lines"),
            F.try_divide(F.sum("sales"), F.sum("season")).alias("level"),
        )
        .filter(F.col("level") > 0)
        .withColumn(
            "weight", F.col("lines") * F.pow(F.lit(YEARLY_DECAY), -F.col("offset"))
        )
    )
    mean_forecast = (
        _weighted_trend_intercept(F.col("level"))
        + F.exp(_weighted_trend_intercept(F.log("level")))
    ) / 2
    return annual_df.agg(F.greatest(mean_forecast, F.lit(0.0))).first()[0]


def _weighted_trend_intercept(y: Column) -> Column:
    """Return the intercept of a least-squares regression of `y` on `offset`, weighted by `weight`."""

    def weighted_mean(term: Column) -> Column:
        return F.try_divide(F.sum(F.col("weight") * term), F.sum("weight"))

    x = F.col("offset")
    slope = F.try_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )
    return weighted_mean(y) - F.zeroifnull(slope) * weighted_mean(x)

"""Analysis of order demand against weather, rank, rating and availability."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    struct,
    weekday,
    when,
)

from platterhouse.functions.measures import NO_DATA, safe_divide, has_variance
from platterhouse.plans.daily import count_orders
from platterhouse.plans.models import Models

# Report columns that `demand_correlations` correlates with order counts.
FACTORS = (
    "avg_daily_rank",
    "cumulative_average_rating",
    "online_percentage",
    "avg_temperature",
    "avg_wind_speed",
    "avg_humidity",
)

# Above this squared correlation, temperature and wind are too collinear to estimate their effects separately.
MAX_COLLINEARITY = 0.999999


def hourly_orders_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and cancellation counts for every outlet and hour with weather data."""
    models = Models.read(spark, data_dir)
    join_keys = ["outlet_id", "weather_date", "weather_hour"]
    orders = models.stg_orders.selectExpr(
        "listing_id",
        "order_id",
        "status",
        "order_date AS weather_date",
        "bigint(hour(placed_at)) AS weather_hour",
    )
    counts = count_orders(
        models.with_listing(orders, "outlet_id", how="inner"), join_keys, "order_count"
    )
    joined = models.int_hourly_weather.join(counts, join_keys, "left").fillna(
        {"order_count": 0, "cancelled_orders": 0}
    )
    return joined.select(
        *join_keys,
        "avg_temperature",
        "avg_wind_speed",
        "order_count",
        "cancelled_orders",
    )


def weather_order_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order lift per weather category, using each listing's day-of-week average as the baseline."""
    report = Models.read(spark, data_dir).report("weather", "recount")
    listing_days = report.filter(
        f"temperature_category != '{NO_DATA}' AND wind_category != '{NO_DATA}'"
    )
    baseline = avg("actual_orders").over(
        Window.partitionBy("listing_id", weekday("report_date"))
    )
    return (
        listing_days.withColumn("usual", baseline)
        .groupBy("temperature_category", "wind_category")
        .agg(
            count("*").alias("listing_days"),
            F.sum("actual_orders").alias("actual_orders"),
            F.sum("usual").alias("expected_orders"),
            safe_divide("sum(actual_orders)", "sum(usual)").alias("lift"),
            safe_divide("sum(cancelled_orders)", "sum(actual_orders)").alias(
                "cancellation_rate"
            ),
        )
    )


def demand_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of daily orders with each of `FACTORS` by platform; null if either is constant."""
    report = Models.read(spark, data_dir).report(
        "weather", "recount", "ratings", "rank"
    )

    def build_factor_stats(factor: str) -> Column:
        orders = f"IF({factor} IS NULL, NULL, actual_orders)"
        pearson = safe_divide(
            f"covar_pop({factor}, {orders})",
            f"sqrt(var_pop({factor}) * var_pop({orders}))",
        )
        correlation = when(has_variance(factor) & has_variance(orders), pearson).alias(
            "correlation"
        )
        return struct(
            lit(factor).alias("factor"), count(factor).alias("n_rows"), correlation
        )

    by_platform = report.filter("platform_id IS NOT NULL").groupBy("platform_id")
    return by_platform.agg(
        array(*map(build_factor_stats, FACTORS)).alias("figures")
    ).select("platform_id", inline("figures"))


def outlet_weather_sensitivity(
    spark: SparkSession, data_dir: str, min_days: int = 10
) -> DataFrame:
    """Fit a least-squares regression of daily orders on temperature and wind speed for each outlet.

    With two predictors there is a closed-form solution in terms of covariances, so one aggregation fits all
    outlets. The coefficients are null where a predictor is constant or the two are collinear.
    """
    models = Models.read(spark, data_dir)
    orders = (
        models.report("recount")
        .groupBy("outlet_id", "report_date")
        .agg(F.sum("actual_orders").alias("y"))
    )
    weather = models.int_daily_weather.selectExpr(
        "outlet_id",
        "weather_date AS report_date",
        "avg_temperature AS t",
        "avg_wind_speed AS w",
    )
    moments = (
        orders.join(weather.dropna(), ["outlet_id", "report_date"])
        .groupBy("outlet_id")
        .agg(
            count("*").alias("n_days"),
            *(avg(name).alias(f"mean_{name}") for name in "twy"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("tt", "ww", "yy", "tw", "ty", "wy")
            ),
            (has_variance("t") & has_variance("w")).alias("weather_varies"),
            has_variance("y").alias("orders_vary"),
        )
    )
    determinant = f"IF(weather_varies AND tw * tw <= {MAX_COLLINEARITY} * tt * ww, tt * ww - tw * tw, NULL)"
    slopes = {
        "per_degree": safe_divide("ty * ww - wy * tw", determinant),
        "per_kmh": safe_divide("wy * tt - ty * tw", determinant),
    }
    return (
        moments.filter(col("n_days") >= min_days)
        .withColumns(slopes)
        .selectExpr(
            "outlet_id",
            "n_days",
            "mean_y - per_degree * mean_t - per_kmh * mean_w AS intercept",
            *slopes,
            "IF(orders_vary, try_divide(per_degree * ty + per_kmh * wy, yy), NULL) AS r_squared",
        )
    )

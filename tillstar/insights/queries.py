"""Named data mining and modelling queries over the star schema in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.insights import baskets, estimates, forecasts, stores
from tillstar.insights.demand_index import demand_index
from tillstar.insights.discount_response import estimate_discount_effects
from tillstar.insights.holdout import EvaluationResult
from tillstar.insights.retention import predict_returning
from tillstar.model.star import read_star
from tillstar.sources.publication import Publication
from tillstar.sources.scratch import new_folder

log = logging.getLogger(__name__)


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with support, confidence and lift."""
    return baskets.find_product_pairs(read_star(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    return baskets.find_frequent_itemsets(read_star(spark, data_dir))


def approx_popular_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common complete multi-product baskets."""
    return baskets.find_popular_baskets(read_star(spark, data_dir)).withColumnRenamed(
        "orders", "approx_orders"
    )


def basket_addon_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three add-ons to suggest at checkout for each product."""
    return _publish_model_output(
        "add-ons", baskets.suggest_add_ons(read_star(spark, data_dir))
    )


def approx_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order sketches per month and category, then estimate rolled-up counts from the sketches alone."""
    sketches = {
        "OrderSketches": estimates.build_order_sketches(read_star(spark, data_dir))
    }
    version = Publication(spark, new_folder(spark, "sketches")).publish(sketches)
    return estimates.roll_up_sketches(version.read("OrderSketches"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value percentiles per month and overall."""
    return estimates.order_value_quantiles(read_star(spark, data_dir))


def sample_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of orders, including all their lines."""
    return estimates.sample_orders(read_star(spark, data_dir).fact)


def similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar stores by product mix for each store."""
    return stores.find_menu_peers(read_star(spark, data_dir))


def store_traffic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by order time and publish their hourly profiles as ``ClusterProfiles``."""
    clusters = stores.traffic_types(read_star(spark, data_dir))
    Publication(spark, new_folder(spark, "traffic-types")).publish(
        {"ClusterProfiles": clusters.profiles}
    )
    return clusters.stores


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly demand index adjusted for store openings and closings."""
    return demand_index(read_star(spark, data_dir))


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the latest four weeks using earlier data."""
    return _publish_model_output(
        "category-forecast",
        forecasts.forecast_daily_category_demand(read_star(spark, data_dir)),
    )


def forecast_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly revenue per store for the latest three months using earlier data."""
    return _publish_model_output(
        "store-forecast",
        forecasts.forecast_monthly_store_revenue(read_star(spark, data_dir)),
    )


def returning_customer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each order in the latest 90 days is from a returning customer."""
    return _publish_model_output(
        "retention", predict_returning(read_star(spark, data_dir))
    )


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate discount and weekend effects on units per order line for each product."""
    return estimate_discount_effects(read_star(spark, data_dir))


def _publish_model_output(output_name: str, result: EvaluationResult) -> DataFrame:
    """Publish predictions and scores to a new shared directory, log its path, and return the predictions."""
    version = result.publish(new_folder(result.rows.sparkSession, output_name))
    log.warning(
        "Held-out scores %s are stored as Scores in %s", result.scores, version.root
    )
    return version.read("Predictions")

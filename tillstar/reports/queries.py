"""Named report queries over the star schema in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.calendar import TIME_BANDS, TimeBands
from tillstar.model.star import read_star
from tillstar.reports import (
    pages,
    prices,
    rankings,
    rollups,
    spending,
    traffic,
    trends,
    visuals,
)
from tillstar.sources.publication import Publication
from tillstar.sources.scratch import new_folder


def page_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 1: KPI cards, monthly trend, top stores, categories and products."""
    return pages.performance_summary(read_star(spark, data_dir))


def page_product_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 2: product cards and the category and product matrix."""
    return pages.product_insights(read_star(spark, data_dir))


def page_customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 3: customer cards, weekdays, segments, monthly retention and payment methods."""
    return pages.customer_insights(read_star(spark, data_dir))


def page_store_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page 4: store cards, regions, cities and store margins."""
    return pages.store_geography(read_star(spark, data_dir, with_locations=True))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide revenue, profit, orders, units and margin."""
    return visuals.performance_cards(read_star(spark, data_dir))


def monthly_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit by month."""
    return visuals.monthly_trend(read_star(spark, data_dir))


def top_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all store names by revenue."""
    return visuals.top_outlets(read_star(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue."""
    return visuals.category_revenue(read_star(spark, data_dir))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product names by revenue and include units sold."""
    return visuals.product_sales(read_star(spark, data_dir))


def kpi_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, orders, average order value and average price."""
    return visuals.product_cards(read_star(spark, data_dir))


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by category and product."""
    return visuals.category_profit(read_star(spark, data_dir), per_product=True)


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of revenue."""
    return visuals.category_contribution(read_star(spark, data_dir))


def category_sales_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit by category."""
    return visuals.category_sales_profit(read_star(spark, data_dir))


def category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by category and product, with subtotals."""
    return visuals.category_matrix(read_star(spark, data_dir))


def kpi_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, retained and acquired customers, purchase frequency and average spend."""
    return visuals.customer_cards(read_star(spark, data_dir))


def weekly_sales_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days of the week by revenue."""
    return visuals.weekly_pattern(read_star(spark, data_dir))


def customer_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer type's share of revenue and orders."""
    return visuals.segment_mix(read_star(spark, data_dir))


def retention_vs_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained and acquired customers by month."""
    return visuals.retention_trend(read_star(spark, data_dir))


def payment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and margin by payment method."""
    return visuals.payment_profitability(read_star(spark, data_dir))


def kpi_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active store count, revenue, orders, average order value and the top store with its sales."""
    return visuals.store_cards(read_star(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue."""
    return visuals.regional_revenue(read_star(spark, data_dir, with_locations=True))


def store_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin by store."""
    return visuals.store_margins(read_star(spark, data_dir))


def regional_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of stores with sales."""
    return visuals.regional_store_share(read_star(spark, data_dir, with_locations=True))


def city_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's share of revenue."""
    return visuals.city_contribution(read_star(spark, data_dir))


def date_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales from day to grand total."""
    return rollups.rollup_by_date(read_star(spark, data_dir))


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category, product and size, with each group's share of its parent's revenue."""
    return rollups.rollup_by_product(read_star(spark, data_dir))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by region, province and city."""
    return rollups.rollup_by_location(read_star(spark, data_dir, with_locations=True))


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cube over the four slicer dimensions and return the published table."""
    cube_df = rollups.build_slicer_cube(read_star(spark, data_dir))
    return (
        Publication(spark, new_folder(spark, "cube"))
        .publish({"SlicerCube": cube_df})
        .read("SlicerCube")
    )


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category, store, region, customer type, weekday and time band, with shares and lead ratios."""
    return rankings.get_revenue_leaders(read_star(spark, data_dir, with_locations=True))


def revenue_lead_over_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores and categories by revenue, with the gap to the next-ranked member."""
    return rankings.lead_over_next(read_star(spark, data_dir))


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products of each month."""
    return rankings.rank_monthly_best_sellers(read_star(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top three products by revenue, including ties."""
    return rankings.get_top_products_by_store(read_star(spark, data_dir))


def top_profit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and by profit."""
    return rankings.rank_products_by_revenue_and_profit(read_star(spark, data_dir))


def geo_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions, provinces and cities with the highest and lowest revenue."""
    return rankings.get_best_and_worst_locations(
        read_star(spark, data_dir, with_locations=True)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC classification of each store's products by revenue."""
    return rankings.classify_products_abc(read_star(spark, data_dir))


def trend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and category contributions to monthly revenue and its change."""
    return trends.compute_monthly_contributions(read_star(spark, data_dir))


def monthly_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month, year-over-year and year-to-date sales by city and month."""
    return trends.compute_time_intelligence(read_star(spark, data_dir))


def rolling_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day sales for each store and day with sales."""
    return trends.compute_trailing_store_sales(read_star(spark, data_dir))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's year-over-year change by comparable, gained and lost stores."""
    return trends.compute_comparable_store_growth(
        read_star(spark, data_dir, with_locations=True)
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's year-over-year change into price, volume and assortment effects."""
    return trends.compute_price_and_volume_effects(read_star(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list prices and their validity periods per store and product."""
    return prices.price_periods(read_star(spark, data_dir))


def orders_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by day of week and hour."""
    return traffic.build_day_hour_grid(read_star(spark, data_dir))


def peak_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest three-hour windows, chain-wide and per store."""
    return traffic.find_peak_windows(read_star(spark, data_dir))


def time_band_weekend_sales(
    spark: SparkSession, data_dir: str, bands: TimeBands = TIME_BANDS
) -> DataFrame:
    """Return category sales by time band for weekdays and weekends."""
    return traffic.summarize_sales_by_time_band(read_star(spark, data_dir), bands)


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with unusually high or low order counts for each store."""
    return traffic.detect_daily_order_anomalies(read_star(spark, data_dir))


def segment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchasing measures by customer type."""
    return spending.compare_segments(read_star(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and margin by category and discount."""
    return spending.summarize_sales_by_discount(read_star(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order value percentiles per store."""
    return spending.compute_order_value_percentiles(read_star(spark, data_dir))

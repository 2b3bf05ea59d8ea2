"""Queries for the dashboard's individual KPI card groups and charts."""

from pyspark.sql import DataFrame

from tillstar.model.star import Star
from tillstar.model.summary import rollup, summarize
from tillstar.operators.ranking import build_leaderboard, sort_by_measure, with_shares


def performance_cards(star: Star) -> DataFrame:
    """Return the headline KPIs."""
    return summarize(star, ["revenue", "profit", "orders", "units", "margin"])


def monthly_trend(star: Star) -> DataFrame:
    """Return revenue and profit by month."""
    return summarize(star, ["revenue", "profit"], ["sales_month"]).orderBy(
        "sales_month"
    )


def top_outlets(star: Star, top: int | None = None) -> DataFrame:
    """Rank store names by revenue, with the rank in ``place``. Sales from unknown stores come last, unranked."""
    return build_leaderboard(
        summarize(star, ["revenue"], ["store"]), "revenue", "store", top
    )


def category_revenue(star: Star) -> DataFrame:
    """Return categories sorted by revenue."""
    return sort_by_measure(
        summarize(star, ["revenue"], ["category"]), "revenue", ["category"]
    )


def product_sales(
    star: Star, ranked_by: str = "revenue", top: int | None = None
) -> DataFrame:
    """Rank product names by ``revenue`` or ``units`` across all sizes, as in :func:`top_outlets`."""
    return build_leaderboard(
        summarize(star, ["revenue", "units"], ["product"]), ranked_by, "product", top
    )


def product_cards(star: Star) -> DataFrame:
    """Return the product KPIs, including average order value and average unit price."""
    return summarize(star, ["revenue", "profit", "orders", "aov", "average_price"])


def category_profit(star: Star, per_product: bool = False) -> DataFrame:
    """Return categories, or the products within them, sorted by profit."""
    group_columns = ["category", "product"] if per_product else ["category"]
    return sort_by_measure(
        summarize(star, ["profit"], group_columns), "profit", group_columns
    )


def category_contribution(star: Star) -> DataFrame:
    """Return each category's share of revenue."""
    return with_shares(
        summarize(star, ["revenue"], ["category"]), {"revenue_share": "revenue"}
    )


def category_sales_profit(star: Star) -> DataFrame:
    """Return revenue and profit by category."""
    return summarize(star, ["revenue", "profit"], ["category"])


def category_matrix(star: Star) -> DataFrame:
    """Return the performance matrix by category and product, with subtotals."""
    measures = ["revenue", "profit", "orders", "aov", "average_price", "margin"]
    return rollup(star, measures, {"category": "category", "product": "product"})


def customer_cards(star: Star) -> DataFrame:
    """Return total, retained and acquired customer counts, purchase frequency and average spend."""
    return summarize(
        star,
        ["customers", "retained", "acquired", "purchase_frequency", "average_spend"],
    )


def weekly_pattern(star: Star) -> DataFrame:
    """Return weekdays sorted by revenue."""
    return sort_by_measure(
        summarize(star, ["revenue"], ["weekday"]), "revenue", ["weekday"]
    )


def segment_mix(star: Star) -> DataFrame:
    """Return each customer type's share of revenue and orders."""
    segments = summarize(star, ["revenue", "orders"], ["customer_type"])
    return with_shares(segments, {"revenue_share": "revenue", "order_share": "orders"})


def retention_trend(star: Star, period: str = "sales_month") -> DataFrame:
    """Return retained and acquired customer counts by period."""
    return summarize(star, ["retained", "acquired"], [period]).orderBy(period)


def payment_profitability(star: Star) -> DataFrame:
    """Return revenue, profit and margin by payment method."""
    return summarize(star, ["revenue", "profit", "margin"], ["payment_method"])


def store_cards(star: Star) -> DataFrame:
    """Return the store KPIs, including the number of stores with sales and the top-selling store."""
    return summarize(
        star, ["stores", "revenue", "orders", "aov", "top_store", "top_store_sales"]
    )


def regional_revenue(star: Star) -> DataFrame:
    """Return regions sorted by revenue."""
    return sort_by_measure(
        summarize(star, ["revenue"], ["region"]), "revenue", ["region"]
    )


def store_margins(star: Star) -> DataFrame:
    """Return store names sorted by revenue, with their profit and margin."""
    return sort_by_measure(
        summarize(star, ["revenue", "profit", "margin"], ["store"]),
        "revenue",
        ["store"],
    )


def regional_store_share(star: Star) -> DataFrame:
    """Return each region's share of stores with sales."""
    return with_shares(
        summarize(star, ["stores"], ["region"]), {"store_share": "stores"}
    )


def city_contribution(star: Star) -> DataFrame:
    """Return each city's share of revenue."""
    return with_shares(
        summarize(star, ["revenue"], ["city"]), {"revenue_share": "revenue"}
    )

"""Store price history, derived from order lines because no price list is available."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lag, lead

from tillstar.model.star import Star


def price_periods(star: Star) -> DataFrame:
    """Return the list price history (SCD Type 2) per store and product, with each period's ``previous_price``.

    The daily list price is the highest unit price charged that day, excluding refunds and free items.
    A period ends the day before the next price change. ``valid_to`` is null for the current period.
    """
    daily_prices_df = (
        star.lines()
        .filter(col("unit_price") > 0)
        .groupBy("store_id", "product_id", col("order_date").alias("valid_from"))
        .agg(F.max("unit_price").alias("list_price"))
    )
    # Window partitions stay small: each has at most one row per day.
    date_window = Window.partitionBy("store_id", "product_id").orderBy("valid_from")
    return (
        daily_prices_df.withColumn(
            "previous_price", lag("list_price").over(date_window)
        )
        .filter(~col("list_price").eqNullSafe(col("previous_price")))
        .withColumn("valid_to", date_sub(lead("valid_from").over(date_window), 1))
        .select(
            "store_id",
            "product_id",
            "valid_from",
            "valid_to",
            "list_price",
            "previous_price",
        )
    )

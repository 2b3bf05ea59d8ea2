"""Market basket analysis: find products that are bought together.

A basket is the set of distinct product names in an order, ignoring sizes, so its length is bounded by
the menu rather than the line count. Identical baskets are grouped and counted before further processing.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillstar.insights.holdout import EvaluationResult, record_evaluation, in_last_days
from tillstar.model.star import Star
from tillstar.operators.staging import union_all
from tillstar.sources.scratch import checkpoint_dataframe

# Maximum number of products per basket chunk, which limits the pairs a task generates from one basket.
_PRODUCTS_PER_CHUNK = 128


def _build_order_baskets(star: Star) -> DataFrame:
    """Return each order's sorted ``products`` and earliest date, excluding unknown products."""
    return (
        star.lines("product")
        .groupBy("order_id")
        .agg(
            sort_array(collect_set("product")).alias("products"),
            F.min("order_date").alias("order_date"),
        )
        .filter(size("products") > 0)
    )


def _count_products(baskets: DataFrame) -> DataFrame:
    items = baskets.select(explode("products").alias("product"), "count")
    return items.groupBy("product").agg(F.sum("count").alias("baskets"))


def _count_product_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each pair, where ``product_a`` sorts before ``product_b``.

    Map-side aggregation means only one count per pair and task is shuffled. For very large
    baskets, chunks after the first are repartitioned to reduce skew.
    """
    basket_size = size("products")
    start = col("start")
    chunk_starts = sequence(lit(1), basket_size - 1, lit(_PRODUCTS_PER_CHUNK))
    chunks = baskets.filter(basket_size > 1).withColumn("start", explode(chunk_starts))
    return (
        chunks.filter(start == 1)
        .unionByName(chunks.filter(start > 1).repartition("products", "start"))
        .select(
            "*",
            posexplode(F.slice("products", start, _PRODUCTS_PER_CHUNK)).alias(
                "offset", "product_a"
            ),
        )
        .withColumn(
            "product_b",
            explode(F.slice("products", start + col("offset") + 1, basket_size)),
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("baskets"))
    )


def find_product_pairs(star: Star, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that occur in at least ``min_baskets`` baskets, with support, confidence and lift."""
    baskets = checkpoint_dataframe(
        _build_order_baskets(star).groupBy("products").count()
    )
    product_counts = _count_products(baskets)
    total_baskets = baskets.agg(F.sum("count")).scalar()
    pair_count = col("baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return (
        _count_product_pairs(baskets)
        .filter(pair_count >= min_baskets)
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            pair_count,
            count_a,
            count_b,
            (pair_count / total_baskets).alias("support"),
            (pair_count / count_a).alias("confidence_ab"),
            (pair_count / count_b).alias("confidence_ba"),
            (pair_count / count_a * total_baskets / count_b).alias("lift"),
        )
    )


def find_frequent_itemsets(
    star: Star, min_baskets: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Return multi-product itemsets in at least ``min_baskets`` baskets with support >= ``1 / support_divisor``.

    Parallel FP-growth only extends itemsets that are already frequent, which avoids a combinatorial
    explosion of subsets for very large baskets such as catering orders.
    """
    baskets = checkpoint_dataframe(_build_order_baskets(star).select("products"))
    is_multi_product = size("products") > 1
    total_baskets, multi_product_count = baskets.agg(
        count("*"), count_if(is_multi_product)
    ).first()
    min_count = max(min_baskets, math.ceil(total_baskets / support_divisor))
    if multi_product_count < min_count:
        itemsets = baskets.limit(0).select(
            col("products").alias("items"), lit(0).cast("bigint").alias("freq")
        )
    else:
        # FP-growth uses ceil(minSupport * row count); subtracting 0.5 guards against floating-point error.
        fp_growth = FPGrowth(
            itemsCol="products", minSupport=(min_count - 0.5) / multi_product_count
        )
        itemsets = fp_growth.fit(baskets.filter(is_multi_product)).freqItemsets
    return itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items"), " | ").alias("products"),
        size("items").cast("bigint").alias("set_size"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )


def find_popular_baskets(star: Star, min_share: float = 0.002) -> DataFrame:
    """Return complete baskets of product IDs that each account for at least ``min_share`` of multi-product orders.

    Counts are exact. With map-side aggregation, counting shuffles less data than grouping lines into
    orders does, and unlike a sketch it never needs to be merged on a single node.
    """
    baskets = checkpoint_dataframe(
        star.lines()
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("products"))
        .filter(size("products") > 1)
        .groupBy(array_join(sort_array("products"), "+").alias("basket"))
        .agg(count("*").alias("orders"))
    )
    with_total = baskets.withColumn(
        "total_orders", baskets.agg(F.sum("orders")).scalar()
    )
    return with_total.filter(col("orders") / col("total_orders") >= min_share)


def suggest_add_ons(
    star: Star, top_k: int = 3, holdout_days: int = 90
) -> EvaluationResult:
    """Recommend the ``top_k`` most frequently co-purchased items per product, padding short lists with best sellers.

    Evaluated by hit rate on holdout baskets, against a baseline that suggests only best sellers.
    """
    is_holdout = in_last_days(star, col("order_date"), holdout_days)
    baskets = checkpoint_dataframe(
        _build_order_baskets(star)
        .withColumn("held_out", is_holdout)
        .groupBy("held_out", "products")
        .count()
    )
    train_baskets = baskets.filter(~col("held_out"))
    fallbacks = checkpoint_dataframe(
        _get_fallback_best_sellers(_count_products(train_baskets), top_k)
    )

    symmetric_pairs = array(
        struct(col("product_a").alias("product"), col("product_b").alias("suggestion")),
        struct(col("product_b").alias("product"), col("product_a").alias("suggestion")),
    )
    candidates = [
        _count_product_pairs(train_baskets).select(inline(symmetric_pairs), "baskets"),
        fallbacks.select(
            "product", posexplode("best_sellers").alias("popularity", "suggestion")
        ),
    ]
    rank_window = Window.partitionBy("product").orderBy(
        desc("baskets"), asc_nulls_last("popularity"), "suggestion"
    )
    suggestions = checkpoint_dataframe(
        union_all(candidates)
        .groupBy("product", "suggestion")
        .agg(F.max("baskets").alias("baskets"), F.max("popularity").alias("popularity"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select("product", col("place").cast("bigint"), "suggestion")
    )
    return record_evaluation(
        "Add-on suggestions",
        suggestions,
        _compute_hit_rates(baskets.filter("held_out"), suggestions, fallbacks),
    )


def _get_fallback_best_sellers(product_counts: DataFrame, top_k: int) -> DataFrame:
    ranked_products = sort_array(collect_list(struct(-col("baskets"), "product")))[
        "product"
    ]
    best_sellers = (
        product_counts.orderBy(desc("baskets"), "product")
        .limit(top_k + 1)
        .agg(ranked_products)
        .scalar()
    )
    candidates = F.filter("best_sellers", lambda name: name != col("product"))
    return product_counts.withColumn("best_sellers", best_sellers).select(
        "product", F.slice(candidates, 1, top_k).alias("best_sellers")
    )


def _compute_hit_rates(
    baskets: DataFrame, suggestions: DataFrame, fallbacks: DataFrame
) -> dict[str, float | None]:
    def hit_rate(suggestions_col: str) -> Column:
        return F.sum(
            when(arrays_overlap("products", suggestions_col), col("count")).otherwise(0)
        ) / F.sum("count")

    suggestion_lists = suggestions.groupBy("product").agg(
        collect_list("suggestion").alias("suggested")
    )
    recommendations = suggestion_lists.join(fallbacks, "product")
    eval_cases = (
        baskets.filter(size("products") > 1)
        .withColumn("product", explode("products"))
        .join(recommendations, "product")
    )
    scores = eval_cases.agg(
        F.sum("count").alias("cases"),
        hit_rate("suggested").alias("hit_rate"),
        hit_rate("best_sellers").alias("baseline_hit_rate"),
    )
    return scores.first().asDict()

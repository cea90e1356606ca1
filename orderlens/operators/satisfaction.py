"""Customer satisfaction metrics from review scores joined to sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from orderlens.functions.numbers import money_sum

LOWEST_SCORE, HIGHEST_SCORE = 1, 5


def compute_order_review_scores(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed order, with the mean ``score`` of its valid, deduplicated reviews."""
    valid_df = reviews.filter(col("review_score").between(LOWEST_SCORE, HIGHEST_SCORE))
    deduplicated_df = valid_df.select(
        "order_id", "review_id", "review_score"
    ).distinct()
    return deduplicated_df.groupBy("order_id").agg(avg("review_score").alias("score"))


def aggregate_satisfaction(
    orders: DataFrame, reviews: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute the given aggregates, order count, reviewed order count and mean review score per group.

    The input has one row per order and group, so each order counts once regardless of its item count.
    """
    scored_df = orders.join(compute_order_review_scores(reviews), "order_id", "left")
    return scored_df.groupBy(*keys).agg(
        *aggs,
        count("*").alias("order_count"),
        count("score").alias("reviewed_orders"),
        avg("score").alias("avg_score"),
    )


def score_sellers(
    order_sellers: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each seller's state, revenue, price anomalies and satisfaction, given one row per order and seller."""
    count_aggs = (F.sum(name).alias(name) for name in ("item_count", "iqr_count"))
    scorecards = aggregate_satisfaction(
        order_sellers,
        reviews,
        ["seller_id"],
        money_sum("revenue").alias("revenue"),
        *count_aggs,
    )
    enriched_df = scorecards.join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    return enriched_df.select("seller_id", "seller_state", *scorecards.columns[1:])

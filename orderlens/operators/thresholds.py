"""Price thresholds over all sales: exact and approximate quantiles, multiplier sweeps and monthly history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderlens.functions.numbers import money_sum, percentage, total
from orderlens.operators.fences import QUARTILES, Fences, with_fences
from orderlens.operators.frames import summary_to_literals, drop_null_keys
from orderlens.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    quantiles_from_counts,
    cumulative_quantiles,
    value_counts,
)
from orderlens.settings import FENCE_MULTIPLIER, OUTLIER_QUANTILE
from orderlens.sources.schemas import CATEGORY
from orderlens.sources.scratch import materialize

PRICE_QUANTILES = {**QUARTILES, "p999": OUTLIER_QUANTILE}


def price_thresholds(
    sales: DataFrame, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return one row with the quantiles and fences used by both price flags, and the item count beyond each threshold."""
    counts = value_counts(sales, "price")
    quantiles = summary_to_literals(
        quantiles_from_counts(counts, PRICE_QUANTILES).first(), PRICE_QUANTILES
    )
    fences = Fences.around(quantiles["q1"], quantiles["q3"], multiplier)
    return counts.agg(
        total("weight").alias("item_count"),
        *(value.alias(name) for name, value in quantiles.items()),
        *fences.columns(),
        total("weight", fences.below("value")).alias("below_count"),
        total("weight", fences.above("value")).alias("above_count"),
        total("weight", col("value") > quantiles["p999"]).alias("outlier_count"),
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate price quantiles, one row per probability ``p``, overall (``scope`` ``all``) and per non-null category."""
    scoped = sales.withColumn("scope", explode(lit(["all", "category"])))
    is_category_scope = col("scope") == "category"
    scoped = scoped.filter(~is_category_scope | col(CATEGORY).isNotNull())
    scoped = scoped.withColumn(CATEGORY, when(is_category_scope, col(CATEGORY)))
    estimates = approx_quantiles(scoped, "price", PRICE_QUANTILES, ["scope", CATEGORY])
    quantile_structs = (
        struct(
            lit(p).alias("p"),
            col("value_count").alias("item_count"),
            col(name).alias("price"),
        )
        for name, p in PRICE_QUANTILES.items()
    )
    return estimates.select("scope", CATEGORY, inline(array(*quantile_structs)))


def flag_prices_approximately(
    sales: DataFrame, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Add approximate price quantiles and the two price flags, which are exact with respect to those estimates."""
    quantiles = summary_to_literals(
        approx_quantiles(sales, "price", PRICE_QUANTILES).first(), PRICE_QUANTILES
    )
    flags = {
        "iqr_price_flag": Fences.around(
            quantiles["q1"], quantiles["q3"], multiplier
        ).outside("price"),
        "price_outlier": col("price") > quantiles["p999"],
    }
    return sales.withColumns({**quantiles, **flags})


def sweep_fence_multipliers(
    sales: DataFrame, multipliers: Sequence[float] = (1.5, 3.0, 4.5, 6.0)
) -> DataFrame:
    """Compute the price fences and the flagged items, orders and revenue for each multiplier ``k``."""
    summary = exact_quantiles(sales, "price", QUARTILES).first()
    q1, q3 = summary_to_literals(summary, QUARTILES).values()
    candidate_fences = [Fences.around(q1, q3, k) for k in multipliers]

    def aggregate_order_outliers(fences: Fences) -> Column:
        is_outlier = fences.outside("price")
        revenue = money_sum(when(is_outlier, col("revenue")))
        return struct(count_if(is_outlier).alias("items"), revenue.alias("revenue"))

    def aggregate_multiplier_totals(index: int) -> Column:
        order_stats = col("loads")[index]
        return struct(
            lit(float(multipliers[index])).alias("k"),
            *candidate_fences[index].columns(),
            total(order_stats["items"]).alias("flagged_items"),
            count_if(order_stats["items"] > 0).alias("flagged_orders"),
            zeroifnull(money_sum(order_stats["revenue"])).alias("flagged_revenue"),
        )

    return (
        sales.filter(Fences.around(q1, q3, min(multipliers)).outside("price"))
        .groupBy("order_id")
        .agg(array(*map(aggregate_order_outliers, candidate_fences)).alias("loads"))
        .agg(
            array(
                *map(aggregate_multiplier_totals, range(len(candidate_fences)))
            ).alias("totals")
        )
        .select(inline("totals"))
        .withColumn(
            "flagged_pct", percentage("flagged_items", lit(summary["value_count"]))
        )
    )


def compute_fence_history(
    sales: DataFrame, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Compute the cumulative price quantiles as of each month end and count the items their fences flag."""
    counts = value_counts(sales, "price", ["year_month"])
    monthly_fences = materialize(
        with_fences(
            cumulative_quantiles(counts, PRICE_QUANTILES, "year_month"), multiplier
        )
    )

    # Each month's prices are checked against the fences of that month and all later months. Most
    # prices fall within the narrowest of those fences, so one comparison filters them out before the explode.
    forward_window = Window.orderBy("year_month").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    applicable_fences = monthly_fences.select(
        "year_month",
        collect_list(struct("year_month", "lower_fence", "upper_fence"))
        .over(forward_window)
        .alias("runs"),
        F.max("lower_fence").over(forward_window).alias("narrowest_lower"),
        F.min("upper_fence").over(forward_window).alias("narrowest_upper"),
    )
    run = col("run")
    flagged_counts = (
        counts.join(applicable_fences, "year_month")
        .filter(Fences(col("narrowest_lower"), col("narrowest_upper")).outside("value"))
        .select(
            col("year_month").alias("sold_in"),
            "value",
            "weight",
            explode("runs").alias("run"),
        )
        .filter(Fences(run["lower_fence"], run["upper_fence"]).outside("value"))
        .groupBy(run["year_month"].alias("year_month"))
        .agg(
            total("weight").alias("history_flagged"),
            total("weight", col("sold_in") == run["year_month"]).alias("month_flagged"),
        )
    )
    return (
        monthly_fences.select(
            "year_month", col("value_count").alias("history_items"), *PRICE_QUANTILES
        )
        .join(flagged_counts, "year_month", "left")
        .fillna(0, ["history_flagged", "month_flagged"])
    )


def compute_prior_month_fences(
    sales: DataFrame, months: DataFrame, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Compute price fences from all earlier sales for each month in ``sales`` or ``months`` that has earlier sales."""
    cumulative_quartiles = cumulative_quantiles(
        value_counts(sales, "price", ["year_month"]), QUARTILES, "year_month"
    )
    preceding_window = Window.orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_quartiles = cumulative_quartiles.join(
        months.select("year_month").distinct(), "year_month", "full"
    ).select(
        "year_month",
        *(
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in QUARTILES
        ),
    )
    return with_fences(drop_null_keys(prior_quartiles, ["q1"]), multiplier).drop(
        *QUARTILES
    )

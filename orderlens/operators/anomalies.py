"""Combined IQR and isolation forest anomaly detection, and reports on the flagged items."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from orderlens.functions.numbers import percentage
from orderlens.operators.fences import Fences, fit_fences
from orderlens.operators.frames import drop_null_keys
from orderlens.operators.isolation import (
    IsolationForest,
    build_weighted_points,
    fit_forest_with_threshold,
)
from orderlens.session import run_concurrently
from orderlens.settings import AnomalySettings
from orderlens.sources.schemas import CATEGORY, STATE

# The columns of the anomaly table and its export, in order.
ANOMALY_COLUMNS = (
    "order_id",
    "order_date",
    "price",
    "freight_value",
    "revenue",
    STATE,
    CATEGORY,
    "iqr_price_flag",
    "iso_anomaly",
)

# Sentinel that disables the state filter, keeping all rows including those with a null state.
ALL_STATES = "ALL"

TOP_CATEGORIES = 10


@dataclass(frozen=True)
class Detectors:
    """IQR fences for price outliers, and an isolation forest for unusual combinations of price and freight."""

    fences: Fences
    forest: IsolationForest

    @classmethod
    def fit(
        cls, sales: DataFrame, settings: AnomalySettings = AnomalySettings()
    ) -> "Detectors":
        """Fit both detectors with a single scan of ``sales``."""
        observation = Observation()
        points = build_weighted_points(sales, settings.features, observation)
        row_count = observation.get["row_count"]
        fences, forest = run_concurrently(
            sales.sparkSession,
            lambda: fit_fences(
                points, "point.price", settings.fence_multiplier, weight="weight"
            ),
            lambda: fit_forest_with_threshold(points, settings, row_count),
        )
        return cls(fences, forest)

    def flag(self, sales: DataFrame) -> DataFrame:
        """Add ``iqr_price_flag``, the isolation forest columns and ``is_anomaly`` (flagged by either detector)."""
        flagged_df = self.forest.transform(sales).withColumn(
            "iqr_price_flag", self.fences.outside("price")
        )
        return flagged_df.withColumn(
            "is_anomaly", col("iqr_price_flag") | col("iso_anomaly")
        )

    def anomalies(self, sales: DataFrame) -> DataFrame:
        """Return one row per flagged item, with the columns in ``ANOMALY_COLUMNS``."""
        return self.flag(sales).filter("is_anomaly").select(*ANOMALY_COLUMNS)


def flag_anomalies(
    sales: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Fit the detectors on ``sales`` and return every item with its anomaly flags."""
    return Detectors.fit(sales, settings).flag(sales)


def detect_anomalies(
    sales: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Fit the detectors on ``sales`` and return only the anomalous items."""
    return Detectors.fit(sales, settings).anomalies(sales)


def compute_anomaly_rate(flagged_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`flag_anomalies` output into counts per detector, their overlap and the anomaly rate."""
    counts_df = flagged_df.groupBy(*keys).agg(
        count("*").alias("item_count"),
        count_if("iqr_price_flag").alias("iqr_count"),
        count_if("iso_anomaly").alias("iso_count"),
        count_if(col("iqr_price_flag") & col("iso_anomaly")).alias("both_count"),
        count_if("is_anomaly").alias("anomaly_count"),
    )
    return counts_df.withColumn(
        "anomaly_pct", percentage("anomaly_count", "item_count")
    )


def count_anomalies_by_state(anomalies: DataFrame) -> DataFrame:
    """Count anomalies per non-null state, numbering the states in code-point order."""
    counts_df = (
        drop_null_keys(anomalies, [STATE]).groupBy(STATE).agg(*anomaly_count_aggs())
    )
    row_number = F.row_number().over(Window.orderBy(STATE))
    return counts_df.select(
        STATE, row_number.alias("sort_no"), "anomaly_count", "iqr_count"
    )


def filter_by_state(anomalies: DataFrame, state: str = ALL_STATES) -> DataFrame:
    """Filter anomalies to one customer state, or return all of them for ``ALL_STATES``."""
    return anomalies if state == ALL_STATES else anomalies.filter(col(STATE) == state)


def get_top_categories(
    anomalies: DataFrame, keys: Sequence[str] = (), top_n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the ``top_n`` non-null categories by anomaly count within each ``keys`` group, breaking ties by name."""
    counts_df = (
        drop_null_keys(anomalies, [*keys, CATEGORY])
        .groupBy(*keys, CATEGORY)
        .agg(*anomaly_count_aggs())
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc("anomaly_count"), CATEGORY)
    )
    ranked_df = counts_df.select(
        *keys, CATEGORY, rank.alias("category_rank"), "anomaly_count", "iqr_count"
    )
    return ranked_df.filter(col("category_rank") <= top_n)


def count_anomalies_by_order(anomalies: DataFrame) -> DataFrame:
    """Count anomalies per order using :func:`anomaly_count_aggs`."""
    return anomalies.groupBy("order_id").agg(*anomaly_count_aggs())


def diff_anomalies(
    before_df: DataFrame, after_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Compare :func:`count_anomalies_by_order` across two runs, labelling orders ``new``, ``cleared`` or ``kept``.

    ``updated`` is true for orders in ``updates_df``. Other orders can change too, because the detectors are refitted.
    """
    before_df = before_df.toDF("order_id", "anomalies_before", "iqr_before")
    after_df = after_df.toDF("order_id", "anomalies_after", "iqr_after")
    change_type = (
        when(isnull("anomalies_before"), "new")
        .when(isnull("anomalies_after"), "cleared")
        .otherwise("kept")
    )
    updated_orders_df = (
        updates_df.select("order_id").distinct().withColumn("updated", lit(True))
    )
    count_cols = ("anomalies_before", "anomalies_after", "iqr_before", "iqr_after")
    joined_df = before_df.join(after_df, "order_id", "full").join(
        updated_orders_df, "order_id", "left"
    )
    return joined_df.select(
        "order_id",
        change_type.alias("change"),
        isnotnull("updated").alias("updated"),
        *(zeroifnull(name).alias(name) for name in count_cols),
    )


def anomaly_count_aggs() -> list[Column]:
    """Return aggregate expressions that count all anomalies and those outside the IQR price fences."""
    return [
        count("*").alias("anomaly_count"),
        count_if("iqr_price_flag").alias("iqr_count"),
    ]

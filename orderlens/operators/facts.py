"""Cleaning rules and joins that build the order-item fact table from the raw tables.

Orders and items are cleaned and enriched separately while their rows are still narrow, then
combined in a final join. There are no broadcast hints: Spark chooses between broadcast and shuffle
based on table size, and the joins are structured so that skew join optimization can apply. IDs make
up most of the data shuffled for the fact table, so they are packed before the joins.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnan,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from orderlens.functions.ids import pack_id, unpack_id
from orderlens.functions.numbers import money_sum, nan_to_null, total
from orderlens.functions.times import month_key, parse_time
from orderlens.operators.frames import union_by_name, drop_null_keys
from orderlens.operators.quantiles import quantiles_from_counts, value_counts
from orderlens.session import check_skew_join_config, get_shuffle_parallelism
from orderlens.settings import (
    OUTLIER_QUANTILE,
    SOLD_STATUSES,
    TIME_FORMAT,
    CleanSettings,
)
from orderlens.sources.schemas import CATEGORY, ORDER_TIMES, PURCHASE_TIME, STATE
from orderlens.sources.scratch import cached, materialize
from orderlens.sources.tables import Tables

CUSTOMER_COLUMNS = (STATE, "customer_city")
CATEGORY_COLUMNS = ("product_category_name", CATEGORY)

# Maps each ID column of the fact table to the raw tables that contain it.
_TABLES_BY_ID_COLUMN = {
    "order_id": ("shop_orders", "order_items", "order_payments"),
    "customer_id": ("shop_orders", "customers"),
    "product_id": ("order_items", "products"),
    "seller_id": ("order_items",),
}

# An order with more items than this is a skewed key and must remain splittable across tasks.
MAX_UNSPLIT_ITEMS = 100_000
_ORDER_BUCKETS = 1024


@dataclass(frozen=True, eq=False)
class ItemJoinInputs:
    """DataFrames with packed IDs that are joined to the orders.

    ``prices`` feeds the price histogram; ``details`` and ``payments`` feed the fact table.
    ``split_orders`` is false when the items are known not to be skewed; see :func:`has_order_skew`.
    """

    prices: DataFrame
    details: DataFrame
    payments: DataFrame
    split_orders: bool = True

    def __iter__(self) -> Iterator[DataFrame]:
        """Support unpacking into the two item DataFrames: ``prices, details = join_inputs``."""
        return iter((self.prices, self.details))


def has_sold_status(statuses: Sequence[str] = SOLD_STATUSES) -> Column:
    """Return whether the order status counts as a sale; never null."""
    return col("order_status").isNotNull() & col("order_status").isin(*statuses)


def has_price() -> Column:
    """Return whether the item has a price; never null. Zero and negative prices are valid."""
    return col("price").isNotNull() & ~isnan("price")


def parse_order_times(orders: DataFrame, time_format: str = TIME_FORMAT) -> DataFrame:
    """Convert the order time columns to timestamps. Invalid strings become null and missing columns are skipped."""
    return orders.withColumns(
        {
            name: (
                parse_time(name, time_format)
                if data_type == "string"
                else col(name).cast("timestamp_ntz")
            )
            for name, data_type in orders.dtypes
            if name in ORDER_TIMES
        }
    )


def with_parsed_times(tables: Tables, time_format: str) -> Tables:
    """Return the tables with order timestamps parsed, so downstream steps do not need the format."""
    orders = parse_order_times(tables["shop_orders"], time_format)
    if time_format != TIME_FORMAT:
        # The explode blocks predicate pushdown of the not-null filter, which would parse each timestamp again.
        orders = orders.withColumn(PURCHASE_TIME, explode(array(PURCHASE_TIME)))
    return tables.replacing(shop_orders=orders)


def filter_sold_orders(
    orders: DataFrame, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    """Keep orders with a sold status and a valid purchase time, and add ``order_date`` and ``year_month``."""
    return (
        parse_order_times(orders.filter(has_sold_status(statuses)))
        .filter(col(PURCHASE_TIME).isNotNull())
        .withColumns(_calendar_columns())
    )


def filter_priced_items(items: DataFrame) -> DataFrame:
    """Keep items that have a price and add ``revenue``: price plus freight, treating missing freight as 0."""
    return (
        items.filter(has_price())
        .withColumn("freight_value", nan_to_null("freight_value"))
        .withColumn("revenue", _revenue_expr())
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments by order into ``total_payment`` (null if all values are missing) and ``payment_count``."""
    return payments.groupBy("order_id").agg(
        money_sum(nan_to_null("payment_value")).alias("total_payment"),
        count("*").alias("payment_count"),
    )


def with_customer(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add the customer's state and city; null if there is no match."""
    return orders.join(
        tables["customers"].select("customer_id", *CUSTOMER_COLUMNS),
        "customer_id",
        "left",
    )


def with_category(items: DataFrame, tables: Tables) -> DataFrame:
    """Add the product's category and its English name; null if there is no match.

    The lookup tables are joined one at a time because Spark has size statistics for each, but not for their join.
    """
    products = tables["products"].select("product_id", "product_category_name")
    categorised = items.join(products, "product_id", "left")
    return categorised.join(
        tables["category_translation"], "product_category_name", "left"
    )


def has_order_skew(items: DataFrame) -> bool:
    """Estimate whether any order has over ``MAX_UNSPLIT_ITEMS`` items. Affects only the query plan, not results.

    Items are counted per hash bucket to avoid shuffling IDs. A skewed order makes its bucket far larger than the smallest.
    """
    bucket_counts = items.groupBy(
        pmod(xxhash64("order_id"), lit(_ORDER_BUCKETS))
    ).count()
    non_empty_buckets, min_count, max_count = bucket_counts.agg(
        count("*"), F.min("count"), F.max("count")
    ).first()
    return (
        non_empty_buckets > 0
        and max_count - (min_count if non_empty_buckets == _ORDER_BUCKETS else 0)
        > MAX_UNSPLIT_ITEMS
    )


def join_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join items to their orders.

    Spark skips skew join optimization if the next operator could reuse the join's partitioning.
    The output ``order_id`` is therefore a new expression, so a downstream aggregation by order
    performs its own shuffle after partial aggregation.
    """
    check_skew_join_config(items.sparkSession)
    orders = orders.withColumnRenamed("order_id", "matched_order_id")
    return (
        items.join(orders, col("order_id") == col("matched_order_id"))
        .withColumn("order_id", coalesce("order_id", "matched_order_id"))
        .drop("matched_order_id")
    )


def outer_join_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join like :func:`join_items`, and add one row with ``has_item`` false for each order without items.

    Spark cannot split a skewed partition on the nullable side of an outer join, so those orders
    come from a separate anti join.
    """
    empty_orders = orders.join(
        items.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_by_name(
        [join_items(items, orders).withColumn("has_item", lit(True)), empty_orders]
    ).fillna({"has_item": False})


def build_sold_items(
    tables: Tables,
    attributes: Sequence[str] = (),
    statuses: Sequence[str] = SOLD_STATUSES,
) -> DataFrame:
    """Return one row per sold item, joining only the dimension tables needed for ``attributes``."""
    return join_items(*_prepare_items_and_orders(tables, attributes, statuses))


def build_sales_from_settings(tables: Tables, settings: CleanSettings) -> DataFrame:
    """Run :func:`build_sold_items` with the statuses and time format from ``settings``."""
    return build_sold_items(
        with_parsed_times(tables, settings.time_format), statuses=settings.statuses
    )


def aggregate_by_order(
    items: DataFrame, keys: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Aggregate items by order and ``keys`` into ``revenue``, ``item_count`` and any extra ``measures``."""
    measures = {"revenue": money_sum("revenue"), "item_count": count("*"), **measures}
    return items.groupBy("order_id", *keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def build_order_sales(
    tables: Tables, keys: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Apply :func:`aggregate_by_order` to the priced items and join the result to the sold orders.

    Items are aggregated before the join, so map-side aggregation shrinks skewed orders.
    """
    items, orders = _prepare_items_and_orders(tables, keys, SOLD_STATUSES)
    return aggregate_by_order(
        items, [key for key in keys if key in items.columns], **measures
    ).join(orders, "order_id")


def joined_rows(tables: Tables) -> DataFrame:
    """Join the six raw tables without filtering, keeping orders that have no items."""
    orders = _with_order_details(
        tables["shop_orders"], _aggregate_order_payments(tables), tables
    )
    joined = outer_join_items(tables["order_items"], orders)
    amounts = {name: nan_to_null(name) for name in ("price", "freight_value")}
    return (
        with_category(joined, tables)
        .withColumns(amounts)
        .select(_joined_column_names(tables))
    )


@contextmanager
def shared_items(tables: Tables) -> Iterator[ItemJoinInputs]:
    """Cache items and payment totals for reuse when cleaning several order exports against the same tables.

    Both are partitioned by ``order_id``, so they are not reshuffled for each export. Skewed items are cached
    without repartitioning instead, so each export's join shuffles them and splits the skewed partition.
    """
    packed_tables, _ = _with_packed_ids(tables)
    uncached_inputs = _build_item_join_inputs(tables)
    split_orders = has_order_skew(tables["order_items"])
    items = with_category(packed_tables["order_items"], packed_tables)
    if not split_orders:
        items = items.repartition(
            get_shuffle_parallelism(items.sparkSession), "order_id"
        ).sortWithinPartitions("order_id")
    with cached(items), cached(
        uncached_inputs.payments.sortWithinPartitions("order_id")
    ) as payments:
        # The price histogram must count each item once, even if the category join fans out.
        prices = (
            uncached_inputs.prices
            if _has_duplicate_category_keys(tables)
            else _select_item_prices(items)
        )
        yield ItemJoinInputs(
            prices, filter_priced_items(items).drop("revenue"), payments, split_orders
        )


def fact_rows(
    tables: Tables,
    statuses: Sequence[str] = SOLD_STATUSES,
    items: ItemJoinInputs | None = None,
    split_orders: bool = True,
) -> DataFrame:
    """Build the fact table without the outlier flag: one row per sold item, including duplicate order lines.

    ``total_payment`` is an order-level value repeated on each item, so it must not be summed.
    ``split_orders`` lets Spark split skewed orders, at the cost of a third shuffle of the orders.
    """
    packed_tables, id_columns = _with_packed_ids(tables)
    # Computing these columns after the joins is cheaper than shuffling them.
    derived_columns = {"revenue": _revenue_expr(), **_calendar_columns()}
    join_inputs = items or _build_item_join_inputs(tables)
    sold_orders = filter_sold_orders(packed_tables["shop_orders"], statuses).drop(
        *derived_columns
    )
    joined = join_items(
        join_inputs.details,
        _with_order_details(
            sold_orders, join_inputs.payments, packed_tables, split_orders
        ),
    )
    facts = joined.withColumns(
        {**derived_columns, **{name: unpack_id(name) for name in id_columns}}
    )
    return facts.select(*_joined_column_names(tables), *derived_columns)


def price_outlier_flag(
    sales: DataFrame, quantile: float = OUTLIER_QUANTILE, weight: str | None = None
) -> Column:
    """Eagerly compute the price quantile of ``sales`` and return a predicate for prices strictly above it."""
    return _above_quantile(value_counts(sales, "price", weight=weight), quantile)


def build_price_histogram(
    tables: Tables,
    settings: CleanSettings = CleanSettings(),
    items: ItemJoinInputs | None = None,
    split_orders: bool = True,
    totals: Observation | None = None,
) -> DataFrame:
    """Materialize a small table of row counts for :func:`joined_rows`, computed in one pass over a few columns.

    ``rows`` is the count per ``is_dated`` and ``sold_price``, which is null unless the row is a sale.
    Only each item's order ID and price are shuffled. ``split_orders`` lets Spark split skewed orders,
    at the cost of a second shuffle of both tables' IDs; see :func:`has_order_skew`.

    The write populates ``totals`` with ``joined_rows``, ``dated_rows``, ``fact_rows`` and ``distinct_prices``.
    """
    packed_tables, _ = _with_packed_ids(tables)
    orders = with_parsed_times(packed_tables, settings.time_format)["shop_orders"]
    is_dated = col(PURCHASE_TIME).isNotNull()
    order_flags = orders.select(
        "order_id",
        is_dated.alias("is_dated"),
        has_sold_status(settings.statuses).alias("is_sold"),
    )
    prices = (items or _build_item_join_inputs(tables)).prices
    sold_price = when(col("is_dated") & col("is_sold"), col("price")).alias(
        "sold_price"
    )
    joined = (
        outer_join_items(prices, order_flags)
        if split_orders
        else order_flags.join(prices, "order_id", "left")
    )
    histogram = joined.groupBy("is_dated", sold_price).agg(count("*").alias("rows"))
    if totals is not None:
        histogram = histogram.observe(
            totals,
            total("rows").alias("joined_rows"),
            total("rows", col("is_dated")).alias("dated_rows"),
            total("rows", isnotnull("sold_price")).alias("fact_rows"),
            count("sold_price").alias("distinct_prices"),
        )
    return materialize(histogram)


def build_fact_orders(
    tables: Tables,
    settings: CleanSettings = CleanSettings(),
    census: DataFrame | None = None,
    items: ItemJoinInputs | None = None,
    split_orders: bool = True,
    distinct_prices: int | None = None,
) -> DataFrame:
    """Build the fact table. The outlier threshold comes from a first pass over prices, so wide rows are built once.

    Pass the result of :func:`build_price_histogram` as ``census`` to skip that pass, and its ``distinct_prices``
    to avoid scanning it for a count. Pass ``items`` from :func:`shared_items` to avoid reshuffling them.
    """
    tables = with_parsed_times(tables, settings.time_format)
    if census is None:
        totals = Observation()
        price_counts = value_counts(
            build_sold_items(tables, statuses=settings.statuses), "price", totals=totals
        )
        distinct_prices = totals.get["size"]
    else:
        price_counts = (
            drop_null_keys(census, ["sold_price"])
            .select("sold_price", "rows")
            .toDF("value", "weight")
        )
    is_outlier = _above_quantile(
        price_counts, settings.outlier_quantile, distinct_prices
    )
    return fact_rows(tables, settings.statuses, items, split_orders).withColumn(
        "price_outlier", is_outlier
    )


def _above_quantile(
    price_counts: DataFrame, quantile: float, size: int | None = None
) -> Column:
    threshold = quantiles_from_counts(
        price_counts, {"cut": quantile}, size=size
    ).first()["cut"]
    return lit(False) if threshold is None else col("price") > threshold


def _calendar_columns() -> dict[str, Column]:
    return {
        "order_date": col(PURCHASE_TIME).cast("date"),
        "year_month": month_key(PURCHASE_TIME),
    }


def _revenue_expr() -> Column:
    return col("price") + zeroifnull("freight_value")


def _build_item_join_inputs(tables: Tables) -> ItemJoinInputs:
    packed_tables, _ = _with_packed_ids(tables)
    details = with_category(
        filter_priced_items(packed_tables["order_items"]).drop("revenue"), packed_tables
    )
    return ItemJoinInputs(
        _select_item_prices(packed_tables["order_items"]),
        details,
        _aggregate_order_payments(packed_tables),
    )


def _select_item_prices(items: DataFrame) -> DataFrame:
    return items.select("order_id", nan_to_null("price").alias("price"))


def _aggregate_order_payments(tables: Tables) -> DataFrame:
    return payment_totals(tables["order_payments"]).drop("payment_count")


def _has_duplicate_category_keys(tables: Tables) -> bool:
    """Return whether products or translations have duplicate join keys, which can fan out :func:`with_category`."""
    join_key_by_table = {
        "products": "product_id",
        "category_translation": "product_category_name",
    }
    keys = union_by_name(
        tables[table].select(key) for table, key in join_key_by_table.items()
    )
    return (
        not keys.dropna(how="all")
        .groupBy(keys.columns)
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def _with_packed_ids(tables: Tables) -> tuple[Tables, list[str]]:
    """Pack ID columns that are strings in every table containing them; return the tables and those column names."""
    id_columns = [
        name
        for name, table_names in _TABLES_BY_ID_COLUMN.items()
        if all((name, "string") in tables[t].dtypes for t in table_names)
    ]

    def read_packed(table: str) -> DataFrame:
        return tables[table].withColumns(
            {
                name: pack_id(name)
                for name in id_columns
                if table in _TABLES_BY_ID_COLUMN[name]
            }
        )

    return Tables(read_packed), id_columns


def _prepare_items_and_orders(
    tables: Tables, attributes: Sequence[str], statuses: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    items = filter_priced_items(tables["order_items"])
    orders = filter_sold_orders(tables["shop_orders"], statuses)
    if set(attributes) & set(CATEGORY_COLUMNS):
        items = with_category(items, tables)
    if set(attributes) & set(CUSTOMER_COLUMNS):
        orders = with_customer(orders, tables)
    return items, orders


def _with_order_details(
    orders: DataFrame, totals: DataFrame, tables: Tables, split_orders: bool = True
) -> DataFrame:
    """Add payment totals and customer columns to the orders.

    If payments are joined last, the items join reuses their ``order_id`` partitioning and cannot split skewed keys.
    """
    if split_orders:
        return with_customer(orders.join(totals, "order_id", "left"), tables)
    return with_customer(orders, tables).join(totals, "order_id", "left")


def _joined_column_names(tables: Tables) -> list[str]:
    names = [
        *tables["shop_orders"].columns,
        *tables["order_items"].columns,
        "total_payment",
        *CUSTOMER_COLUMNS,
        *tables["category_translation"].columns,
    ]
    return list(dict.fromkeys(names))

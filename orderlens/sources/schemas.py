"""Schemas of the marketplace's raw tables, as exported by the source system."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STATE = "customer_state"
CATEGORY = "product_category_name_english"

# Order lifecycle timestamps. Only the purchase time is required.
PURCHASE_TIME = "order_purchase_timestamp"
ORDER_TIMES = (
    PURCHASE_TIME,
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_ORDER_COLUMNS = dict.fromkeys(
    ("order_id", "customer_id", "order_status", *ORDER_TIMES), _TEXT
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ARCHIVE_SCHEMAS = {
    "shop_orders": _build_schema(**_ORDER_COLUMNS),
    "order_items": _build_schema(
        order_id=_TEXT,
        order_item_id=_LONG,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TEXT,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "order_payments": _build_schema(
        order_id=_TEXT,
        payment_sequential=_INT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    "order_reviews": _build_schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TEXT,
        review_answer_timestamp=_TEXT,
    ),
    "customers": _build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "products": _build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_photos_qty=_INT,
        product_weight_g=_INT,
        product_length_cm=_INT,
        product_height_cm=_INT,
        product_width_cm=_INT,
    ),
    "sellers": _build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=_TEXT,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "category_translation": _build_schema(
        product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
}

SCHEMAS = {
    **ARCHIVE_SCHEMAS,
    "order_updates": _build_schema(
        update_id=_LONG, changed_at=TimestampNTZType(), **_ORDER_COLUMNS
    ),
    "csv_records": _build_schema(
        record_id=_LONG, drop_no=_INT, table_name=_TEXT, record_text=_TEXT
    ),
}

# Tables that also arrive as unparsed records in csv_records.
RECORD_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")

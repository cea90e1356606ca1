"""A small marketplace dataset covering data quality edge cases. All data, including malformed text, is synthetic."""

from datetime import datetime

NAN = float("nan")


def order(
    order_id,
    customer_id,
    status,
    purchased_at,
    delivered_at=None,
    estimated_delivery=None,
) -> tuple:
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        purchased_at,
        None,
        delivered_at,
        estimated_delivery,
    )


def item(order_id, order_item_id, product_id, seller_id, price, freight) -> tuple:
    return (
        order_id,
        order_item_id,
        product_id,
        seller_id,
        "2024-01-01 00:00:00",
        price,
        freight,
    )


def update(update_id, day, *order_fields) -> tuple:
    return update_id, datetime(2025, 3 + day // 32, day % 32), *order(*order_fields)


ORDERS = [
    order(
        "o1",
        "c1",
        "delivered",
        "2024-01-15 10:00:00",
        "2024-01-20 22:00:00",
        "2024-01-20 00:00:00",
    ),
    order("o2", "c2", "shipped", "2024-01-31 23:59:59"),
    order("o3", "c9", "invoiced", "2024-02-01 00:00:00"),
    order("o4", "c1", "canceled", "2024-02-02 08:00:00"),
    order("o5", "c1", "delivered", "not-a-date"),
    order("o6", "c2", "delivered", "2024-02-03 09:00:00", "2024-02-01 00:00:00"),
    order("o7", None, None, "2024-02-04 09:00:00"),
    order("o8", "c1", "Delivered", "2024-02-30 09:00:00"),
    # This purchase time falls in a DST gap, so it does not exist in the session time zone.
    order(
        "o9",
        "c3",
        "delivered",
        "2024-03-10 02:30:00",
        "2024-03-12 02:30:00",
        "2024-03-11 00:00:00",
    ),
    order("o10", None, "delivered", "2024-05-05 05:05:05", "2024-05-05 05:05:05", ""),
    order("o11", "c4", "delivered ", "2024-05-06 00:00:00"),
    order(
        "o12",
        "c4",
        "delivered",
        "2024-05-07 00:00:00\n",
        "2024-05-08T00:00:00",
        "0000-01-01 00:00:00",
    ),
    order(
        "o13",
        "c4",
        "delivered",
        "2024-06-01 00:00:00",
        "2024-06-09 00:00:00",
        "17/08/2024 14:05",
    ),
]

ITEMS = [
    item("o1", 1, "p1", "s1", 100.0, 10.0),
    item("o1", 1, "p1", "s1", 100.0, 10.0),
    item("o1", 2, "p2", "s2", 50.0, None),
    item("o2", 1, "p3", "s1", 20.0, 5.0),
    item("o2", 2, "p1", "s1", None, 5.0),
    item("o2", 3, "p1", "s1", NAN, 5.0),
    item("o3", 1, "p9", "s9", 30.0, 3.0),
    *(
        item(order_id, 1, "p1", "s1", 10.0, 1.0)
        for order_id in ("o4", "o5", "o7", "o8", "o11", "o12", "o99")
    ),
    *(
        item("o9", order_item_id, "p1", "s1", 40.0 + order_item_id, 4.0)
        for order_item_id in range(1, 9)
    ),
    item("o9", 9, "p5", "s2", 9000.0, 800.0),
    item("o9", 9, "p5", "s2", 9000.0, 800.0),
    item("o10", 1, None, None, 0.0, NAN),
    item("o10", 2, "p4", "s2", 1.005, 0.0),
    item("o13", 1, "p1", "s1", -2500.0, 12.5),
]

UPDATES = [
    update(1, 5, "o1", "c1", "canceled", "2024-01-15 10:00:00"),
    update(2, 3, "o1", "c1", "delivered", "2024-01-15 10:00:00"),
    update(3, 4, "o2", "c2", "canceled", "2024-01-31 23:59:59"),
    update(4, 4, "o2", "c1", "delivered", "2024-04-01 00:00:00"),
    update(4, 4, "o2", "c1", "delivered", "2024-04-01 00:00:00"),
    update(5, 6, "o99", "c2", "shipped", "2024-07-01 12:00:00"),
    update(6, 7, "o3", "c9", "invoiced", "2024-02-01 00:00:00"),
    update(7, 40, "o3", None, None, None),
    update(8, 8, "o4", "c1", "invoiced", "2024-05-02 08:00:00"),
]

ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"

RECORDS = [
    (1, "order_items", "\ufeff" + ITEM_HEADER),
    (1, "order_items", ""),
    (1, "order_items", "a,1,p,s,2024-01-01 00:00:00,10.50,2"),
    (1, "order_items", "a,1,p,s,2024-01-01 00:00:00,10.50,2"),
    (1, "order_items", '"a","+2","NA","",never,"-.5",#N/A N/A'),
    (1, "order_items", ITEM_HEADER),
    (1, "order_items", " "),
    (1, "order_reviews", 'r1,a,5,"""quoted""","one, two\r\nthree\\", ,None'),
    (1, "order_reviews", 'r2,a,-7, NA,"' + 'long ""text"", 😀\n' * 5000 + '",,'),
    (1, "order_reviews", "r3,a,3000000000,,,,"),
    (1, "order_reviews", "r4,a,4.0,,,,"),
    (1, "order_reviews", ",,,,,,"),
    (1, "sellers", "not,a,known,table"),
    (3, "order_items", 'b,1,p,s,,"12,50",1'),
    (3, "order_items", "b,99999999999999999999,p,s,,1,1e3"),
    (3, "order_items", "b,3,p,s,, 1,1"),
    (3, "order_items", "b,4,p,s,,1.2.3,1"),
    (3, "order_items", "b,5,p"),
    (3, "order_items", "b,tbd,p,s,,1,1,"),
    (
        3,
        "order_payments",
        "order_id,payment_sequential,payment_type,payment_installments,payment_value",
    ),
    (3, "order_items", '"a",1,p,s,2024-01-01 00:00:00,10.50,2'),
    (4, "sellers", "only,an,unknown,table"),
    (5, "order_items", "a,+2,,,never,-.5,"),
    (5, "order_items", 'b,1,p,s,NULL,"12,50",1'),
    (5, "order_items", "b,5,p"),
]

EDGE_CASE_TABLES = {
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": [
        ("o1", 1, "card", 1, 135.0),
        ("o1", 1, "card", 1, 135.0),
        ("o2", 1, "wallet", 0, 24.99),
        ("o2", 2, None, None, NAN),
        ("o9", 1, "card", 2, 30000.0),
        ("o10", 1, "card", 1, None),
        ("o13", 1, "card", 1, 0.1),
        ("o13", 2, "wallet", 1, 0.2),
        ("o13", 3, "gift_code", 1, -0.3),
        ("o98", 1, "card", 1, 5.0),
    ],
    "order_reviews": [
        ("r1", "o1", 5, "NA", 'said "fine",\r\nthen left\\', None, None),
        ("r1", "o1", 5, "NA", 'said "fine",\r\nthen left\\', None, None),
        ("r2", "o1", 2, "", " 😀 ", None, None),
        ("r2", "o9", 2, None, None, None, None),
        ("r3", "o2", 9, None, None, None, None),
        ("r4", "o3", None, None, None, None, None),
        ("r5", "o97", 4, None, None, None, None),
    ],
    "customers": [
        ("c1", "u1", "01000", 'lima, "old town"', "KV"),
        ("c2", "u1", "02000", " two\nlines\\", "kv"),
        ("c3", None, None, "NA", "KV "),
        ("c4", "u4", "03000", "", None),
        ("c5", "u5", "01000", "sé", "ZM"),
    ],
    "products": [
        ("p1", "livro", 1, 100, 1, 1, 1),
        ("p2", None, None, None, None, None, None),
        ("p3", "Livro", 1, 100, 1, 1, 1),
        ("p4", "vazio", 1, 100, 1, 1, 1),
        ("p5", "revista", 1, 100, 1, 1, 1),
    ],
    "sellers": [
        ("s1", "01000", "lima", "KV"),
        ("s2", "02000", None, None),
        ("s3", None, None, "ZM"),
    ],
    "geolocation": [
        ("01000", -23.5, -46.6, "lima", "KV"),
        ("01000", -23.5, -46.6, "lima", "KV"),
        ("01000", 0.0, 0.0, None, None),
        ("02000", -3.0, -60.0, None, None),
        ("02000", -4.0, -61.0, None, None),
        ("02000", 80.0, None, None, None),
        ("03000", NAN, -50.0, None, None),
        (None, 1.0, 1.0, None, None),
    ],
    "category_translation": [
        ("livro", "books"),
        ("revista", "books"),
        ("vazio", None),
        ("sobra", "unused"),
    ],
    "order_updates": UPDATES,
    "csv_records": [(record_id, *record) for record_id, record in enumerate(RECORDS)],
}

"""A small edge-case shop dataset in which nearly every row has a data quality issue.

All data is synthetic, and the malformed CSV and JSON records are intentional.
"""

from datetime import datetime, timedelta
from math import nan

from ordertrail.schemas import APPROVED, DELIVERED, REVIEWED, SHIPPED
from tests.shop import (
    make_customer,
    day,
    make_export_file,
    make_event,
    make_event_json,
    item,
    make_order_item,
    make_message,
    order,
    make_product,
    make_review,
    make_stored_events,
)

TICK = timedelta(microseconds=1)
AS_OF = datetime(2025, 3, 1)
FAR_AHEAD = datetime(2077, 7, 7)

# FULLWIDTH_LETTER sorts before EMOJI by code point, but after it by UTF-16 code unit.
FULLWIDTH_LETTER = "\uff21"
EMOJI = "\U0001f9f8"

CUSTOMERS = [
    make_customer("c1"),
    make_customer("c2", "BB", "S\u00e3o Birch"),
    make_customer("c3", "BB", "Sa\u0303o Birch"),
    make_customer("c4", None, None),
    make_customer("c5", "aa", ' Alder, "Upper" '),
    make_customer("", "CC"),
    make_customer("never_ordered", "DD"),
]

PRODUCTS = [
    make_product("p1"),
    make_product("p2", "caf\u00e9"),
    make_product("p3", None),
    make_product(FULLWIDTH_LETTER, FULLWIDTH_LETTER),
    make_product(EMOJI, EMOJI),
    make_product("never_sold", "dust"),
]

ORDERS = [
    order("o1"),
    order("same_moment", times=[day(0)] * 4),
    order("placed_only", "c2", [day(40) + TICK], "created"),
    order("no_times", "c2", []),
    order("no_purchase", "c3", [None, day(2), None, day(9)]),
    order("backwards", "c3", [day(9), day(8), day(8), day(1)]),
    order("far_ahead", "c1", [FAR_AHEAD, None, None, FAR_AHEAD]),
    order("on_the_edge", "c1", [AS_OF, AS_OF + TICK]),
    order(
        "before_1970",
        "c5",
        [datetime(1969, 12, 31, 23, 59, 59, 500_000), day(0)],
        "canceled",
    ),
    order("no_customer", None, status=None),
    order("blank_customer", ""),
    order(
        "stranger", "unknown", [day(200), day(201), day(202), day(290)], " Delivered"
    ),
    order("no_place", "c4", [day(365.5), day(365.6), day(365.7), day(367)]),
    order("no_lines", "c2", status="out_of_stock"),
    order("no_prices", "c2"),
    order("refund", "c3", [day(190)]),
    order("", "c1"),
    order(" ", "c5"),
    *[
        order(f"wholesale{order_number}", f"c{order_number}")
        for order_number in range(1, 5)
    ],
]

ORDER_ITEMS = [
    make_order_item("o1", 2, "p2", 0.1, 0.2),
    make_order_item("o1", 1, "p3", 0.2, 0.1),
    make_order_item("o1", 3, "p1", 5.0),
    make_order_item("o1", 3, "p1", 5.0),
    make_order_item("o1", 3, "p1", 4.35),
    make_order_item("o1", 3, "p1", None, None),
    make_order_item("o1", None, "p1"),
    make_order_item("same_moment", 1, FULLWIDTH_LETTER, 12_345_678.9),
    make_order_item("same_moment", 1, EMOJI, 12_345_678.9),
    make_order_item("placed_only", None, "p2"),
    make_order_item("placed_only", 1, None),
    make_order_item("placed_only", 2, ""),
    make_order_item("backwards", 1, "unknown", 0.0, -0.0),
    make_order_item("no_prices", 1, "p1", None, None),
    make_order_item("no_prices", 1, "p1", None, None),
    make_order_item("refund", 1, "p2", -20.1, 0.0),
    *[
        make_order_item(order_id)
        for order_id in ("far_ahead", "on_the_edge", "stranger", "no_place", "", " ")
    ],
    make_order_item("unknown_order"),
    make_order_item(None),
    make_order_item(None, None, None, None, None),
    *[
        make_order_item(
            f"wholesale{order_number}", line_number, f"w{line_number}", 0.07
        )
        for order_number in range(1, 5)
        for line_number in range(20 * order_number, 20 * order_number + 70)
    ],
]

REVIEWS = [
    make_review("r1", "o1", 4, comment='two\nlines, a "quote" and a \\'),
    make_review("r1", "o1", 4),
    make_review("r2", "o1", 1),
    make_review("r1", "same_moment", 2, day(0)),
    make_review(None, "placed_only", 3, day(41)),
    make_review(None, "placed_only", 3, day(42)),
    make_review("early", "stranger", 1, day(210)),
    make_review("late", "stranger", 2, day(300), comment="\r\n"),
    make_review("undated", "no_prices", 5, None),
    make_review("ahead", "backwards", 5, FAR_AHEAD),
    *[make_review("off_scale", "no_lines", score) for score in (None, -1, 0, 6)],
    *[make_review("orphan", order_id) for order_id in (None, "", "unknown_order")],
    make_review(None, None, None, None),
]

_T1 = "2025-01-02 03:04:05"
_T2 = "2025-01-03 00:00:00"

EXPORT_FILES = [
    make_export_file(
        "orders_b.csv",
        "shop_orders",
        f"new1,c1,created,{_T1},,,",
        f"new1,c2,approved,{_T2},{_T2},,",
        f'placed_only,c2,"on hold, ""really""",{_T1},{_T2},,',
        "no_times,c2,delivered,,,,",
        f",c1,created,{_T1},,,",
        "bad_day,c1,created,2025-02-30 00:00:00,,,",
        "bad_hour,c1,created,2025-01-01 24:00:00,,,",
        "date_only,c1,created,2025-01-01,,,",
        "short,c1",
        f"long,c1,created,{_T1},,,,",
        line_end="\r\n",
    ),
    make_export_file(
        "orders_a.csv", "shop_orders", f"new1,c3,shipped,{_T2},,{_T2},", "", "o1,,,,,,"
    ),
    make_export_file(
        "orders_0.csv", "shop_orders", f"new2,,,,,,{_T1}", landed=day(371)
    ),
    make_export_file(
        "items_1.csv",
        "order_items",
        "o1,3,p1,99.99,1.00",
        "o1,4,p1,1.10,",
        "o1,4,p1,2.20,0.50",
        "new1,1,p2,-3,0",
        "no_prices,2,p1,,",
        "o1,,p1,1.00,1.00",
        'o1,5,p1,"1,50",1.00',
        "o1,6.5,p1,1.00,1.00",
        "o1,7,p1,NaN,1.00",
        "o1,8,p1, 1.00,1.00",
        "o1,99999999999,p1,1.00,1.00",
    ),
    make_export_file(
        "items_2.csv", "order_items", "o1,4,p1,3.30,0.50", landed=day(369)
    ),
    make_export_file(
        "reviews.csv",
        "order_reviews",
        f'r9,o1,5,"first\r\n\r\nthird, ""quoted"" \\ {EMOJI}",{_T1}',
        f'r9,o1,10,"",{_T1}',
        f"r9,o1,five,  padded  ,{_T1}",
        "r9,o1,-1,ends in \\,yesterday",
        " ",
        ",,,,",
        line_end="\r\n",
    ),
    make_export_file("marked.csv", "shop_products")
    | {"file_text": "\ufeffid,name\n\np9,toys"},
    make_export_file(
        "customers.csv", "shop_customers", 'c9,AA,"Elm, East"', "c9,12,3.5"
    ),
    make_export_file("other.csv", "suppliers", "1,2"),
    make_export_file("header_only.csv", "shop_orders"),
    make_export_file("empty.csv", "order_items") | {"file_text": ""},
    make_export_file("null.csv", "order_reviews") | {"file_text": None},
]

_ITEMS = [
    item(2, "p2", 7.5, category=None),
    item(1),
    item(1, price=3.0),
    item(None),
    item(3, ""),
]

EVENTS = make_stored_events(
    make_event("e1", customer_id=""),
    make_event("e1", items=_ITEMS, order_value=40.5, freight_value=5.0, item_count=4),
    make_event(
        "e1",
        items=[item(1, price=1.0), item(9)],
        occurred_at=day(45),
        customer_city="Alder",
    ),
    make_event("e1", order_value=-0.01),
    make_event("reloaded", items=_ITEMS, ingested_at=day(300), customer_city="Alder"),
    make_event("same", APPROVED, occurred_at=day(1) + TICK),
    make_event("same", APPROVED, occurred_at=day(1) + TICK, ingested_at=None),
    make_event("shipped", SHIPPED, occurred_at=day(2), item_count=2**40),
    make_event("delivered", DELIVERED, occurred_at=AS_OF, order_value=0.0),
    make_event("too_late", DELIVERED, occurred_at=AS_OF + TICK, order_id="o2"),
    make_event("stream-o1", source="stream", product_category="toys"),
    make_event(
        "no_time",
        order_id="o2",
        occurred_at=None,
        order_value=None,
        items=[item(price=None)],
    ),
    make_event(
        "no_items",
        order_id="o3",
        items=[],
        customer_state=None,
        occurred_at=day(7) - TICK,
    ),
    make_event(
        "null_item",
        order_id="o4",
        items=[None],
        customer_city=EMOJI,
        customer_state="BB",
    ),
    make_event(
        "wide",
        order_id="o5",
        occurred_at=day(7),
        customer_city=FULLWIDTH_LETTER,
        customer_state="BB",
    ),
    make_event(
        "tie",
        order_id="o6",
        items=[item(category=EMOJI), item(2, category=FULLWIDTH_LETTER)],
    ),
    make_event("ahead", order_id="o7", occurred_at=FAR_AHEAD, items=[item(price=-5.0)]),
    *[
        make_event(f"order {order_id}", order_id=order_id, items=[item()])
        for order_id in (None, "", " ")
    ],
    *[
        make_event(f"type {event_type}", event_type, source=None)
        for event_type in (None, "", "ORDER_PLACED", "a/b=c")
    ],
    make_event(None, order_id="o8", items=[item()]),
    make_event("", order_id="o9"),
    make_event("no_payload") | {"payload": None},
    make_event("hollow") | {"payload": {}},
    make_event("v1", REVIEWED, review_score=6, review_id="r1"),
    make_event("v1", REVIEWED, review_score=0, col4=2, review_id="r1"),
    make_event("v1", REVIEWED, review_id="r2"),
    make_event(
        "v2", REVIEWED, review_score=None, col4=1, occurred_at=None, customer_id=None
    ),
    make_event("v3", REVIEWED, review_score=0),
    make_event("v4", REVIEWED, review_score=4, col4=1, occurred_at=FAR_AHEAD),
    make_event("v5", REVIEWED, order_id=""),
    make_event(None, REVIEWED),
    make_event("v6", REVIEWED) | {"payload": None},
)

_MESSAGE_VALUES = [
    make_event_json("m1", order_value=-1),
    make_event_json(
        "m1", customer_state=nan, customer_city="NaN town", product_category="toys"
    ),
    make_event_json(
        "m1", customer_state="BB", order_value=99.99, product_category=EMOJI
    ),
    make_event_json("m2", APPROVED, occurred_at=day(1) + TICK, order_status="approved"),
    make_event_json(
        "m3", DELIVERED, occurred_at=day(8), order_value="many", item_count=2**40
    ),
    make_event_json(
        "m4", order_id="o2", customer_id="c2", product_category=FULLWIDTH_LETTER
    ),
    make_event_json(
        "m5", APPROVED, order_id="o2", order_value=nan, extra={"deep": [1, None]}
    ),
    make_event_json(
        "m6", APPROVED, order_id="o3", customer_id="unknown", customer_state=None
    ),
    make_event_json(
        "m7", order_id="o4", occurred_at=FAR_AHEAD, freight_value=1e-2, flag=True
    ),
    make_event_json(
        "m8", order_id="o5", occurred_at="2024-02-30 00:00:00", order_value=None
    ),
    make_event_json(
        "m9", order_id="o6", occurred_at="2024-01-01T00:00:00", item_count="few"
    ),
    make_event_json("m10", None, order_id="o7", customer_city='"NaN", \\ NaN\n'),
    make_event_json("m11", order_id=""),
    make_event_json("m12", customer_id=nan),
    make_event_json(""),
    make_event_json(None, order_id="o8"),
    make_event_json(
        "long", order_id="o9", customer_state=nan, customer_city='"x' * 50_000
    ),
    make_event_json("cut")[:-1],
    make_event_json("trailing") + " and more",
    make_event_json("twice") * 2,
    '{"event_id": "inner part"}, "source": "stream"',
    "{}, {}",
    ' { "payload" : 7, "event_\\u0069d" : "spaced" } ',
    "{'event_id': 'single quotes'}",
    *[
        "{}",
        "[]",
        f"[{make_event_json('listed')}]",
        "null",
        "NaN",
        "12",
        '"text"',
        "",
        None,
    ],
]

MESSAGES = [
    *[
        make_message(offset, value)
        for offset, value in enumerate(_MESSAGE_VALUES, start=5)
    ],
    *[
        make_message(offset, value)
        for offset, value in enumerate(_MESSAGE_VALUES[:3], start=5)
    ],
    make_message(6, _MESSAGE_VALUES[1]),
    make_message(
        2**40,
        make_event_json("m13", SHIPPED, order_id="o3", occurred_at=day(5)),
        day(60),
    ),
    make_message(
        0, make_event_json("m14", order_id="o10", occurred_at=day(-3)), day(-3), 1, None
    ),
    make_message(
        2, make_event_json("m15", order_id="o11", occurred_at=day(3) + TICK), day(3), 1
    ),
    make_message(
        3,
        make_event_json("m16", APPROVED, order_id="o12", occurred_at=day(65)),
        day(65),
        1,
    ),
    *[make_message(9, None, day(70), 7)] * 2,
]

TABLES = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": REVIEWS,
    "export_files": EXPORT_FILES,
    "stored_events": EVENTS[::-1],
    "order_messages": MESSAGES,
}

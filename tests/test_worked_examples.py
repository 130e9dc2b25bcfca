"""Tests for reports and audits against hand-calculated results on a small dataset."""

from datetime import date

import pytest

from ordertrail.catalog import JOBS
from ordertrail.schemas import APPROVED, DELIVERED, REVIEWED
from tests.comparison import assert_same_rows, rows
from tests.shop import (
    make_customer,
    day,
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

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

SHOP = {
    "shop_customers": [make_customer("c1"), make_customer("c2", "BB")],
    "shop_products": [
        make_product("p1"),
        make_product("p2"),
        make_product("p3", "tools"),
    ],
    "shop_orders": [
        order("o1", "c1", [day(0), day(1), day(2), day(5)]),
        order("o2", "c1", [day(31), None, day(33), day(32)]),
        order("o3", "c2", [day(7)]),
        order("o4", "stranger", []),
    ],
    "order_items": [
        *[make_order_item(order_id) for order_id in ("o1", "o2", "o3")],
        *[make_order_item(order_id, 2, "p2", 20.0) for order_id in ("o1", "o2", "o3")],
        make_order_item("o1", price=50.0),
        make_order_item("lost", 1, "p3", 5.0),
    ],
    "order_reviews": [
        make_review("r1", "o1", 5),
        make_review("r2", "o1", 2, day(7)),
        make_review("r3", "o3", 1),
    ],
    "stored_events": make_stored_events(
        make_event(
            "e1", freight_value=1.0, item_count=1, items=[item()], customer_city="Alder"
        ),
        make_event(
            "e1", order_value=99.0, freight_value=1.0, item_count=1, items=[item()]
        ),
        make_event("e2", DELIVERED, occurred_at=day(5), customer_state="CC"),
        make_event("e3", order_id="o2", occurred_at=day(31), order_value=None),
        make_event(
            "e4",
            order_id="o3",
            occurred_at=day(32),
            order_value=30.0,
            freight_value=3.0,
            item_count=1,
            items=[item(1, "p3", 30.0, 3.0, "tools")],
        ),
        make_event("v1", REVIEWED),
        make_event("v2", REVIEWED, review_score=0, col4=2),
    ),
    "order_messages": [
        make_message(3, make_event_json("m1"), day(0)),
        *[make_message(4, make_event_json("m2"), day(0.5))] * 3,
        make_message(8, make_event_json("m3"), day(9)),
    ],
}

EXPECTED = {
    "dashboard_headline_kpis": [(40.0, 20.0, 2, 3)],
    "category_revenue_ranking": [
        ("tools", 1, 1, 30.0, 3.0, 0.75, 1),
        ("toys", 1, 1, 10.0, 1.0, 0.25, 2),
    ],
    "weekly_orders_peak": [(JANUARY, 1, 1, False), (date(2024, 1, 29), 2, 2, True)],
    "state_order_summary": [("AA", 3, 1, 20.0, 2.0, "Alder", 1)],
    "review_score_distribution": [(JANUARY, 2, 0, 1, 0, 0, 1, 3.5)],
    "order_funnel_by_month": [
        (JANUARY, 1, 0, 0, 1, 1, 0, 1.0),
        (FEBRUARY, 2, 0, 0, 0, 0, 0, 0.0),
    ],
    "stage_durations_by_state": [
        ("AA", "approval", 1, 24.0, 24.0, 24.0),
        ("AA", "handling", 1, 24.0, 24.0, 24.0),
        ("AA", "transit", 1, 72.0, 72.0, 72.0),
        ("AA", "total", 2, 72.0, 24.0, 120.0),
    ],
    "customer_cohort_retention": [
        (JANUARY, 0, 2, 2, 2, 1.0),
        (JANUARY, 1, 2, 1, 1, 0.5),
    ],
    "customer_order_history": [
        ("o1", "c1", day(0), 1, None, 80.0, 80.0),
        ("o2", "c1", day(31), 2, 31 * 86_400, 30.0, 110.0),
        ("o3", "c2", day(7), 1, None, 30.0, 30.0),
    ],
    "products_bought_together": [("p1", "p2", 3, 3, 3, 4 / 3)],
    "top_products_per_category": [
        ("toys", 1, "p1", 4, 80.0, 4 / 7),
        ("toys", 2, "p2", 3, 60.0, 3 / 7),
        ("tools", 1, "p3", 1, 5.0, 1.0),
    ],
    "category_review_scores": [("toys", 3, 2, 1, 2.25), ("tools", 1, 0, 0, None)],
    "review_score_by_delivery_time": [(5, 1, 2.0, 1.0), (None, 1, 1.0, 1.0)],
    "audit_references": [
        ("order_customer", 4, 0, 3, 1, 1),
        ("item_product", 8, 0, 8, 0, 0),
        ("item_order", 8, 0, 7, 1, 1),
        ("review_order", 3, 0, 3, 0, 0),
        ("order_item", 4, 0, 3, 1, 1),
        ("order_review", 4, 0, 2, 2, 2),
    ],
    "audit_lifecycle_times": [
        ("o2", APPROVED, "skipped", None, day(31)),
        ("o2", DELIVERED, "out_of_sequence", day(32), day(33)),
    ],
    "audit_item_key_conflicts": [("o1", "p1", 1, 2, 2, 10.0, 50.0, 50.0)],
    "audit_order_totals": [(4, "o1", 99.0, 10.0, 1.0, 1.0, 1, 1)],
    "audit_topic_offsets": [(0, 4, 4, "redelivered", 1, 2), (0, 5, 7, "missing", 3, 0)],
    "message_arrival_delay": [
        (JANUARY, "under_1_minute", 1, 0, 0.5),
        (JANUARY, "under_1_day", 1, 43_200, 0.5),
        (date(2024, 1, 10), "longer", 1, 9 * 86_400, 1.0),
    ],
}


@pytest.fixture(scope="module")
def shop(make_data):
    return make_data(**SHOP)


@pytest.mark.concurrent
@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_calculated_result(spark, shop, job):
    result = JOBS[job](spark, shop)
    expected = [
        dict(zip(result.columns, values, strict=True)) for values in EXPECTED[job]
    ]
    assert_same_rows(rows(result), expected)

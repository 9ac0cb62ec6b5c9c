"""Small synthetic raw tables covering nulls, ties, duplicates and boundary values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tests.support import parse_datetime, on

CUSTOMER_IDS = (
    ["hot"] * 6
    + [None] * 5
    + ["", " ann", "ann", "ANN", "zoë", "🌿", "ｚ", "a, b", "shared"]
)
DEVICE_IDS = ["zero"] * 5 + [
    None,
    None,
    "",
    "phone",
    "Phone",
    "shared",
    "tablet",
    "kiosk",
]
TEXTS = [
    None,
    "",
    " ",
    "/",
    "/Über",
    "/über",
    '/a"b\\c',
    "/ADMIN.php",
    "/chat/0123456789",
    "x//y",
]
URLS = [
    None,
    "",
    "shop",
    "shop?utm_source=",
    "shop?next=/a?b",
    "android-app://m.shop/p",
    "https://🌿.example:80/🌿12/p345?xutm_source=a&utm_source=b&UTM_Medium=c#top",
    "http://shop/go?to=https://other/x&utm_campaign=autm_campaign=b",
]
FEATURES = [
    None,
    "",
    "{}",
    '{"utm_source":"search"}',
    '{"utm_source":"so\\u00e9cial"}',
    '{"utm_source":""}',
    '{"utm_source":7}',
    '{"utm_source":null}',
    '{"utm_source":"cut","campaign":"of',
    '{"utm_source":"trailing"} text',
]
MODELS = ["varo-mini"] * 3 + [
    "varo-pro",
    "osk'a-beta",
    "nuvo-embed",
    "VARO-PRO",
    " ",
    "",
    None,
]
COUNTS = [None, -1, 0, 1, 199, 200, 350, 3999, 4000, 2**31 - 1]
AMOUNTS = [
    None,
    Decimal("0.00"),
    Decimal("9.00"),
    Decimal("-1.25"),
    Decimal("9999999999.99"),
]
ACTIVITIES = [
    "clicked_campaign",
    "started_session",
    "started_session",
    "viewed_product",
    "added_to_cart",
    "made_purchase",
    "signed_up",
]
# 2025-03-09 02:30 falls in the daylight saving time gap in Los Angeles.
BASE_TIMESTAMPS = [
    "2024-02-29 12:00",
    "2024-11-03 08:30",
    "2024-12-29 23:59:59.999999",
    "2025-01-31 10:00",
    "2025-02-28 10:00",
    "2025-03-02 00:00",
    "2025-03-09 02:30",
    "2025-03-24 10:00",
    "2025-03-25 00:00",
    "2025-03-31 10:00",
    "2025-04-01 00:00",
]
TIME_OFFSETS = [
    dt.timedelta(seconds=seconds) for seconds in (0, 0, 0, 1e-6, 600, 1800, 3600, -1800)
]
DAYS = [
    None,
    *map(on, ["2024-09-01", "2024-10-01", "2025-03-24", "2025-03-31", "2025-04-07"]),
]


def generate_edge_case_tables(seed: int, num_rows: int = 300) -> dict[str, list[dict]]:
    """Generate rows for each raw table, keyed by table name."""
    rng = random.Random(seed)
    timestamps = [
        parse_datetime(base) + offset
        for base in BASE_TIMESTAMPS
        for offset in TIME_OFFSETS
    ]
    nullable_timestamps = timestamps + [None] * 5

    def generate_rows(id_column: str | None, /, **choices: list) -> list[dict]:
        ids = rng.sample(range(num_rows + 20), num_rows)
        id_type = int if id_column in ("entry_id", "period_id") else str
        return [
            {id_column: id_type(row_id)}
            | {name: rng.choice(values) for name, values in choices.items()}
            for row_id in ids
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[:20] + rows[:3] * 40

    payment_choices = {
        "email": CUSTOMER_IDS,
        "created_at": nullable_timestamps,
        "payment_status": ['"settled"', '"failed"', "failed", None],
    }
    payments = generate_rows(
        "unique_id",
        **payment_choices,
        anonymous_customer_id=DEVICE_IDS,
        webhook_type=["credit.topup", "other", None],
        total_amount=COUNTS,
        received_at=timestamps,
    )
    redelivered = [
        row | {"received_at": row["received_at"] + dt.timedelta(days=3), "email": "ann"}
        for row in payments[20:50]
    ]
    events = generate_rows(
        "uuid",
        hash_email=CUSTOMER_IDS + [None] * 10,
        distinct_id=DEVICE_IDS,
        ts=nullable_timestamps,
        event=["$pageview"] * 4 + ["$identify", "$identify", "$PageView", "", None],
        path=TEXTS,
        session_id=[None, "", *map(str, range(60))],
        received_at=timestamps,
    )
    model_calls = generate_rows(
        "uuid",
        email=CUSTOMER_IDS,
        anonymous_customer_id=DEVICE_IDS,
        ts=nullable_timestamps,
        apiinitiated=[True, False, None],
        model=MODELS,
        completion_tokens=COUNTS,
        prompt_token=COUNTS,
        received_at=timestamps,
    )
    web_events = generate_rows(
        None,
        user_id=DEVICE_IDS,
        ts=timestamps,
        event_type=["made_purchase", "viewed_product", "viewed_product", ""],
        customer=CUSTOMER_IDS + [None] * 10,
        revenue_amount=AMOUNTS,
        page_url=URLS,
        product_id=[None, 9, 10, 2**40],
        category=TEXTS,
        utm_source=[None, "", "search"],
        latitude=[None, float("nan"), 999.0, 0.0, 48.2, -33.9, 48.2],
        longitude=[None, 0.0, 16.4, 16.4, 151.2],
    )
    return {
        "event_data": with_duplicates(events),
        "model_usage": with_duplicates(model_calls),
        "payment_data": with_duplicates(payments) + redelivered,
        "web_events": with_duplicates(web_events),
        "signed_up_data": generate_rows(
            "unique_id",
            anonymous_customer_id=DEVICE_IDS,
            customer=CUSTOMER_IDS[:-4],
            signedup_at=nullable_timestamps,
            hash_email=CUSTOMER_IDS,
        ),
        "activity_log": generate_rows(
            "activity_id",
            anonymous_customer_id=DEVICE_IDS + [None] * 5,
            customer=CUSTOMER_IDS,
            activity=ACTIVITIES,
            ts=timestamps,
            revenue_impact=AMOUNTS,
            link=TEXTS,
            feature_json=FEATURES,
            received_at=timestamps,
        ),
        "payment_ledger": generate_rows(
            "entry_id",
            **payment_choices,
            unique_id=[None, "1", "2"],
            total_amount=[
                None,
                Decimal("0.0050"),
                Decimal("-0.0050"),
                Decimal("200.0049"),
            ],
            booked_at=nullable_timestamps,
        ),
        "subscriptions": generate_rows(
            "period_id",
            customer=CUSTOMER_IDS,
            period_no=[None, 1, 1, 1, 2, 3, 5],
            plan_name=["solo", "team", "firm", "", None],
            billing_cycle=["weekly", "weekly", "monthly", None],
            started_on=DAYS,
            ended_on=DAYS,
            seats=COUNTS,
            list_price=AMOUNTS,
            discount=AMOUNTS,
            tax=AMOUNTS,
            charged=AMOUNTS,
        ),
    }

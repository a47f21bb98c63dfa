"""Small synthetic source tables with many nulls, ties, duplicates and edge-case strings.

Values are drawn from short lists so that keys and timestamps collide frequently. The data is
skewed: one order, customer, product and feed row each account for a large share of their tables.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at

CUSTOMERS = ["C1"] * 6 + [
    "C2",
    "C3",
    "C4",
    "C5",
    "c1",
    " C1",
    "Ç6",
    "😀",
    "Ａ",
    "",
    None,
]
NAMES = ["Ann", "Ann", "Bo", ' "Q", Ltd\\ ', "Two\r\nLines", "名前", "", None]
SEGMENTS = ["Home", "Home", "Trade", "trade", "Unknown", "", None]
PLACES = ["North", "North", "South", "Unknown", "", None]
STATUSES = ["Delivered"] * 7 + [
    "Returned",
    "Cancelled",
    "Open",
    "delivered",
    "Delivered ",
    None,
]
CHANNELS = ["Web", "Web", "web", "Shop", "Unknown", "", None]
CURRENCIES = ["USD", "EUR", "eur", " EUR", "GBP", "", None]
PRODUCTS = ["P1"] * 5 + ["P2", "P2", "P3", "P4", "P5", "P10", "p1", "é", "😀", "", None]
PRODUCT_NAMES = ["Red Kite", "Red Kite", 'Hose, 3/4"', " Lamp\n", "", None]
CATEGORIES = [
    "Toys",
    "toys",
    "TOYS\t",
    "\xa0e-bike 3d",
    "men's wear",
    "Декор",
    " ",
    "",
    None,
]
QUANTITIES = ["1", "1", "2", "0", "-1", "1.5", None]
PRICES = ["10", "10", "0.1", "0.2", "19.9999", "1000", "0", "-5", None]
DISCOUNTS = ["0", "0", "10", "33.33", "100", "150", "-5", None]
ORDER_TIMES = [
    "2021-12-31T23:59:59.999999",
    "2023-01-31T23:30:00",
    "2023-02-01T00:00:00",
    "2023-02-01T12:00:00",
    "2023-06-30T13:00:00",
    "2024-01-15T08:00:00",
    "2024-02-29T23:59:59",
    "2024-06-30T23:59:59",
    "2024-07-01T00:00:00",
    "2024-10-05T05:00:00",
    None,
]
UPDATE_TIMES = [
    "2024-12-01T00:00:00",
    "2025-01-01T00:00:00",
    "2025-01-01T00:00:00.000001",
    "2025-01-20T12:00:00",
    "2025-02-10T23:59:59",
    None,
]
LATE_UPDATE_TIMES = ["2025-02-10T23:59:59.5", "2025-02-20T00:00:00"]
BATCH_DAYS = [date(2025, 1, 2), date(2025, 2, 14), date(2025, 2, 15), date(2025, 3, 1)]
LEGACY_DAYS = [
    date(2021, 12, 1) + timedelta(days) for days in (0, 1, 2, 9, 10, 20, 30)
] + [None]
TIMESTAMP_STRINGS = [
    "2024-01-31T23:30:00-05:00",
    "2024-02-01T00:30:00+02:00",
    "2024-02-01T10:00:00.250Z",
    "2024-03-10T02:30:00",
    "2024-04-01",
    "2024-02-30",
    "01/02/2024",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '{"orders": null}',
    '{"orders": {}}',
    "[1]",
    "[{}, null]",
]


def tables(seed):
    """Generate rows for all six source tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "order_headers": [generator.header(f"O{n}") for n in range(90)],
        "order_lines": [
            generator.staged_line(n) for n in generator.sample(range(-50, 900), 700)
        ],
        "order_feed": generator.feed(),
        "order_exports": generator.exports(),
        "legacy_facts": [generator.legacy_fact(3 * n) for n in range(80)],
        "legacy_customers": [generator.legacy_version(2 * n) for n in range(40)],
    }


class _EdgeCaseGenerator(random.Random):
    def amount(self, choices):
        text = self.choice(choices)
        return text and Decimal(text)

    def instant(self, choices):
        text = self.choice(choices)
        return text and at(text)

    def order_id(self):
        return self.choices(
            ["O1", f"O{self.randrange(120)}", "o1", "", None], [10, 20, 1, 1, 1]
        )[0]

    def customer(self):
        return {
            "customer_id": self.choice(
                [self.choice(CUSTOMERS)] * 3 + [f"R{self.randrange(15)}"]
            ),
            "full_name": self.choice(NAMES),
            "segment": self.choice(SEGMENTS),
            **{field: self.choice(PLACES) for field in ("region", "city", "country")},
        }

    def order(self):
        return {
            "order_date": self.instant(ORDER_TIMES),
            "updated_at": self.instant(UPDATE_TIMES),
            "status": self.choice(STATUSES),
            "channel": self.choice(CHANNELS),
            "currency": self.choice(CURRENCIES),
            "shipping_cost": self.amount(["0", "4.99", None]),
        }

    def header(self, order_id):
        customer = self.customer()
        return {
            "order_id": order_id,
            "customer_id": customer.pop("customer_id"),
            **{f"customer_{name}": value for name, value in customer.items()},
            **self.order(),
            "sales_rep_id": self.choice(["R1", "R2", "", None]),
            "sales_rep_name": self.choice(NAMES),
        }

    def line(self):
        is_rare = self.random() < 0.2
        return {
            "product_id": (
                f"X{self.randrange(30)}" if is_rare else self.choice(PRODUCTS)
            ),
            "product_name": self.choice(PRODUCT_NAMES),
            "category": (
                f"niche {self.randrange(60)}" if is_rare else self.choice(CATEGORIES)
            ),
            "quantity": self.amount(QUANTITIES),
            "unit_price": self.amount(PRICES),
            "discount_pct": self.amount(DISCOUNTS),
        }

    def staged_line(self, line_id):
        return {"line_id": line_id, "order_id": self.order_id(), **self.line()}

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def copy(self, feed_id):
        batch_date = self.choice(BATCH_DAYS)
        update_times = UPDATE_TIMES + (
            LATE_UPDATE_TIMES if batch_date > BATCH_DAYS[1] else []
        )
        return {
            **self.order(),
            "feed_id": feed_id,
            "batch_date": batch_date,
            "updated_at": self.instant(update_times),
            "order_id": self.order_id(),
            "customer": self.maybe(self.customer()),
            "line_items": self.maybe(
                [self.maybe(self.line()) for _ in range(self.randrange(5))]
            ),
        }

    def feed(self):
        records = [self.copy(feed_id) for feed_id in range(90)]
        with_duplicates = records + self.sample(records, 10) + records[:1] * 40
        return self.sample(with_duplicates, len(with_duplicates))

    def legacy_fact(self, fact_id):
        return {
            "fact_sales_id": fact_id,
            "order_id": self.order_id() or "L1",
            "customer_id": self.customer()["customer_id"],
            "product_id": self.choice(PRODUCTS),
            "order_date_key": self.choice(LEGACY_DAYS),
            "quantity": self.amount(QUANTITIES),
            "line_revenue_usd": self.amount(PRICES),
            "status": self.choice(STATUSES),
        }

    def legacy_version(self, customer_key):
        return {
            **self.customer(),
            "customer_key": customer_key,
            "is_current": self.choice([0, 1, 1, None]),
            "effective_date": self.choice(LEGACY_DAYS),
            "expiration_date": self.choice(LEGACY_DAYS),
        }

    def as_json(self, fields):
        """Randomly drop keys and convert decimals to floats, numeric strings or empty strings."""
        return {
            key: (
                self.choice([float(value)] * 4 + [str(value)] * 2 + [""])
                if isinstance(value, Decimal)
                else value
            )
            for key, value in fields.items()
            if self.random() < 0.85
        }

    def exported_order(self):
        line_arrays = {
            key: self.maybe(
                [
                    self.as_json(
                        {**self.line(), "unit_price_local": self.amount(PRICES)}
                    )
                    for _ in range(self.randrange(3))
                ]
            )
            for key in ("lines", "order_lines", "line_items")
        }
        fields = {
            **self.order(),
            **line_arrays,
            **{key: self.order_id() for key in ("order_id", "id")},
            **{
                key: self.choice(TIMESTAMP_STRINGS)
                for key in ("order_date", "created_at")
            },
            "updated_at": None,
            "customer": self.maybe(self.as_json(self.customer())),
            "customer_id": self.choice(CUSTOMERS),
            "sales_rep": self.maybe({"rep_id": "R1", "name": self.choice(NAMES)}),
            "Status": self.choice([True, False, 3, [], {"quantity": "x"}]),
        }
        return self.as_json(fields)

    def body(self):
        orders = [self.exported_order() for _ in range(self.randrange(8))]
        metadata = self.as_json(
            {"source_system": "Till", "record_count": self.randrange(8)}
        )
        envelope = self.as_json({"export_metadata": metadata, "orders": orders})
        payload = self.choice([orders, envelope])
        return json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def exports(self):
        bodies = [self.body() for _ in range(25)]
        invalid_quantities = [
            json.dumps(
                [
                    self.exported_order(),
                    {"lines": [{}], "line_items": [{"quantity": qty}]},
                ]
            )
            for qty in ("2,5", "3 pcs", True, [], {})
        ]
        corrupt = [
            bodies[0][:-1],
            bodies[1] + " x",
            bodies[2] * 2,
            '[{"shipping_cost": "n/a"}]',
        ]
        all_bodies = (
            bodies + bodies[:3] + invalid_quantities + corrupt + MALFORMED_BODIES
        )
        received_at = at("2025-01-01")
        return [
            {
                "export_id": n,
                "file_name": f"{n}.json",
                "received_at": received_at,
                "body": body,
            }
            for n, body in enumerate(self.sample(all_bodies, len(all_bodies)))
        ]

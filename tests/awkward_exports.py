"""Edge-case exports with boundary values for every type, many duplicate keys and corrupt text.

All data, including the corrupt values, is synthetic.
"""

import random
from pathlib import Path

from orderlake import schema
from tests import exports

EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
TIMES = [
    "0001-01-01",
    "1582-10-10 01:02",
    "1899-12-31T23:59:59.5Z",
    "2025-03-09 02:30:00",
    "2025-07-01",
    "2025-11-02 01:30:00",
    "2025-11-02 01:39:59.999999-03",
    "2025-12-31 23:59:59.999999",
    "2026-01-01",
    "9999-12-31 23:59:59.9999999",
]
AMOUNTS = ["0", "0.005", "5.", "12.5", "49.995", "1e3", "99999999.99"]
# (quantity, unit_price, line_total)
LINES = [
    (1, "99999999.99", "99999999.99"),
    (2**31 - 1, "0.01", "21474836.47"),
    (2, "90", "180"),
]
CORRUPT_VALUES = [
    None,
    "",
    " ",
    "\t",
    "x\n",
    "NULL",
    '"',
    ",",
    "\\",
    "\0",
    "é" * 300,
    "-1",
    "1.5",
]


def write_edge_case_landing(landing_dir: Path) -> str:
    """Write a deterministic landing directory of edge-case records."""
    rng = random.Random(16)
    choice = rng.choice

    def random_id(max_id):
        value = choice(EXTREME_IDS) if rng.random() < 0.1 else rng.randint(1, max_id)
        return choice([f"{value}", f" {value}\t", f"{value:+05d}"])

    def maybe_soft_delete():
        return (
            {"is_active": "0", "deleted_at": choice(TIMES)}
            if rng.random() < 0.25
            else {}
        )

    def make_customer():
        return exports.customer(
            rng.randint(1, 120),
            customer_id=random_id(150),
            email=f"P{rng.randint(1, 250)}@mail.example",
            full_name="".join(rng.choices("aAñ🌿\n", k=rng.randint(0, 3))),
            city=choice(["Luque", "luque", "Pilar", ""]),
            segment=choice(schema.SEGMENTS),
            created_at=choice(TIMES),
            **maybe_soft_delete(),
        )

    def make_product():
        return exports.product(
            rng.randint(1, 300),
            product_id=random_id(25),
            unit_cost=choice(AMOUNTS),
            category=choice(["ALL", "home"]),
            created_at=choice(TIMES),
            **maybe_soft_delete(),
        )

    def make_order():
        return exports.order(
            random_id(120),
            customer_id=random_id(100),
            order_datetime=choice(TIMES),
            channel=choice(schema.CHANNELS),
            currency=choice(["all", "PYG"]),
            current_status=choice([*schema.ORDER_STATUSES, "", "a/b=%"]),
            order_total=choice(AMOUNTS),
            **maybe_soft_delete(),
        )

    def make_item():
        line = dict(
            zip(["quantity", "unit_price", "line_total"], choice(LINES), strict=True)
        )
        return exports.item(
            random_id(2_000), order_id=random_id(120), product_id=random_id(25), **line
        )

    def make_payment():
        return exports.payment(
            random_id(2_000),
            order_id=random_id(30),
            payment_datetime=choice(TIMES),
            payment_status=choice(["approved", *schema.PAYMENT_STATUSES]),
            amount=choice(AMOUNTS),
        )

    def make_status_change():
        status = choice(schema.ORDER_STATUSES)
        return exports.status_change(
            random_id(2_000),
            order_id=random_id(120),
            status=status,
            changed_at=choice(TIMES),
        )

    def make_audit():
        return exports.audit(
            random_id(2_000), order_id=random_id(60), changed_at=choice(TIMES)
        )

    def generate_records(factory, count):
        row_numbers = rng.sample(range(-(2**61), 2**61), count)
        return [
            corrupt_fields(factory()) | {"row_no": row_no} for row_no in row_numbers
        ]

    def corrupt_fields(record):
        return record | {
            name: choice(CORRUPT_VALUES) for name in record if rng.random() < 0.012
        }

    return exports.write_landing(
        landing_dir,
        customers=generate_records(make_customer, 250),
        products=generate_records(make_product, 50),
        orders=generate_records(make_order, 400),
        order_items=generate_records(make_item, 1_000),
        payments=generate_records(make_payment, 1_000),
        order_status_history=generate_records(make_status_change, 800),
        order_audit=generate_records(make_audit, 500),
        customers_next=generate_records(make_customer, 100),
        orders_next=generate_records(make_order, 200),
    )

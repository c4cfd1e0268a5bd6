"""Factories for small test exports. All names, addresses and numbers are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.model import Table
from orderlake.schema import CUSTOMERS, ORDER_AUDIT, ORDERS, TABLES


def customer(number, **changes) -> dict:
    return {
        "customer_id": number,
        "full_name": f"Person {number}",
        "email": f"person{number}@mail.example",
        "phone": f"+59598{number:07d}",
        "city": "Luque",
        "segment": "retail",
        "created_at": "2024-01-01 00:00:00",
        "is_active": "1",
    } | changes


def product(number, **changes) -> dict:
    return {
        "product_id": number,
        "sku": f"SKU-{number:010d}",
        "product_name": "Nova lamp X1",
        "category": "home",
        "brand": "Nova",
        "unit_price": "100.00",
        "unit_cost": "60.00",
        "created_at": "2024-01-01",
        "is_active": "true",
    } | changes


def order(number, **changes) -> dict:
    return {
        "order_id": number,
        "customer_id": 1,
        "order_datetime": "2025-01-01 10:00:00",
        "channel": "mobile",
        "currency": "PYG",
        "current_status": "paid",
        "is_active": "1",
        "order_total": "180.00",
    } | changes


def item(number, **changes) -> dict:
    return {
        "order_item_id": number,
        "order_id": 1,
        "product_id": 1,
        "quantity": 2,
        "unit_price": "90.00",
        "discount_rate": "0.100",
        "line_total": "180.00",
    } | changes


def payment(number, **changes) -> dict:
    return {
        "payment_id": number,
        "order_id": 1,
        "payment_datetime": "2025-01-01 11:00:00",
        "method": "card",
        "payment_status": "approved",
        "amount": "40.00",
        "currency": "PYG",
    } | changes


def status_change(number, **changes) -> dict:
    return {
        "status_history_id": number,
        "order_id": 1,
        "status": "delivered",
        "changed_at": "2025-01-02 09:00:00",
        "changed_by": "warehouse",
    } | changes


def audit(number, **changes) -> dict:
    return {
        "audit_id": number,
        "order_id": 1,
        "field_name": "notes",
        "old_value": "AAAAAA",
        "new_value": "BBBBBB",
        "changed_at": "2025-01-03 09:00:00",
        "changed_by": "support",
    } | changes


def write_staged(path: Path, table: Table, records: list[dict]) -> None:
    """Write records as a staging table. ``row_no`` defaults to the record's 1-based position."""
    columns = {
        "row_no": pa.array(
            [r.get("row_no", i) for i, r in enumerate(records, 1)], "int64"
        )
    }
    for name in table.columns:
        values = [
            None if record.get(name) is None else str(record[name])
            for record in records
        ]
        columns[name] = pa.array(values, "string")
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write in descending order to catch code that relies on physical row order.
    pq.write_table(pa.table(columns).sort_by([("row_no", "descending")]), path)


def write_landing(
    landing_dir: Path, files: list[tuple] = (), **exports: list[dict]
) -> str:
    """Write a landing directory from per-table records and ``(table_name, content)`` files."""
    tables = {t.name: t for t in TABLES} | {
        "customers_next": CUSTOMERS,
        "orders_next": ORDERS,
    }
    tables["order_edits"] = ORDER_AUDIT
    assert exports.keys() <= tables.keys()
    for name, table in tables.items():
        write_staged(landing_dir / f"raw_{name}.parquet", table, exports.get(name, []))
    file_columns = {
        "file_id": pa.array(range(1, len(files) + 1), "int64"),
        "table_name": pa.array([name for name, _ in files], "string"),
        "content": pa.array([content for _, content in files], "string"),
    }
    pq.write_table(pa.table(file_columns), landing_dir / "export_files.parquet")
    return str(landing_dir)


def minimal_exports() -> dict[str, list[dict]]:
    """Return exports with one row per table that pass a strict load."""
    factories = (customer, product, order, item, payment, status_change, audit)
    return {
        table.name: [factory(1)]
        for table, factory in zip(TABLES, factories, strict=True)
    }


def write_large_status_history(landing_dir: Path, n_changes: int) -> str:
    """Write a landing directory of mostly status changes that passes a strict load."""
    history = [status_change(i, status="paid") for i in range(1, n_changes + 1)]
    return write_landing(
        landing_dir, **minimal_exports() | {"order_status_history": history}
    )

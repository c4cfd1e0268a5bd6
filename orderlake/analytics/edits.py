"""Point-in-time reconstruction of orders from the edit log, which stores actual field values."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.conversions import TRIMMED
from orderlake.functions.times import wall_clock
from orderlake.model import ROW_NO, Field, Table
from orderlake.operators.cleaning import converted_value
from orderlake.operators.fates import filter_loadable_rows
from orderlake.schema import CUSTOMERS, ORDER_AUDIT, ORDERS
from orderlake.shop import open_shop
from orderlake.sources.landing import LandingZone

# Per edited field: the definition used to parse and validate it, and a valid placeholder value.
EDITED_FIELDS = {
    "current_status": (ORDERS.field("current_status"), ""),
    "customer_phone": (CUSTOMERS.field("phone"), "+595900000000"),
    "notes": (Field("notes", TRIMMED, optional=True), None),
    "order_total": (ORDERS.field("order_total"), "0"),
    "shipping_address": (Field("shipping_address", TRIMMED, optional=True), None),
}

_SIDES = ("old", "new")
# The log shares the audit trail's staging schema, but loads into typed old/new columns per field.
_STAGED_EDITS = replace(ORDER_AUDIT, name="order_edits")
_TYPED_EDITS = Table(
    _STAGED_EDITS.name,
    (
        *(field for field in ORDER_AUDIT.fields if not field.name.endswith("_value")),
        *(
            replace(field, name=f"{side}_{name}")
            for name, (field, _) in EDITED_FIELDS.items()
            for side in _SIDES
        ),
    ),
    parent=ORDERS,
)


def load_valid_edits(staged_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the edits that pass validation.

    In each row, only the ``old_`` and ``new_`` columns of the edited field are meaningful.
    """
    field_name = converted_value(ORDER_AUDIT, "field_name")
    value_columns = {
        f"{side}_{name}": F.when(field_name == name, F.col(f"{side}_value")).otherwise(
            placeholder
        )
        for name, (_, placeholder) in EDITED_FIELDS.items()
        for side in _SIDES
    }
    wide_df = staged_df.withColumns(value_columns).select(ROW_NO, *_TYPED_EDITS.columns)
    return filter_loadable_rows(
        wide_df, _TYPED_EDITS, {ORDERS: orders_df.select(ORDERS.key)}
    )


def replay_order_edits(
    spark: SparkSession, folder: str, as_of: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Reconstruct each order's status, phone, notes, total and address at ``as_of``.

    Orders placed after ``as_of`` are excluded. Each field takes the old value of its first edit
    after ``as_of``, falling back to its current value in the core layer. Notes and address are not
    stored in core, so they fall back to the new value of their latest edit. Timestamp ties are
    broken by edit id.
    """
    shop = open_shop(spark, folder).keeping(CUSTOMERS, ORDERS)
    as_of_ts = wall_clock(as_of)
    edits_df = load_valid_edits(
        LandingZone(spark, folder).export(_STAGED_EDITS), shop.core(ORDERS)
    )
    is_later_edit = F.col("changed_at") > as_of_ts
    sort_key = F.struct("changed_at", "audit_id")
    core_columns = {
        "current_status": F.col("current_status"),
        "customer_phone": F.col("customers.phone"),
        "order_total": F.col("order_total"),
    }

    def get_logged_value(name: str) -> Column:
        """Return the value in a one-element array to distinguish a logged null from no match."""
        matches_field = F.col("field_name") == name
        restored = F.min_by(
            F.array(f"old_{name}"), F.when(matches_field & is_later_edit, sort_key)
        )
        latest = F.max_by(F.array(f"new_{name}"), F.when(matches_field, sort_key))
        return (
            restored if name in core_columns else F.coalesce(restored, latest)
        ).alias(f"_{name}")

    def get_value_as_of(name: str) -> Column:
        return F.coalesce(F.col(f"_{name}")[0], F.lit(core_columns.get(name))).alias(
            name
        )

    logged_values_df = edits_df.groupBy("order_id").agg(
        *map(get_logged_value, EDITED_FIELDS),
        F.count_if(is_later_edit).alias("n_edits_undone"),
    )
    return (
        shop.core(ORDERS, CUSTOMERS)
        .where(F.col("order_datetime") <= as_of_ts)
        .join(logged_values_df, "order_id", "left")
        .select("order_id", *map(get_value_as_of, EDITED_FIELDS), "n_edits_undone")
        .fillna({"n_edits_undone": 0})
    )

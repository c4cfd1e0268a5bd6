"""Definitions of the seven shop tables, which drive schemas, conversions, checks and load order."""

from orderlake.functions.conversions import (
    BIT,
    BOOLEAN,
    ID,
    TIMESTAMP,
    INT,
    LOWER,
    MONEY,
    RATE,
    TRIMMED,
    UPPER,
    TIMESTAMP_NTZ,
)
from orderlake.functions.sql_text import sql_literals
from orderlake.model import Field, Rule, Table

# Regex patterns that must match the entire value.
EMAIL_FORMAT = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]+"
PHONE_FORMAT = r"\+5959[0-9]{8}"
SKU_FORMAT = r"SKU-[A-Z0-9]{10}"
PRODUCT_NAME_FORMAT = r"[A-Z][a-zA-Z]* [a-z]+ [A-Z0-9]+"
CATEGORY_FORMAT = r"[a-z]+"
BRAND_FORMAT = r"[A-Z][a-zA-Z]*"
CURRENCY_FORMAT = r"[A-Z]{3}"
AUDIT_CODE_FORMAT = r"[A-Z0-9]{6}"

# Allowed values for the categorical columns.
SEGMENTS = ("retail", "wholesale", "online_only", "vip")
CHANNELS = ("mobile", "web", "store", "phone")
PAYMENT_METHODS = ("card", "transfer", "cash", "wallet")
PAYMENT_STATUSES = ("rejected", "pending", "approved", "refunded")
ORDER_STATUSES = (
    "created",
    "paid",
    "packed",
    "shipped",
    "delivered",
    "cancelled",
    "refunded",
)
REVERSED_STATUSES = ("cancelled", "refunded")
STATUS_ACTORS = ("user", "payment_gateway", "ops", "system", "warehouse")
REVERSAL_REASONS = (
    "chargeback",
    "customer_request",
    "fraud_check",
    "out_of_stock",
    "payment_failed",
    "return",
    "service_issue",
)
AUDITED_FIELDS = (
    "current_status",
    "customer_phone",
    "notes",
    "order_total",
    "shipping_address",
)
AUDIT_ACTORS = ("system", "support", "ops")

POSITIVE = ("> 0",)

SOFT_DELETE = Rule("soft_delete", "deleted_at", "is_active = (deleted_at IS NULL)")
LINE_TOTAL = Rule(
    "line_total", "line_total", "line_total > 0 AND line_total = unit_price * quantity"
)
STATUS_REASON = Rule(
    "status_reason",
    "reason",
    f"reason IS NULL OR (status IN ({sql_literals(REVERSED_STATUSES)})"
    f" AND reason IN ({sql_literals(REVERSAL_REASONS)}))",
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("full_name", TRIMMED, max_length=100),
        Field("email", LOWER, pattern=EMAIL_FORMAT),
        Field("phone", TRIMMED, max_length=13, pattern=PHONE_FORMAT),
        Field("city", TRIMMED, max_length=50),
        Field("segment", LOWER, max_length=50, allowed=SEGMENTS),
        Field("created_at", TIMESTAMP_NTZ),
        Field("is_active", BIT),
        Field("deleted_at", TIMESTAMP_NTZ, optional=True),
    ),
    checks=(SOFT_DELETE,),
    unique=("email",),
    drop_repeats_of="phone",
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID),
        Field("sku", TRIMMED, max_length=14, pattern=SKU_FORMAT),
        Field("product_name", TRIMMED, max_length=100, pattern=PRODUCT_NAME_FORMAT),
        Field("category", LOWER, max_length=50, pattern=CATEGORY_FORMAT),
        Field("brand", TRIMMED, max_length=50, pattern=BRAND_FORMAT),
        Field("unit_price", MONEY, bounds=POSITIVE),
        Field("unit_cost", MONEY, bounds=POSITIVE),
        Field("created_at", TIMESTAMP_NTZ),
        Field("is_active", BOOLEAN, default="true"),
        Field("deleted_at", TIMESTAMP_NTZ, optional=True),
    ),
    checks=(SOFT_DELETE,),
    unique=("sku",),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id", ID),
        Field("customer_id", ID),
        Field("order_datetime", TIMESTAMP_NTZ),
        Field("channel", LOWER, max_length=50, allowed=CHANNELS),
        Field("currency", UPPER, max_length=3, pattern=CURRENCY_FORMAT),
        Field("current_status", LOWER, max_length=50),
        Field("is_active", BOOLEAN, default="true"),
        Field("deleted_at", TIMESTAMP_NTZ, optional=True),
        Field("order_total", MONEY, bounds=(">= 0",)),
    ),
    checks=(SOFT_DELETE,),
    parent=CUSTOMERS,
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", ID),
        Field("order_id", ID),
        Field("product_id", ID),
        Field("quantity", INT, bounds=POSITIVE),
        Field("unit_price", MONEY, bounds=POSITIVE),
        Field("discount_rate", RATE, bounds=(">= 0", "< 1"), default="0"),
        Field("line_total", MONEY),
    ),
    checks=(LINE_TOTAL,),
    parent=ORDERS,
    lookup=PRODUCTS,
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", ID),
        Field("order_id", ID),
        Field("payment_datetime", TIMESTAMP_NTZ),
        Field("method", LOWER, max_length=50, allowed=PAYMENT_METHODS),
        Field("payment_status", LOWER, max_length=50, allowed=PAYMENT_STATUSES),
        Field("amount", MONEY, bounds=POSITIVE),
        Field("currency", UPPER, max_length=3, pattern=CURRENCY_FORMAT),
    ),
    parent=ORDERS,
    drop_unless_positive="amount",
)

STATUS_HISTORY = Table(
    "order_status_history",
    (
        Field("status_history_id", ID),
        Field("order_id", ID),
        Field("status", LOWER, max_length=50, allowed=ORDER_STATUSES),
        Field("changed_at", TIMESTAMP, defaults_to_load_time=True),
        Field("changed_by", LOWER, max_length=50, allowed=STATUS_ACTORS),
        Field("reason", TRIMMED, optional=True, max_length=50),
    ),
    checks=(STATUS_REASON,),
    parent=ORDERS,
)

ORDER_AUDIT = Table(
    "order_audit",
    (
        Field("audit_id", ID),
        Field("order_id", ID),
        Field("field_name", LOWER, max_length=50, allowed=AUDITED_FIELDS),
        Field("old_value", UPPER, max_length=6, pattern=AUDIT_CODE_FORMAT),
        Field("new_value", UPPER, max_length=6, pattern=AUDIT_CODE_FORMAT),
        Field("changed_at", TIMESTAMP_NTZ),
        Field("changed_by", LOWER, max_length=50, allowed=AUDIT_ACTORS),
    ),
    parent=ORDERS,
)

ORDER_CHILDREN = (ORDER_ITEMS, PAYMENTS, STATUS_HISTORY, ORDER_AUDIT)
# Report column names for the per-order row count of each child table.
CHILD_COUNTS = {
    ORDER_ITEMS: "n_items",
    PAYMENTS: "n_payments",
    STATUS_HISTORY: "n_status_changes",
    ORDER_AUDIT: "n_audits",
}
# Tables in a level depend only on earlier levels, so they can be loaded in parallel.
LOAD_LEVELS = ((CUSTOMERS, PRODUCTS), (ORDERS,), ORDER_CHILDREN)
TABLES = tuple(table for level in LOAD_LEVELS for table in level)

"""Denormalized, nested order documents for downstream systems that consume whole orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import splittable_join, union_all
from orderlake.operators.sequences import RunningSum, SlicedWindow
from orderlake.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import target_or_scratch

# Maximum number of entries from a single list that a task sorts at a time.
SORTED_PAGE_SIZE = 10_000

_HEADER_COLUMNS = [
    "order_id",
    "order_datetime",
    "current_status",
    "currency",
    "order_total",
    "customer_id",
    "customers.full_name",
    "customers.city",
]
_LINE_COLUMNS = ["order_item_id", "products.sku", "quantity", "line_total"]
_PAYMENT_COLUMNS = ["payment_id", "payment_status", "amount", "currency"]


def order_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish one record per order with its customer, and its lines and payments sorted by id.

    Writes the ``order_documents`` table in ``<target>/documents``. Lines and payments are
    aggregated separately to avoid join fan-out. Long lists are sorted page by page across tasks,
    and the pages are then concatenated. Each record must fit in a single Spark row; use
    ``order_document_pages`` if an order can have tens of millions of lines.
    """
    shop = open_shop(spark, source).keeping(CUSTOMERS, ORDERS)
    headers_df = shop.core(ORDERS, CUSTOMERS).select(*_HEADER_COLUMNS)
    list_dfs = {}
    for name, entries_df in _build_list_entries(shop).items():
        sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", name)))[name]
        pages_df = _paginate_entries(entries_df, name, SORTED_PAGE_SIZE)
        list_dfs[name] = pages_df.groupBy("order_id").agg(
            F.flatten(sorted_pages).alias(name)
        )
    documents_df = _join_lists(headers_df, list_dfs, ["order_id"])
    return _get_documents_layer(spark, target).replace("order_documents", documents_df)


def order_document_pages(
    spark: SparkSession, source: Source, target: str | None = None, page_size: int = 100
) -> DataFrame:
    """Publish a paginated version of ``order_documents``, with ``page_no`` starting at 1.

    Each page repeats the order's header columns and holds up to ``page_size`` lines and
    ``page_size`` payments, so no task has to hold an entire order.
    """
    shop = open_shop(spark, source).keeping(CUSTOMERS, ORDERS)
    list_dfs = {
        name: _paginate_entries(df, name, page_size)
        for name, df in _build_list_entries(shop).items()
    }
    headers_df = shop.core(ORDERS, CUSTOMERS).select(*_HEADER_COLUMNS)
    page_key = ["order_id", "page_no"]
    first_pages_df = headers_df.selectExpr("order_id", "1L AS page_no")
    extra_pages_df = (
        union_all(df[page_key] for df in list_dfs.values())
        .where("page_no > 1")
        .distinct()
    )
    pages_df = splittable_join(
        first_pages_df.union(extra_pages_df), headers_df, "order_id"
    )
    documents_df = _join_lists(pages_df, list_dfs, page_key)
    return _get_documents_layer(spark, target).replace(
        "order_document_pages", documents_df
    )


def _build_list_entries(shop: Shop) -> dict[str, DataFrame]:
    """Map each list column name to its elements as ``(order_id, id, entry)`` rows."""

    def select_entries(df: DataFrame, fields: list[str]) -> DataFrame:
        return df.selectExpr(
            "order_id", f"{fields[0]} AS id", f"({', '.join(fields)}) AS entry"
        )

    return {
        "order_lines": select_entries(shop.core(ORDER_ITEMS, PRODUCTS), _LINE_COLUMNS),
        "payments": select_entries(shop.core(PAYMENTS), _PAYMENT_COLUMNS),
    }


def _paginate_entries(df: DataFrame, name: str, page_size: int) -> DataFrame:
    """Collect up to ``page_size`` entries, sorted by id, per ``order_id`` and ``page_no``."""
    numbered_df = (
        SlicedWindow.of(df, ["order_id"], ["id"]).annotate(n=RunningSum(F.lit(1))).rows
    )
    page_no = F.ceil(F.col("n") / page_size).alias("page_no")
    sorted_entries = F.sort_array(F.collect_list("entry"))
    return numbered_df.groupBy("order_id", page_no).agg(sorted_entries.alias(name))


def _join_lists(
    df: DataFrame, list_dfs: dict[str, DataFrame], key: list[str]
) -> DataFrame:
    """Left join each list column on ``key``, defaulting to an empty array."""
    for name, list_df in list_dfs.items():
        df = df.join(list_df, key, "left").withColumn(name, F.coalesce(name, F.array()))
    return df


def _get_documents_layer(spark: SparkSession, target: str | None) -> Layer:
    return Layer(spark, f"{target_or_scratch(spark, target)}/documents")

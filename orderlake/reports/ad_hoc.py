"""Ad hoc Spark SQL queries for cases the standard reports do not cover."""

import re

from pyspark.sql import DataFrame

from orderlake.schema import TABLES
from orderlake.shop import Shop


def run_query(shop: Shop, statement: str, **parameters: object) -> DataFrame:
    """Run a SQL statement against the ``staging_<table>`` and ``core_<table>`` views of one load.

    Use ``:name`` parameter markers and pass their values in ``parameters`` to avoid SQL injection.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    for layer, read_table in (("staging", shop.staged), ("core", shop.core)):
        for table in TABLES:
            if (view := f"{layer}_{table.name}") in tokens:
                read_table(table).createOrReplaceTempView(view)
    return shop.spark.sql(statement, args=parameters)

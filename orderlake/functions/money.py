"""Column expressions for exact monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money_total(amount: Column) -> Column:
    """Cast an amount to the decimal type used in reports. Null (e.g. an empty sum) becomes 0."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,2)")

"""Schema, data quality rules and test data generator for the orders table."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructType, VarcharType

from tableferry.functions.hashing import deterministic_randint
from tableferry.operators.records import RecordFormat
from tableferry.operators.rules import fits_int, max_length, one_of, in_range

# Valid values for an order. All bounds are inclusive.
STATUSES = ("NEW", "PAID", "SHIPPED", "CANCELLED", "REFUNDED")
STATUS_LENGTH = 20
NUM_CUSTOMERS = 5_000
MIN_ORDER_DATE = date(2023, 1, 1)
MAX_ORDER_DATE = MIN_ORDER_DATE + timedelta(days=600)
MIN_AMOUNT = Decimal("5.00")
MAX_AMOUNT = Decimal("1000.00")

TEST_ROWS = 100_000
TEST_SEED = 42

ORDER_KEY = ("order_id",)
ORDER_FORMAT = RecordFormat(
    StructType()
    .add("order_id", LongType())
    .add("customer_id", LongType())
    .add("order_date", DateType())
    .add("amount", DecimalType(10, 2))
    .add("status", VarcharType(STATUS_LENGTH)),
    keys=ORDER_KEY,
    required=("customer_id", "amount"),
)
ORDER_COLUMNS = tuple(ORDER_FORMAT.fields.names)

ORDER_RULES = {
    "order_id_int": fits_int("order_id"),
    "customer_id_int": fits_int("customer_id"),
    "order_date_range": in_range("order_date", MIN_ORDER_DATE, MAX_ORDER_DATE),
    "amount_range": in_range("amount", MIN_AMOUNT, MAX_AMOUNT),
    "status_length": max_length("status", STATUS_LENGTH),
    "status_known": one_of("status", STATUSES),
}


def generate_orders(
    spark: SparkSession, num_rows: int = TEST_ROWS, seed: int = TEST_SEED
) -> DataFrame:
    """Generate orders 1 to ``num_rows``, sampling each column uniformly and independently from its valid values.

    Each value depends only on the seed and the order id, so the output is identical on any cluster.
    """

    def randint(purpose: str, num_values: int) -> Column:
        return deterministic_randint(
            F.col("id"), num_values, seed=seed, purpose=purpose
        )

    offset_cents = randint("amount", int(100 * (MAX_AMOUNT - MIN_AMOUNT)) + 1)
    offset_days = randint("order_date", (MAX_ORDER_DATE - MIN_ORDER_DATE).days + 1)
    return spark.range(1, num_rows + 1).select(
        F.col("id").alias("order_id"),
        (randint("customer_id", NUM_CUSTOMERS) + 1).alias("customer_id"),
        F.date_add(F.lit(MIN_ORDER_DATE), offset_days.cast("int")).alias("order_date"),
        (offset_cents * Decimal("0.01") + MIN_AMOUNT)
        .cast("decimal(10,2)")
        .alias("amount"),
        F.get(
            F.lit(list(STATUSES)), randint("status", len(STATUSES)).cast("int")
        ).alias("status"),
    )

"""Message intake: raw queue rows decoded into typed orders, corrupt ones quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.sources.messages import DECODE_ORDER_MESSAGES_SQL, decoded_messages
from hopcart.sources.tables import Tables

__all__ = ["decode_order_messages", "DECODE_ORDER_MESSAGES_SQL"]


def decode_order_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per distinct message: typed order fields for a valid body, or the raw
    text in ``corrupt``.  Bodies are read with a fixed schema, never an inferred one.

    With ``out``, writes the typed orders (``orders``) and the corrupt messages
    (``quarantine``) there, replacing earlier output.
    """
    decoded = decoded_messages(Tables(spark, root).order_message)
    if out is None:
        return decoded
    decoded.write.mode("overwrite").parquet(f"{out}/decoded")
    written = spark.read.parquet(f"{out}/decoded")
    written.where(F.col("corrupt").isNull()).drop("corrupt").write.mode("overwrite").parquet(f"{out}/orders")
    written.where(F.col("corrupt").isNotNull()).select("seq", "received_at", "corrupt") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return written

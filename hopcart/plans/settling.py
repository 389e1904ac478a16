"""Settlement jobs: customer decisions applied to orders and settled against stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.operators.settlement import SETTLED_COLUMNS, SETTLED_SQL, settle, stock_movements
from hopcart.schemas import APPROVED, DECLINED, FULFILLED, INSUFFICIENT, NO_STOCK_ROW, PENDING, STOCK_KEY, TABLE_SCHEMAS
from hopcart.session import folder_exists, replace_table, written
from hopcart.sources.messages import DECODED_MESSAGES_SQL, first_deliveries, valid_messages
from hopcart.sources.tables import Tables, table_path


def distinct_decisions(t: Tables) -> DataFrame:
    """One row per decision seq (rows repeated under one seq are copies)."""
    return t.decision.dropDuplicates(["seq"])


def decisions_on_orders(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Decisions naming the id of a valid message, with id_product, id_store and quantity
    from that order's smallest-seq valid message."""
    orders = first_deliveries(t.order_message) if orders is None else orders
    o = orders.select(F.col("id").alias("order_id"), "id_product", "id_store", "quantity")
    return distinct_decisions(t).join(o, "order_id")


def settled_decisions(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Every decision on a valid order, settled in (decided_at, seq) order per pair."""
    return settle(decisions_on_orders(t, orders), t.stock)


def settle_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settle customer decisions against opening stock per product and store, in arrival
    order, taking the full quantity or cancelling.

    With ``out``, writes the settled decisions (``settled``) and the closing stock
    (``stock.parquet``) there, replacing earlier output.  ``out`` must be another folder than ``root``.
    """
    separate_folder(root, out)
    t = Tables(spark, root)
    settled = settled_decisions(t).select(*SETTLED_COLUMNS)
    if out is None:
        return settled
    settled.write.mode("overwrite").parquet(f"{out}/settled")
    written = spark.read.parquet(f"{out}/settled")
    stock_movements(written, t.stock).select(*STOCK_KEY, "quantity").write.mode("overwrite").parquet(
        table_path(out, "stock"))
    return written


def merge_stock(changed: DataFrame, opening: DataFrame, out: str) -> None:
    """Put the quantities of ``changed`` into the stock table in the folder ``out`` by (id_product,
    id_store); all other rows stay.  Without a table there, ``opening`` is taken as the stored one."""
    spark, path = changed.sparkSession, table_path(out, "stock")
    stored = spark.read.schema(TABLE_SCHEMAS["stock"]).parquet(path) if folder_exists(spark, path) else opening
    merged = changed.select(*STOCK_KEY, "quantity").unionByName(
        stored.select(*STOCK_KEY, "quantity").join(changed, list(STOCK_KEY), "left_anti"))
    replace_table(merged, path)


def separate_folder(root: str, out: str | None) -> None:
    """Refuse to replace the opening stock: from the closing one, a second run would settle everything again."""
    if out is not None and out.rstrip("/") == root.rstrip("/"):
        raise ValueError("out must not be the folder that holds the opening stock")


def closing_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stock per product and store after every approved decision has settled, with the
    counts that explain the change.  With ``out``, merges the closing quantities by
    (id_product, id_store) into the stock table there; rows of other pairs stay as they are.
    ``out`` must be another folder than ``root``, so that a repeated run writes the same table."""
    separate_folder(root, out)
    t = Tables(spark, root)
    closing = stock_movements(settled_decisions(t), t.stock)
    if out is not None:
        closing = written(closing, "closing-stock")
        merge_stock(closing, t.stock, out)
    return closing


def stock_check(spark: SparkSession, root: str) -> DataFrame:
    """Each approved decision with the stock on hand before any settlement and whether
    that alone would cover it."""
    t = Tables(spark, root)
    attempts = decisions_on_orders(t).where(F.col("state") == APPROVED)
    on_hand = t.stock.select(*STOCK_KEY, F.col("quantity").alias("on_hand"))
    return attempts.join(on_hand, list(STOCK_KEY), "left").select(
        "seq", "order_id", "id_product", "id_store", "quantity", "on_hand",
        (F.col("on_hand") >= F.col("quantity")).alias("enough"))


def approved_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decisions whose state is exactly 'Aprovado', one per seq."""
    d = distinct_decisions(Tables(spark, root))
    return d.where(F.col("state") == APPROVED).select("seq", "order_id", "state", "decided_at")


def first_answers(t: Tables) -> DataFrame:
    """Per order id, the decision that comes first in (decided_at, seq) order."""
    a = t.decision.groupBy("order_id").agg(F.min(F.struct("decided_at", "seq", "state")).alias("a"))
    return a.select("order_id", F.col("a.decided_at").alias("decided_at"), F.col("a.state").alias("answer"))


def apply_answers(quotes: DataFrame, answers: DataFrame) -> DataFrame:
    """Quotes moved to 'Aprovado' or 'Reprovado' by their first answer; others stay 'Pendente'."""
    q = quotes.join(answers, quotes["id"] == answers["order_id"], "left")
    return q.withColumn("state", F.when(F.col("answer").isin(APPROVED, DECLINED), F.col("answer"))
                        .otherwise(F.lit(PENDING)))


def apply_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Each quote moved to approved or declined by its customer's first answer."""
    from hopcart.plans.quoting import quotes

    t = Tables(spark, root)
    return apply_answers(quotes(t), first_answers(t)).select("seq", "id", "price", "state", "decided_at")


def initial_stock(spark: SparkSession, root: str, quantity: int = 200, out: str | None = None) -> DataFrame:
    """The same opening quantity of every distinct product at every distinct store.

    The result is the product of the two id sets by definition.  With ``out``, the opening
    stock table there is replaced in full.
    """
    t = Tables(spark, root)
    stores = t.store.select(F.col("id").alias("id_store")).where(F.col("id_store").isNotNull()).distinct()
    products = t.product.select(F.col("id").alias("id_product")).where(F.col("id_product").isNotNull()).distinct()
    stock = products.crossJoin(stores).select("id_product", "id_store", F.lit(quantity).cast("bigint").alias("quantity"))
    if out is not None:
        stock.write.mode("overwrite").parquet(table_path(out, "stock"))
        return spark.read.parquet(table_path(out, "stock"))
    return stock


def stock_for_ordered_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows of every product-store pair that valid orders ask for."""
    t = Tables(spark, root)
    pairs = valid_messages(t.order_message).select(*STOCK_KEY).distinct()
    return t.stock.join(pairs, list(STOCK_KEY), "left_semi").select(*STOCK_KEY, "quantity")


def list_entity_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids of the users, stores and products that orders may reference."""
    t = Tables(spark, root)
    parts = [t.users.select(F.lit("user").alias("entity"), "id"),
             t.store.select(F.lit("store").alias("entity"), "id"),
             t.product.select(F.lit("product").alias("entity"), "id")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("id").isNotNull()).distinct()


def missing_stock_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that customers order (and approve) that have no stock row."""
    t = Tables(spark, root)
    pair_orders = (valid_messages(t.order_message).select(*STOCK_KEY, "id").distinct()
                   .join(t.stock.select(*STOCK_KEY), list(STOCK_KEY), "left_anti"))
    orders = pair_orders.groupBy(*STOCK_KEY).agg(F.count(F.lit(1)).alias("orders"))
    approvals = (distinct_decisions(t).where(F.col("state") == APPROVED).select("seq", F.col("order_id").alias("id"))
                 .join(first_deliveries(t.order_message).select("id", "quantity"), "id"))
    per_pair = pair_orders.join(approvals, "id").groupBy(*STOCK_KEY).agg(
        F.count(F.lit(1)).alias("approvals"), F.sum("quantity").alias("units"))
    return orders.join(per_pair, list(STOCK_KEY), "left").select(
        *STOCK_KEY, "orders", F.coalesce("approvals", F.lit(0)).alias("approvals"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


def stockout_times(spark: SparkSession, root: str) -> DataFrame:
    """For each stock pair that ran short, the first approved attempt its stock could
    not cover, with the stock at that moment and what came before."""
    settled = settled_decisions(Tables(spark, root)).where(F.col("outcome").isin(FULFILLED, INSUFFICIENT))
    first = settled.where(F.col("outcome") == INSUFFICIENT).groupBy(*STOCK_KEY).agg(
        F.min(F.struct("decided_at", "seq", "remaining")).alias("f"), F.count(F.lit(1)).alias("cancelled"))
    first = first.select(*STOCK_KEY, F.col("f.seq").alias("first_seq"), F.col("f.decided_at").alias("first_decided_at"),
                         F.col("f.remaining").alias("remaining"), "cancelled")
    before = (settled.where(F.col("outcome") == FULFILLED).join(first, list(STOCK_KEY))
              .where(F.struct("decided_at", "seq") < F.struct(F.col("first_decided_at"), F.col("first_seq")))
              .groupBy(*STOCK_KEY).agg(F.count(F.lit(1)).alias("fulfilled_before")))
    return first.join(before, list(STOCK_KEY), "left").select(
        *STOCK_KEY, "first_seq", "first_decided_at", "remaining",
        F.coalesce("fulfilled_before", F.lit(0)).alias("fulfilled_before"), "cancelled")


def store_stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per store in stock: opening units, units taken by fulfilled attempts, approved units
    cancelled for lack of stock or of a stock row, and the share of opening stock sold."""
    t = Tables(spark, root)
    settled = settled_decisions(t)
    opening = t.stock.groupBy("id_store").agg(F.sum("quantity").alias("opening_units"))
    moved = settled.groupBy("id_store").agg(
        F.sum(F.when(F.col("outcome") == FULFILLED, F.col("quantity"))).alias("fulfilled_units"),
        F.sum(F.when(F.col("outcome") == INSUFFICIENT, F.col("quantity"))).alias("cancelled_units"),
        F.sum(F.when(F.col("outcome") == NO_STOCK_ROW, F.col("quantity"))).alias("no_stock_units"))
    out = opening.join(moved, "id_store", "left")
    return out.select(
        "id_store", F.col("opening_units").cast("bigint").alias("opening_units"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("fulfilled_units", "cancelled_units", "no_stock_units")],
    ).withColumn("sell_through", F.when(F.col("opening_units") != 0,
                                        F.col("fulfilled_units").cast("double") / F.col("opening_units")))


def settling_sql(select: str) -> str:
    """A full DuckDB statement: decoding and settlement entries, then ``select``."""
    return "WITH RECURSIVE " + DECODED_MESSAGES_SQL + "," + SETTLED_SQL + select


SETTLE_ORDERS_SQL = settling_sql("""
SELECT seq, order_id, id_product, id_store, quantity, state, outcome, remaining FROM settled
""")

CLOSING_STOCK_SQL = settling_sql("""
SELECT id_product, id_store, opening, attempts, fulfilled, cancelled, fulfilled_units, quantity FROM closing
""")

STOCK_CHECK_SQL = settling_sql("""
SELECT a.seq, a.order_id, a.id_product, a.id_store, a.quantity, s.quantity AS on_hand,
       s.quantity >= a.quantity AS enough
FROM att a LEFT JOIN stock s ON s.id_product = a.id_product AND s.id_store = a.id_store
WHERE a.state = 'Aprovado'
""")

APPROVED_DECISIONS_SQL = """
SELECT seq, any_value(order_id) AS order_id, any_value(state) AS state, any_value(decided_at) AS decided_at
FROM decision WHERE state = 'Aprovado' GROUP BY seq
"""

STOCKOUT_TIMES_SQL = settling_sql("""
SELECT f.id_product, f.id_store, f.seq AS first_seq, f.decided_at AS first_decided_at, f.remaining,
       (SELECT count(*) FROM settled b WHERE b.id_product = f.id_product AND b.id_store = f.id_store
          AND b.outcome = 'fulfilled' AND (b.decided_at, b.seq) < (f.decided_at, f.seq)) AS fulfilled_before,
       f.cancelled
FROM (SELECT *, count(*) OVER (PARTITION BY id_product, id_store) AS cancelled,
             row_number() OVER (PARTITION BY id_product, id_store ORDER BY decided_at, seq) AS k
      FROM settled WHERE outcome = 'insufficient_stock') f
WHERE f.k = 1
""")

STORE_STOCK_TURNOVER_SQL = settling_sql("""
SELECT o.id_store, o.opening_units,
       coalesce(m.fu, 0) AS fulfilled_units, coalesce(m.cu, 0) AS cancelled_units, coalesce(m.nu, 0) AS no_stock_units,
       CASE WHEN o.opening_units <> 0 THEN coalesce(m.fu, 0) / o.opening_units END AS sell_through
FROM (SELECT id_store, sum(quantity) AS opening_units FROM stock GROUP BY id_store) o
LEFT JOIN (SELECT id_store, sum(quantity) FILTER (WHERE outcome = 'fulfilled') AS fu,
                  sum(quantity) FILTER (WHERE outcome = 'insufficient_stock') AS cu,
                  sum(quantity) FILTER (WHERE outcome = 'no_stock_row') AS nu
           FROM settled GROUP BY id_store) m USING (id_store)
""")

STOCK_FOR_ORDERED_PAIRS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT s.id_product, s.id_store, s.quantity FROM stock s
WHERE EXISTS (SELECT 1 FROM valid v WHERE v.id_product = s.id_product AND v.id_store = s.id_store)
"""

LIST_ENTITY_IDS_SQL = """
SELECT DISTINCT 'user' AS entity, id FROM users WHERE id IS NOT NULL
UNION SELECT DISTINCT 'store', id FROM store WHERE id IS NOT NULL
UNION SELECT DISTINCT 'product', id FROM product WHERE id IS NOT NULL
"""

INITIAL_STOCK_SQL = """
SELECT p.id AS id_product, s.id AS id_store, CAST(200 AS BIGINT) AS quantity
FROM (SELECT DISTINCT id FROM product WHERE id IS NOT NULL) p, (SELECT DISTINCT id FROM store WHERE id IS NOT NULL) s
"""

MISSING_STOCK_ROWS_SQL = settling_sql("""
SELECT po.id_product, po.id_store, count(DISTINCT po.id) AS orders,
       count(DISTINCT d.seq) AS approvals, coalesce(sum(o.quantity) FILTER (WHERE d.seq IS NOT NULL), 0) AS units
FROM (SELECT DISTINCT id_product, id_store, id FROM valid v
      WHERE NOT EXISTS (SELECT 1 FROM stock s WHERE s.id_product = v.id_product AND s.id_store = v.id_store)) po
LEFT JOIN dec d ON d.order_id = po.id AND d.state = 'Aprovado'
LEFT JOIN orders o ON o.id = po.id
GROUP BY po.id_product, po.id_store
""")

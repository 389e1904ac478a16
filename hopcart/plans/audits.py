"""Data checks over the entity tables and the two queues.

Each check is one pass of aggregations over the tables it reads; none collects
rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopcart.functions.clock import seconds_between
from hopcart.schemas import APPROVED, DECLINED, ENTITY_KEYS, ENTITY_SCHEMAS
from hopcart.sources import tables as tbl
from hopcart.sources.messages import decode_orders, distinct_messages, valid_messages
from hopcart.sources.tables import Tables


def load_entity_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the six raw entity tables with their fixed schemas, drop exact duplicate rows
    and (with ``out``) replace each stored entity table in full; one report row per table."""
    return tbl.load_entity_tables(spark, root, out)


def duplicate_entity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Entity key values held by more than one row, with how many rows and how many
    distinct rows hold them (1 means exact copies only)."""
    t = Tables(spark, root)
    parts = []
    for entity, keys in ENTITY_KEYS.items():
        df = getattr(t, entity)
        key2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
        parts.append(per_key.where(F.col("copies") > 1).select(
            F.lit(entity).alias("entity"), F.col(keys[0]).alias("key1"), key2.alias("key2"), "copies",
            "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """References that point to nothing: per source column and value, the referencing rows."""
    t = Tables(spark, root)
    nb_ids = t.neighborhood.select(F.col("id").alias("ref")).where(F.col("ref").isNotNull()).distinct()
    ids = {name: getattr(t, name).select(F.col("id").alias("ref")).where(F.col("ref").isNotNull()).distinct()
           for name in ("users", "store", "product")}
    msgs = valid_messages(t.order_message)
    checks = [
        ("users.neighborhood_id", t.users, "neighborhood_id", nb_ids),
        ("store.neighborhood_id", t.store, "neighborhood_id", nb_ids),
        ("neighbors.neighborhood1_id", t.neighbors, "neighborhood1_id", nb_ids),
        ("neighbors.neighborhood2_id", t.neighbors, "neighborhood2_id", nb_ids),
        ("stock.id_product", t.stock, "id_product", ids["product"]),
        ("stock.id_store", t.stock, "id_store", ids["store"]),
        ("order_message.id_user", msgs, "id_user", ids["users"]),
        ("order_message.id_store", msgs, "id_store", ids["store"]),
        ("order_message.id_product", msgs, "id_product", ids["product"]),
    ]
    parts = []
    for source, df, column, known in checks:
        refs = df.select(F.col(column).alias("ref")).where(F.col("ref").isNotNull())
        parts.append(refs.join(known, "ref", "left_anti").groupBy("ref").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(source).alias("source"), F.col("ref").alias("value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose valid message reached the queue under two or more seqs."""
    t = Tables(spark, root)
    decoded = decode_orders(distinct_messages(t.order_message)).where(F.col("corrupt").isNull())
    per_id = decoded.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("seq", "received_at")).alias("first"),
        F.max(F.struct("seq", "received_at")).alias("last"),
        F.count_distinct("body").alias("bodies"))
    return per_id.where(F.col("deliveries") >= 2).select(
        "id", "deliveries", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"),
        F.col("first.received_at").alias("first_received"), F.col("last.received_at").alias("last_received"),
        (F.col("bodies") == 1).alias("same_body"))


def conflicting_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer answered more than once, with how the answers split."""
    d = Tables(spark, root).decision.dropDuplicates(["seq"])
    per = d.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(F.col("state") == APPROVED, True)).alias("approvals"),
        F.count(F.when(F.col("state") == DECLINED, True)).alias("declines"),
        F.min(F.struct("decided_at", "seq", "state")).alias("first"),
        F.max(F.struct("decided_at", "seq", "state")).alias("last"))
    return per.where(F.col("answers") >= 2).select(
        "order_id", "answers", "approvals", "declines",
        (F.col("answers") - F.col("approvals") - F.col("declines")).alias("other"),
        F.col("first.state").alias("first_state"), F.col("last.state").alias("last_state"),
        ((F.col("approvals") > 0) & (F.col("declines") > 0)).alias("conflicting"))


def orphan_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decisions naming an order id that no valid message carries."""
    t = Tables(spark, root)
    ids = valid_messages(t.order_message).select(F.col("id").alias("order_id")).distinct()
    return (t.decision.dropDuplicates(["seq"]).join(ids, "order_id", "left_anti")
            .select("seq", "order_id", "state", "decided_at"))


def late_messages(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Valid messages received more than ``threshold_seconds`` after their order date."""
    msgs = valid_messages(Tables(spark, root).order_message)
    lateness = seconds_between("date", "received_at")
    return msgs.select("seq", "id", "date", "received_at", lateness.alias("lateness_seconds")).where(
        F.col("lateness_seconds") > F.lit(threshold_seconds))


_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType)


def entity_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per entity column: rows, nulls, distinct values, zeros, negatives, blank strings and
    the smallest and largest string value (binary order)."""
    t = Tables(spark, root)
    parts = []
    for entity, schema in ENTITY_SCHEMAS.items():
        df = getattr(t, entity)
        stats = []
        for f in schema.fields:
            c = F.col(f.name)
            numeric = isinstance(f.dataType, _NUMERIC)
            text = isinstance(f.dataType, T.StringType)
            stats.append(F.struct(
                F.lit(f.name).alias("column"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(c.isNull(), True)).alias("nulls"),
                F.count_distinct(c).alias("distinct"),
                (F.count(F.when(c == 0, True)) if numeric else F.lit(None).cast("bigint")).alias("zeros"),
                (F.count(F.when(c < 0, True)) if numeric else F.lit(None).cast("bigint")).alias("negatives"),
                (F.count(F.when(c.rlike(r"^\s*$"), True)) if text else F.lit(None).cast("bigint")).alias("blank"),
                (F.min(c) if text else F.lit(None).cast("string")).alias("min_text"),
                (F.max(c) if text else F.lit(None).cast("string")).alias("max_text"),
            ))
        row = df.agg(F.array(*stats).alias("s"))
        parts.append(row.select(F.lit(entity).alias("entity"), F.inline("s")))
    return reduce(DataFrame.unionByName, parts)


def _messages_sql(select: str) -> str:
    from hopcart.sources.messages import DECODED_MESSAGES_SQL

    return "WITH " + DECODED_MESSAGES_SQL + select


DUPLICATE_ENTITY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {keys[0]} AS key1, {keys[1] if len(keys) > 1 else 'CAST(NULL AS VARCHAR)'} AS key2,
       count(*) AS copies, count(DISTINCT ({', '.join(ENTITY_SCHEMAS[entity].fieldNames())})) AS distinct_rows
FROM {entity} GROUP BY ALL HAVING count(*) > 1"""
    for entity, keys in ENTITY_KEYS.items()
)

DANGLING_REFERENCES_SQL = _messages_sql(" UNION ALL ".join(
    f"""SELECT '{source}' AS source, x.{col} AS value, count(*) AS rows FROM {table} x
WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.id = x.{col}) GROUP BY x.{col}"""
    for source, table, col, ref in [
        ("users.neighborhood_id", "users", "neighborhood_id", "neighborhood"),
        ("store.neighborhood_id", "store", "neighborhood_id", "neighborhood"),
        ("neighbors.neighborhood1_id", "neighbors", "neighborhood1_id", "neighborhood"),
        ("neighbors.neighborhood2_id", "neighbors", "neighborhood2_id", "neighborhood"),
        ("stock.id_product", "stock", "id_product", "product"),
        ("stock.id_store", "stock", "id_store", "store"),
        ("order_message.id_user", "valid", "id_user", "users"),
        ("order_message.id_store", "valid", "id_store", "store"),
        ("order_message.id_product", "valid", "id_product", "product"),
    ]))

REDELIVERED_MESSAGES_SQL = _messages_sql("""
SELECT v.id, count(*) AS deliveries, min(v.seq) AS first_seq, max(v.seq) AS last_seq,
       arg_min(v.received_at, v.seq) AS first_received, arg_max(v.received_at, v.seq) AS last_received,
       count(DISTINCT m.body) = 1 AS same_body
FROM valid v JOIN msg m USING (seq) GROUP BY v.id HAVING count(*) >= 2
""")

CONFLICTING_DECISIONS_SQL = """
WITH d AS (SELECT seq, any_value(order_id) AS order_id, any_value(state) AS state, any_value(decided_at) AS decided_at
           FROM decision GROUP BY seq)
SELECT order_id, count(*) AS answers, count(*) FILTER (WHERE state = 'Aprovado') AS approvals,
       count(*) FILTER (WHERE state = 'Reprovado') AS declines,
       count(*) FILTER (WHERE state IS DISTINCT FROM 'Aprovado' AND state IS DISTINCT FROM 'Reprovado') AS other,
       arg_min({'s': state}, (decided_at, seq)).s AS first_state, arg_max({'s': state}, (decided_at, seq)).s AS last_state,
       count(*) FILTER (WHERE state = 'Aprovado') > 0 AND count(*) FILTER (WHERE state = 'Reprovado') > 0
         AS conflicting
FROM d GROUP BY order_id HAVING count(*) >= 2
"""

ORPHAN_DECISIONS_SQL = _messages_sql("""
SELECT seq, any_value(order_id) AS order_id, any_value(state) AS state, any_value(decided_at) AS decided_at
FROM decision d WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.id = d.order_id) GROUP BY seq
""")

LATE_MESSAGES_SQL = _messages_sql("""
SELECT seq, id, date, received_at, epoch_us(received_at - date) / 1e6 AS lateness_seconds
FROM valid WHERE epoch_us(received_at - date) > 3600 * 1e6
""")

ENTITY_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, '{f.name}' AS "column", count(*) AS rows, count(*) - count({f.name}) AS nulls,
       count(DISTINCT {f.name}) AS "distinct",
       {f"count(*) FILTER (WHERE {f.name} = 0)" if isinstance(f.dataType, _NUMERIC) else "CAST(NULL AS BIGINT)"} AS zeros,
       {f"count(*) FILTER (WHERE {f.name} < 0)" if isinstance(f.dataType, _NUMERIC) else "CAST(NULL AS BIGINT)"} AS negatives,
       {f"count(*) FILTER (WHERE regexp_full_match({f.name}, '\\s*'))" if isinstance(f.dataType, T.StringType) else "CAST(NULL AS BIGINT)"} AS blank,
       {f"min({f.name})" if isinstance(f.dataType, T.StringType) else "CAST(NULL AS VARCHAR)"} AS min_text,
       {f"max({f.name})" if isinstance(f.dataType, T.StringType) else "CAST(NULL AS VARCHAR)"} AS max_text
FROM {entity}"""
    for entity, schema in ENTITY_SCHEMAS.items() for f in schema.fields
)

LOAD_ENTITY_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, (SELECT count(*) FROM {entity}) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {entity})) AS rows_written,
       (SELECT count(*) FROM (SELECT {', '.join(keys)} FROM (SELECT DISTINCT * FROM {entity})
                              GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys"""
    for entity, keys in ENTITY_KEYS.items()
)

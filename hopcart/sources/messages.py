"""Order messages: decoding raw JSON bodies into typed orders and back.

A body is valid when it is a JSON object whose ``id``, ``date``, ``id_user``,
``id_store``, ``id_product`` and ``state`` are JSON strings, ``date`` has the
form ``yyyy-MM-dd HH:mm:ss`` and ``quantity`` is an integer, bare or quoted.
``price`` is read when it is a JSON number or a string holding a double
(``Infinity`` and ``NaN`` included); anything else, such as the empty string
of a not-yet-quoted order, gives null.  Unknown fields are ignored.

Bodies are parsed once into a Variant, so the JSON type of every field can be
checked exactly (a number is not a string) without a schema being inferred.
Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopcart.schemas import ORDER_DATE_PATTERN

_STRING_FIELDS = ("id", "date", "id_user", "id_store", "id_product", "state")
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_INTEGER_TEXT = r"^-?[0-9]+\z"
_TEXTS = "struct<" + ", ".join(f"{f}: string" for f in (*_STRING_FIELDS, "quantity", "price")) + ">"
# What most bodies hold.  The types of their fields are known at once; those of other bodies are looked up one by one.
_USUAL_KINDS = tuple(f"OBJECT<date: STRING, id: STRING, id_product: STRING, id_store: STRING, id_user: STRING, "
                     f"{price}quantity: BIGINT, state: STRING>" for price in ("price: STRING, ", "price: VOID, ", ""))

ORDER_COLUMNS = ("id", "date", "id_user", "id_store", "id_product", "quantity", "state", "price")


def decode_orders(messages: DataFrame, body: str = "body") -> DataFrame:
    """Typed orders from a table or stream of raw messages.

    All input columns are kept.  Valid bodies fill the eight order columns and
    leave ``corrupt`` null; any other body leaves the order columns null and
    keeps its raw text in ``corrupt``.  Works on batch and streaming frames.

    The body is parsed once, and every field is read from the parse inside a
    one-element ``inline``.  That generator is a boundary the optimizer does not
    push filters through, so a later ``corrupt IS NULL`` test reads the decoded
    columns instead of re-parsing the body once per field it mentions.
    """
    # The parser stops after the first value.  Read as an array that a zero ends, a body with
    # anything after its object is no valid JSON, or has no zero in second place.
    parsed = messages.select("*", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(",0]"))).alias("__v"))
    parsed = parsed.select("*", F.schema_of_variant(F.try_variant_get("__v", "$[0]", "variant")).alias("__kind"))
    usual = F.coalesce(F.col("__kind").isin(*_USUAL_KINDS), F.lit(False))

    def kind(field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("__v", f"$[0].{field}", "variant"))

    strings = F.lit(True)
    for f in _STRING_FIELDS:
        strings = strings & F.coalesce(kind(f) == "STRING", F.lit(False))
    read = F.struct(
        F.try_variant_get("__v", "$[0]", _TEXTS).alias("__s"),
        F.when(usual, F.lit(True)).otherwise(strings).alias("__strings"),
        F.when(usual, F.lit("BIGINT")).otherwise(kind("quantity")).alias("__t_quantity"),
        F.when(usual, F.lit("STRING")).otherwise(kind("price")).alias("__t_price"),
        (F.schema_of_variant(F.try_variant_get("__v", "$[1]", "variant")).isin(*_INTEGRAL_TYPES)
         & F.try_variant_get("__v", "$[2]", "variant").isNull()).alias("__whole"),
    )
    parts = parsed.select(*messages.columns, F.inline(F.array(read)))
    date = F.when(F.col("__s.date").rlike(ORDER_DATE_PATTERN), F.col("__s.date").try_cast("timestamp_ntz"))
    integer = F.col("__t_quantity").isin(*_INTEGRAL_TYPES) | (
        (F.col("__t_quantity") == "STRING") & F.col("__s.quantity").rlike(_INTEGER_TEXT))
    quantity = F.when(integer, F.col("__s.quantity").try_cast("bigint"))
    numeric_or_text = ((F.col("__t_price") == "STRING") | F.col("__t_price").startswith("DECIMAL")
                       | F.col("__t_price").isin("DOUBLE", "FLOAT", *_INTEGRAL_TYPES))
    # most orders have no price yet; casting an empty text would raise and catch an error for each
    price = F.when(numeric_or_text & (F.col("__s.price") != ""), F.col("__s.price").try_cast("double"))
    typed = parts.select(*messages.columns, *[F.col(f"__s.{f}").alias(f"__s_{f}") for f in _STRING_FIELDS],
                         date.alias("__date"), quantity.alias("__quantity"), price.alias("__price"), "__strings", "__whole")
    valid = (F.coalesce("__whole", F.lit(False)) & F.col("__strings") & F.col("__quantity").isNotNull()
             & F.col("__date").isNotNull())
    flagged = typed.select("*", valid.alias("__ok"))

    def keep(c: Column, name: str) -> Column:
        return F.when(F.col("__ok"), c).alias(name)

    return flagged.select(
        *messages.columns,
        keep(F.col("__s_id"), "id"), keep(F.col("__date"), "date"), keep(F.col("__s_id_user"), "id_user"),
        keep(F.col("__s_id_store"), "id_store"), keep(F.col("__s_id_product"), "id_product"),
        keep(F.col("__quantity"), "quantity"), keep(F.col("__s_state"), "state"), keep(F.col("__price"), "price"),
        F.when(~F.col("__ok"), F.col(body)).alias("corrupt"),
    )


def spread(messages: DataFrame) -> DataFrame:
    """Deal the rows of a small input out to all cores, as decoding takes far longer than reading.

    A large input already comes in enough parts and is left as it is.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(cores) if messages.rdd.getNumPartitions() < cores else messages


def distinct_messages(order_message: DataFrame) -> DataFrame:
    """One row per queue offset: rows repeated under one ``seq`` are copies."""
    return order_message.dropDuplicates(["seq"])


def decoded_messages(order_message: DataFrame) -> DataFrame:
    """Every distinct message, decoded: seq, received_at, the order columns and corrupt.

    Bodies are decoded where they are read, so that only typed columns are shuffled to drop copies.
    """
    decoded = decode_orders(spread(order_message)).select("seq", "received_at", *ORDER_COLUMNS, "corrupt")
    return distinct_messages(decoded)


def valid_messages(order_message: DataFrame) -> DataFrame:
    """Distinct messages whose body decodes; redeliveries under new seqs stay separate."""
    return decoded_messages(order_message).where(F.col("corrupt").isNull()).drop("corrupt")


def first_deliveries(order_message: DataFrame) -> DataFrame:
    """One row per order id: the fields of its smallest-seq valid message.

    Copies under one seq do not matter here, so no per-seq dedupe (and no extra
    shuffle) is needed: the smallest seq wins per id in a single aggregation with
    map-side partial aggregation.
    """
    decoded = decode_orders(spread(order_message.select("seq", "received_at", "body")))
    valid = decoded.where(F.col("corrupt").isNull())
    fields = ["seq", "received_at", *ORDER_COLUMNS]
    first = valid.groupBy("id").agg(F.min(F.struct(*fields)).alias("m"),
                                    F.min("received_at").alias("first_received"))
    return first.select(*[F.col(f"m.{c}").alias(c) for c in fields], "first_received")


def _price_json(price: Column) -> Column:
    """A price as its JSON text: a number when finite, "Infinity"/"-Infinity"/"NaN" otherwise,
    and "" when missing."""
    return (
        F.when(price.isNull(), F.lit('""'))
        .when(F.isnan(price), F.lit('"NaN"'))
        .when(price == float("inf"), F.lit('"Infinity"'))
        .when(price == float("-inf"), F.lit('"-Infinity"'))
        .otherwise(price.cast("string"))
    )


def encode_orders(orders: DataFrame) -> DataFrame:
    """JSON message text for each order, with exactly the eight order fields.

    ``date`` is written as ``yyyy-MM-dd HH:mm:ss``, ``quantity`` as a JSON integer and
    ``price`` as a number when finite, the strings ``"Infinity"``, ``"-Infinity"`` or
    ``"NaN"`` otherwise and ``""`` when missing, so decoding a message gives the order back.
    """
    fields = F.to_json(F.struct(
        F.col("id"),
        F.substring(F.col("date").cast("string"), 1, 19).alias("date"),
        F.col("id_user"), F.col("id_store"), F.col("id_product"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("state"),
    ), {"ignoreNullFields": "false"})
    price = _price_json(F.col("price"))
    message = F.concat(F.expr("substring(__fields, 1, length(__fields) - 1)"), F.lit(',"price":'), price,
                       F.lit("}"))
    return orders.withColumn("__fields", fields).withColumn("message", message).drop("__fields")


# DuckDB statement of the decoding rule, as WITH-clause entries over the raw
# ``order_message`` table: ``msg`` (one row per seq), ``decoded`` (every message
# with its typed fields and ``corrupt``), ``valid`` (decodable messages) and
# ``orders`` (per order id, its smallest-seq valid message).
DECODED_MESSAGES_SQL = r"""
msg AS (SELECT seq, any_value(received_at) AS received_at, any_value(body) AS body
        FROM order_message GROUP BY seq),
obj AS (SELECT seq, received_at, body,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM msg),
typed AS (
  SELECT seq, received_at, body,
         coalesce(json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.date') = 'VARCHAR'
                  AND json_type(j, '$.id_user') = 'VARCHAR' AND json_type(j, '$.id_store') = 'VARCHAR'
                  AND json_type(j, '$.id_product') = 'VARCHAR' AND json_type(j, '$.state') = 'VARCHAR', false) AS strs,
         json_extract_string(j, '$.id') AS id,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.date'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d %H:%M:%S') END AS date,
         json_extract_string(j, '$.id_user') AS id_user,
         json_extract_string(j, '$.id_store') AS id_store,
         json_extract_string(j, '$.id_product') AS id_product,
         CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(j, '$.quantity') AS BIGINT)
              WHEN json_type(j, '$.quantity') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.quantity'), '-?[0-9]+')
                THEN try_cast(json_extract_string(j, '$.quantity') AS BIGINT) END AS quantity,
         json_extract_string(j, '$.state') AS state,
         CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN try_cast(json_extract_string(j, '$.price') AS DOUBLE) END AS price
  FROM obj),
decoded AS (
  SELECT seq, received_at,
         CASE WHEN ok THEN id END AS id, CASE WHEN ok THEN date END AS date,
         CASE WHEN ok THEN id_user END AS id_user, CASE WHEN ok THEN id_store END AS id_store,
         CASE WHEN ok THEN id_product END AS id_product, CASE WHEN ok THEN quantity END AS quantity,
         CASE WHEN ok THEN state END AS state, CASE WHEN ok THEN price END AS price,
         CASE WHEN NOT ok THEN body END AS corrupt
  FROM (SELECT *, strs AND date IS NOT NULL AND quantity IS NOT NULL AS ok FROM typed)),
valid AS (SELECT seq, received_at, id, date, id_user, id_store, id_product, quantity, state, price
          FROM decoded WHERE corrupt IS NULL),
orders AS (SELECT v.*, f.first_received FROM
             (SELECT id, min(seq) AS seq, min(received_at) AS first_received FROM valid GROUP BY id) f
             JOIN valid v USING (id, seq))
"""

DECODE_ORDER_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT seq, received_at, id, date, id_user, id_store, id_product, quantity, state, price, corrupt FROM decoded
"""

"""Fixed schemas, keys and order-state literals of the delivery marketplace.

Every table is read with an explicit schema: ids are strings (they carry
leading zeros and must never be cast to numbers), money and weights are
doubles, quantities are longs and clock times are zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order states, kept as the literal values the order queue carries.
CREATED = "Criado"      # new order, not yet quoted
PENDING = "Pendente"    # quoted, waiting for the customer's answer
APPROVED = "Aprovado"   # accepted by the customer (and kept when stock is taken)
DECLINED = "Reprovado"  # declined by the customer
CANCELLED = "Cancelado" # accepted, but the store's stock could not cover it

# Settlement outcomes of one decision.
FULFILLED = "fulfilled"
INSUFFICIENT = "insufficient_stock"
NO_STOCK_ROW = "no_stock_row"
SKIPPED = "skipped"

# Text of the order date inside a message body: yyyy-MM-dd HH:mm:ss.
ORDER_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENTITY_SCHEMAS: dict[str, T.StructType] = {
    "neighborhood": _struct(("id", S), ("name", S)),
    "neighbors": _struct(("neighborhood1_id", S), ("neighborhood2_id", S), ("distance", I)),
    "users": _struct(("id", S), ("name", S), ("last_name", S), ("birth_date", T.DateType()),
                     ("neighborhood_id", S)),
    "store": _struct(("id", S), ("cnpj", S), ("name", S), ("neighborhood_id", S), ("weight_fee", D)),
    "product": _struct(("id", S), ("name", S), ("price", D), ("weight", D)),
    "stock": _struct(("id_product", S), ("id_store", S), ("quantity", L)),
}

# Key columns of each entity table; neighbors is keyed by its stored ordered pair.
ENTITY_KEYS: dict[str, tuple[str, ...]] = {
    "neighborhood": ("id",),
    "neighbors": ("neighborhood1_id", "neighborhood2_id"),
    "users": ("id",),
    "store": ("id",),
    "product": ("id",),
    "stock": ("id_product", "id_store"),
}

QUEUE_SCHEMAS: dict[str, T.StructType] = {
    "order_message": _struct(("seq", L), ("received_at", T.TimestampNTZType()), ("body", S)),
    "decision": _struct(("seq", L), ("order_id", S), ("state", S), ("decided_at", T.TimestampNTZType())),
}

# Dated changes to delivery fees and to the links between neighborhoods.
CHANGE_SCHEMAS: dict[str, T.StructType] = {
    "fee_change": _struct(("seq", L), ("id_store", S), ("valid_from", T.DateType()), ("weight_fee", D)),
    "link_change": _struct(("seq", L), ("neighborhood1_id", S), ("neighborhood2_id", S),
                           ("valid_from", T.DateType()), ("is_open", T.BooleanType())),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {**ENTITY_SCHEMAS, **QUEUE_SCHEMAS, **CHANGE_SCHEMAS}

# Typed order, as decoded from a message body.
ORDER_FIELDS = ("id", "date", "id_user", "id_store", "id_product", "quantity", "state", "price")
ORDER_SCHEMA = _struct(("id", S), ("date", T.TimestampNTZType()), ("id_user", S), ("id_store", S),
                       ("id_product", S), ("quantity", L), ("state", S), ("price", D))

STOCK_KEY = ("id_product", "id_store")

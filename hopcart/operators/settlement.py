"""Settlement of approved orders against stock: an ordered fold per (product, store).

Each approved attempt takes its full quantity when the remaining stock covers
it and is cancelled otherwise, in (decided_at, seq) order.  A cancelled
attempt takes nothing, so a later, smaller one may still succeed, and a negative
quantity adds stock: the result is not a running sum.

A pair that holds a large share of all attempts is still settled in parallel.  Its history is
cut into parts of about equal numbers of attempts, and every part gets bounds for the stock
it starts with:

- Let ``c`` be the largest order less one.  After an order of ``q`` units a lower bound ``l``
  becomes ``max(0, l - q)`` and an upper bound ``u`` becomes ``max(c, u - q)``.  Both follow
  from running sums and their maxima, without any fold, and they never lie more than ``c``
  apart.  As long as nothing was cancelled they are equal.
- A part whose start is known and whose running sum stays within it cancels nothing: its
  result is plain column arithmetic.
- Any other part computes the stock it leaves for each possible start.  These short tables are
  put together in order per pair, which gives every part its true start, and then all parts are
  folded at the same time.

A pair with few attempts is a single part, whose start is its opening stock; if all pairs are like
that, none of the above is worked out.  Parts stream
through their task in order, so no part is held in memory as a whole.  Orders beyond all the
stock a pair ever had are always cancelled and don't count as its largest order.  Where orders are
so large that a part could start with more than MOST_STARTS different stocks, the pair's parts are
folded one after another in a single stream, which holds one number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopcart.schemas import APPROVED, CANCELLED, FULFILLED, INSUFFICIENT, NO_STOCK_ROW, SKIPPED, STOCK_KEY
from hopcart.session import written

SETTLED_COLUMNS = ("seq", "order_id", "id_product", "id_store", "quantity", "state", "outcome", "remaining")

PART_ROWS = 200_000  # attempts of one pair that are settled together
MOST_STARTS = 1_000_000  # possible starts of a part that are followed at the same time
SLOT_SECONDS = 600  # parts begin at multiples of this

_PART = [*STOCK_KEY, "part"]
_ATTEMPT = ["seq", "order_id", *STOCK_KEY, "quantity", "decided_at"]
_PART_TYPES = "id_product string, id_store string, part bigint"
_FOLDED_TYPES = ("seq bigint, order_id string, id_product string, id_store string, quantity bigint, "
                 "decided_at timestamp_ntz, fulfilled boolean, remaining bigint")


def wall_clock_seconds(ts: str) -> F.Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, read off its wall clock
    (monotone in the timestamp, unlike a conversion through a session time zone)."""
    c = F.col(ts)
    return (F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
            + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)))


def fold_run(q: np.ndarray, remaining: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Fold attempts of one pair in order from ``remaining``: (fulfilled flags, stock left
    after each attempt, stock left at the end)."""
    n = len(q)
    ok = np.zeros(n, dtype=bool)
    left = np.empty(n, dtype=np.int64)
    i, block = 0, 32
    while i < n:
        # a run of fulfilled attempts: the running sum from i stays within the stock
        cs = np.cumsum(q[i:i + block])
        over = np.flatnonzero(cs > remaining)
        j = len(cs) if over.size == 0 else int(over[0])
        if j:
            ok[i:i + j] = True
            left[i:i + j] = remaining - cs[:j]
            remaining -= int(cs[j - 1])
            i += j
        if over.size == 0:
            block = min(block * 2, 1 << 16)
            continue
        # a run of cancelled attempts: up to the next one the stock covers
        ahead = q[i:i + block]
        fits = np.flatnonzero(ahead <= remaining)
        k = len(ahead) if fits.size == 0 else int(fits[0])
        left[i:i + k] = remaining
        i += k
        block = min(block * 2, 1 << 16) if fits.size == 0 else 32
    return ok, left, remaining


def stock_left(q: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The stock that attempts leave, for each stock in ``left`` that they may start with.

    Different starts soon lead to the same stock, which is then followed once.
    """
    i = 0
    while i < len(q):
        values, back = np.unique(left, return_inverse=True)
        if len(values) > 64:
            block = q[i:i + 64]
            for units in block:
                values = np.where(values >= units, values - units, values)
        else:
            block = q[i:i + 4096]
            values = np.array([fold_run(block, int(v))[2] for v in values], np.int64)
        left = values[back]
        i += len(block)
    return left


def _stretches(pdf: pd.DataFrame, keys: list[str]) -> Iterator[tuple[int, int, tuple]]:
    """(first row, row after the last, key) of every run of rows with equal keys."""
    values = [pdf[k].to_numpy() for k in keys]
    changes = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
    edges = np.r_[0, np.flatnonzero(changes) + 1, len(pdf)]
    for a, b in zip(edges[:-1], edges[1:]):
        yield a, b, tuple(v[a] for v in values)


def _tables(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each part, the stock it leaves for every start from ``lo`` to ``hi``."""
    current, left = None, None
    columns = [*_PART, "leaves"]
    for pdf in batches:
        if pdf.empty:
            continue
        q, done = pdf["quantity"].to_numpy(dtype=np.int64), []
        for a, b, key in _stretches(pdf, _PART):
            if key != current:
                if current is not None:
                    done.append((*current, left))
                current, left = key, np.arange(pdf["lo"].iloc[a], pdf["hi"].iloc[a] + 1)
            left = stock_left(q[a:b], left)
        yield pd.DataFrame(done, columns=columns)
    if current is not None:
        yield pd.DataFrame([(*current, left)], columns=columns)


def _true_starts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stock each part starts with, from the parts of each pair in order."""
    pair, stock = None, 0
    for pdf in batches:
        starts = []
        for *key, lo, taken, leaves in zip(*(pdf[c] for c in (*STOCK_KEY, "lo", "taken", "leaves"))):
            if key != pair:
                pair, stock = key, lo
            starts.append(stock)
            stock = stock - taken if leaves is None else int(leaves[stock - lo])
        yield pdf[_PART].assign(start=np.array(starts, np.int64))


def _fold(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle parts in order, carrying the stock of the one in progress from batch to batch."""
    current, stock = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        q = pdf["quantity"].to_numpy(dtype=np.int64)
        ok, left = np.zeros(len(pdf), bool), np.zeros(len(pdf), np.int64)
        for a, b, key in _stretches(pdf, _PART):
            if key != current:
                current, stock = key, int(pdf["start"].iloc[a])
            ok[a:b], left[a:b], stock = fold_run(q[a:b], stock)
        yield pdf[_ATTEMPT].assign(fulfilled=ok, remaining=left)


def in_parts(attempts: DataFrame, part_rows: int = PART_ROWS, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Attempts with their ``part``, whether they are ``hopeless`` (beyond all stock the pair
    ever had) and ``local``, the running sum of the others' quantities within the part."""
    pair = Window.partitionBy(*STOCK_KEY)
    before = pair.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    attempts = attempts.withColumn("slot", F.floor(wall_clock_seconds("decided_at") / F.lit(slot_seconds)))
    slots = attempts.groupBy(*STOCK_KEY, "slot").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.greatest(-F.col("quantity"), F.lit(0))).alias("returned"))
    slots = slots.select(
        *STOCK_KEY, "slot", F.sum("returned").over(pair).alias("returned"),
        F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / F.lit(part_rows)).alias("part"))
    running = Window.partitionBy(*_PART).orderBy("decided_at", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hopeless = F.col("quantity") > F.greatest("opening", F.lit(0)) + F.col("returned")
    return (attempts.join(slots, [*STOCK_KEY, "slot"]).withColumn("hopeless", hopeless)
            .withColumn("counted", F.when(F.col("hopeless"), 0).otherwise(F.col("quantity")))
            .withColumn("local", F.sum("counted").over(running)).drop("slot", "returned"))


def part_bounds(rows: DataFrame) -> DataFrame:
    """Per part: its attempts, the units they ask for (``taken``), the least and greatest stock it
    may start with (``lo``, ``hi``), whether it is sure to cancel nothing but hopeless orders
    (``calm``), whether any start of its pair is uncertain (``uncertain``) and whether a part of its
    pair has too many possible starts to follow each (``wide``)."""
    pair = Window.partitionBy(*STOCK_KEY)
    before = pair.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*_PART).agg(
        F.count(F.lit(1)).alias("attempts"), F.min("opening").alias("opening"), F.sum("counted").alias("taken"),
        F.max("local").alias("peak"), F.max("counted").alias("largest"))
    parts = parts.withColumn("sold", F.sum("taken").over(before)).withColumn(
        "c", F.greatest(F.max("largest").over(pair) - 1, F.lit(0)))
    parts = parts.withColumn("top", F.max(F.coalesce("sold", F.lit(0)) + F.col("peak")).over(before))
    opening, first = F.col("opening"), F.col("sold").isNull()
    parts = parts.withColumn("lo", F.when(first | (opening < 0), opening)
                             .otherwise(F.greatest(opening, F.col("top")) - F.col("sold")))
    parts = parts.withColumn("hi", F.when(first, opening).otherwise(
        F.col("c") + F.greatest(opening - F.col("c"), F.lit(0), F.col("top")) - F.col("sold")))
    return parts.select(*_PART, "attempts", "taken", "opening", "lo", "hi",
                        (F.max(F.col("hi") - F.col("lo")).over(pair) > MOST_STARTS).alias("wide"),
                        ((F.col("lo") == F.col("hi")) & (F.col("peak") <= F.col("lo"))).alias("calm"),
                        F.max(F.col("lo") < F.col("hi")).over(pair).alias("uncertain"))


def _in_order(rows: DataFrame) -> DataFrame:
    """Every part whole and in order within one task, the parts of a pair over many."""
    return rows.repartition(*_PART).sortWithinPartitions(*_PART, "decided_at", "seq")


def settle(attempts: DataFrame, stock: DataFrame, part_rows: int = PART_ROWS,
           slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Settle decisions against opening stock.

    ``attempts`` has one row per decision: seq, order_id, id_product, id_store,
    quantity, state and decided_at.  Rows whose state is exactly 'Aprovado' are
    attempts; ``stock`` gives the opening quantity per (id_product, id_store).

    Returns every input row (seq, order_id, id_product, id_store, quantity,
    decided_at) with ``state`` (out), ``outcome`` (fulfilled,
    insufficient_stock, no_stock_row or skipped) and ``remaining`` (the stock
    right after the row; null unless the pair has a stock row and the row is an attempt).
    """
    opening = stock.select(*STOCK_KEY, F.col("quantity").alias("opening"))
    # written once, so that the decoding and lookups behind the decisions run a single time
    decisions = written(attempts.select(*_ATTEMPT, "state").join(opening, list(STOCK_KEY), "left"), "decisions")
    approved = F.coalesce(F.col("state") == APPROVED, F.lit(False))
    untouched = decisions.where(~approved | F.col("opening").isNull()).select(
        *_ATTEMPT, "state", F.when(approved, F.lit(NO_STOCK_ROW)).otherwise(F.lit(SKIPPED)).alias("outcome"),
        F.lit(None).cast("bigint").alias("remaining"))

    known = decisions.where(approved & F.col("opening").isNotNull()).drop("state")
    most = known.groupBy(*STOCK_KEY).count().agg(F.max("count")).first()[0] or 0
    settled = _settle_whole(known) if most <= part_rows else _settle_parts(known, part_rows, slot_seconds)
    return untouched.unionByName(settled.select(
        *_ATTEMPT,
        F.when(F.col("fulfilled"), F.lit(APPROVED)).otherwise(F.lit(CANCELLED)).alias("state"),
        F.when(F.col("fulfilled"), F.lit(FULFILLED)).otherwise(F.lit(INSUFFICIENT)).alias("outcome"), "remaining"))


def _settle_whole(attempts: DataFrame) -> DataFrame:
    """Every pair folded from its opening stock as a single part."""
    return _in_order(attempts.select(*_ATTEMPT, F.lit(0).cast("bigint").alias("part"), F.col("opening").alias("start"))
                     ).mapInPandas(_fold, _FOLDED_TYPES)


def _settle_parts(attempts: DataFrame, part_rows: int, slot_seconds: int) -> DataFrame:
    """Pairs with many attempts folded in parts, all at the same time."""
    rows = written(in_parts(attempts, part_rows, slot_seconds), "attempts")
    parts = written(part_bounds(rows), "attempt-parts")
    unsettled = parts.where("uncertain and not wide and not calm").select(*_PART, "lo", "hi")
    tables = _in_order(rows.select(*_PART, "quantity", "decided_at", "seq").join(unsettled, _PART)).mapInPandas(
        _tables, f"{_PART_TYPES}, leaves array<bigint>")
    starts = (parts.where("uncertain and not wide").select(*_PART, "lo", "taken").join(tables, _PART, "left")
              .repartition(*STOCK_KEY).sortWithinPartitions(*_PART)
              .mapInPandas(_true_starts, f"{_PART_TYPES}, start bigint"))
    starts = written(parts.join(starts, _PART, "left").select(
        *_PART, F.when(F.col("wide"), 0).otherwise(F.col("part")).alias("run"), (F.col("calm") & ~F.col("wide")).alias("calm"),
        F.when(F.col("wide"), F.col("opening")).otherwise(F.coalesce("start", "lo")).alias("start")), "attempt-starts")

    calm = rows.join(starts.where("calm"), _PART).select(
        *_ATTEMPT, (~F.col("hopeless")).alias("fulfilled"), (F.col("start") - F.col("local")).alias("remaining"))
    folded = _in_order(rows.select(*_ATTEMPT, "part").join(starts.where("not calm"), _PART)
                       .drop("part").withColumnRenamed("run", "part")).mapInPandas(
        _fold, _FOLDED_TYPES)
    return calm.unionByName(folded)


def stock_movements(settled: DataFrame, stock: DataFrame) -> DataFrame:
    """Closing stock per stock row with the counts that explain the change."""
    key = list(STOCK_KEY)
    moves = settled.where(F.col("outcome").isin(FULFILLED, INSUFFICIENT)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == FULFILLED, True)).alias("fulfilled"),
        F.count(F.when(F.col("outcome") == INSUFFICIENT, True)).alias("cancelled"),
        F.coalesce(F.sum(F.when(F.col("outcome") == FULFILLED, F.col("quantity"))), F.lit(0))
        .alias("fulfilled_units"))
    out = stock.select(*key, F.col("quantity").alias("opening")).join(moves, key, "left")
    return out.select(
        *key, "opening",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("attempts", "fulfilled", "cancelled", "fulfilled_units")],
    ).withColumn("quantity", F.col("opening") - F.col("fulfilled_units"))


# DuckDB statement of settlement, as WITH-clause entries that follow the
# decoding entries: ``dec`` (one row per decision seq), ``att`` (decisions on
# valid orders), ``fold`` (the ordered fold per pair, one recursion step per
# attempt) and ``settled`` (every decision with state, outcome and remaining).
SETTLED_SQL = r"""
dec AS (SELECT seq, any_value(order_id) AS order_id, any_value(state) AS state,
               any_value(decided_at) AS decided_at FROM decision GROUP BY seq),
att AS (SELECT d.seq, d.order_id, o.id_product, o.id_store, o.quantity, d.state, d.decided_at
        FROM dec d JOIN orders o ON o.id = d.order_id),
ap AS (SELECT a.*, s.quantity AS opening,
              row_number() OVER (PARTITION BY a.id_product, a.id_store ORDER BY a.decided_at, a.seq) AS rn
       FROM att a JOIN stock s ON s.id_product = a.id_product AND s.id_store = a.id_store
       WHERE a.state = 'Aprovado'),
fold(id_product, id_store, rn, seq, ok, remaining) AS (
  SELECT DISTINCT id_product, id_store, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), opening FROM ap
  UNION ALL
  SELECT ap.id_product, ap.id_store, ap.rn, ap.seq, f.remaining >= ap.quantity,
         CASE WHEN f.remaining >= ap.quantity THEN f.remaining - ap.quantity ELSE f.remaining END
  FROM fold f JOIN ap ON ap.id_product = f.id_product AND ap.id_store = f.id_store AND ap.rn = f.rn + 1),
settled AS (
  SELECT a.seq, a.order_id, a.id_product, a.id_store, a.quantity, a.decided_at,
         CASE WHEN f.ok THEN 'Aprovado' ELSE 'Cancelado' END AS state,
         CASE WHEN f.ok THEN 'fulfilled' ELSE 'insufficient_stock' END AS outcome, f.remaining
  FROM fold f JOIN att a ON a.seq = f.seq WHERE f.rn > 0
  UNION ALL
  SELECT a.seq, a.order_id, a.id_product, a.id_store, a.quantity, a.decided_at, a.state, 'no_stock_row', NULL
  FROM att a WHERE a.state = 'Aprovado'
    AND NOT EXISTS (SELECT 1 FROM stock s WHERE s.id_product = a.id_product AND s.id_store = a.id_store)
  UNION ALL
  SELECT a.seq, a.order_id, a.id_product, a.id_store, a.quantity, a.decided_at, a.state, 'skipped', NULL
  FROM att a WHERE a.state IS DISTINCT FROM 'Aprovado'),
closing AS (
  SELECT s.id_product, s.id_store, s.quantity AS opening,
         coalesce(m.attempts, 0) AS attempts, coalesce(m.fulfilled, 0) AS fulfilled,
         coalesce(m.cancelled, 0) AS cancelled, coalesce(m.fulfilled_units, 0) AS fulfilled_units,
         s.quantity - coalesce(m.fulfilled_units, 0) AS quantity
  FROM stock s LEFT JOIN (
    SELECT id_product, id_store, count(*) AS attempts,
           count(*) FILTER (WHERE outcome = 'fulfilled') AS fulfilled,
           count(*) FILTER (WHERE outcome = 'insufficient_stock') AS cancelled,
           sum(quantity) FILTER (WHERE outcome = 'fulfilled') AS fulfilled_units
    FROM settled WHERE outcome IN ('fulfilled', 'insufficient_stock') GROUP BY id_product, id_store) m
  USING (id_product, id_store))
"""

"""Column expressions that price an order.

    price = unit_price * quantity + ((weight * quantity) * weight_fee) * hops

All in doubles, in exactly this order of operations (regrouping the fee's
factors changes the last bits of many results).  Nulls propagate; a missing
path is an infinite hop count, so an unreachable store quotes +Infinity, and
zero times infinity gives NaN, as IEEE arithmetic says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def hops_or_infinity(hops: Column | str) -> Column:
    """A hop count as a double, +Infinity when there is no path (null hops)."""
    return F.coalesce(_c(hops).cast("double"), F.lit(INFINITY))


def base_price(unit_price: Column | str, quantity: Column | str) -> Column:
    """Price of the goods: unit price times quantity."""
    return _c(unit_price).cast("double") * _c(quantity).cast("double")


def delivery_fee(weight: Column | str, quantity: Column | str, weight_fee: Column | str,
                 hops: Column | str) -> Column:
    """Delivery fee: ((weight * quantity) * weight_fee) * hops."""
    return ((_c(weight).cast("double") * _c(quantity).cast("double")) * _c(weight_fee).cast("double")) \
        * _c(hops).cast("double")


def quote_price(unit_price, quantity, weight, weight_fee, hops) -> Column:
    """Goods price plus delivery fee."""
    return base_price(unit_price, quantity) + delivery_fee(weight, quantity, weight_fee, hops)


def is_finite(x: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = _c(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INFINITY))

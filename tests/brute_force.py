"""Plain Python versions of graph and order rules, to compare jobs with on small tables."""

from __future__ import annotations

from collections import defaultdict, deque

from hopcart.operators.settlement import SETTLED_SQL
from hopcart.plans.quoting import quoting_sql
from tests.oracle import duck_rows


def rows(root: str, sql: str) -> list[dict]:
    columns, found = duck_rows(root, sql)
    return [dict(zip(columns, r, strict=True)) for r in found]


def table(root: str, name: str) -> list[dict]:
    return rows(root, f"SELECT DISTINCT * FROM {name}")


def settled_sql(select: str) -> str:
    """Decoding, hop search, quoting and settlement entries, then ``select``."""
    head = quoting_sql("")
    return head + "," + SETTLED_SQL + select


def stored_links(root: str) -> set[frozenset]:
    """Unordered pairs of different known neighborhoods with a stored link."""
    known = {r["id"] for r in table(root, "neighborhood")}
    ends = [(r["neighborhood1_id"], r["neighborhood2_id"]) for r in table(root, "neighbors")]
    return {frozenset(e) for e in ends if e[0] != e[1] and known.issuperset(e)}


def adjacency(links: set[frozenset]) -> dict[str, list[str]]:
    near = defaultdict(list)
    for a, b in map(tuple, links):
        near[a].append(b)
        near[b].append(a)
    return near


def hops_from(start: str, near: dict[str, list[str]]) -> dict[str, int]:
    """Fewest links from ``start`` to every vertex it reaches."""
    hops, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for other in near[at]:
            if other not in hops:
                hops[other] = hops[at] + 1
                queue.append(other)
    return hops

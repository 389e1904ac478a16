"""The stored hop counts to stores, kept current as links close, reopen or are added."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.operators.graph import landmark_hops, store_landmarks
from hopcart.operators.hop_repair import PAIR, changed_hops
from hopcart.plans.price_history import OPENING, links_on
from hopcart.session import folder_exists, work_dir, written
from hopcart.sources.tables import Tables

_CHANGES = "id string, landmark string, hops_before int, hops_after int, day date"


def _finished(spark: SparkSession, path: str) -> bool:
    return folder_exists(spark, f"{path}/_SUCCESS")


def hops_after_link_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day with link changes, every hop count to a store neighborhood that differs from the day before.

    ``out`` keeps, for the opening and for each day, the links (``links/<day>``) and the hop table
    (``hops/<day>``), and what each day changed (``changes``).  A day starts from the table of the day before and
    repairs only what its links affect.  Its hop table is written last and marks it as finished: a repeated run
    passes over finished days, and does a day that stopped halfway again.  A change entered late, for a
    day that is finished, takes effect on the next day that is not.
    """
    t = Tables(spark, root)
    out = out or work_dir(spark, "hop-history")
    # as long as the calendar at most
    days = [OPENING, *sorted(r["valid_from"] for r in t.link_change.select("valid_from").distinct().collect())]
    open_days = [day for day in days if not _finished(spark, f"{out}/hops/{day}")]
    if open_days:
        usable = written(links_on(open_days, t.neighborhood, t.neighbors, t.link_change), "usable-links")
    previous: dt.date | None = None
    for day in days:
        if day in open_days:
            usable.where(F.col("day") == F.lit(day)).select("src", "dst").write.mode("overwrite").parquet(f"{out}/links/{day}")
            links = spark.read.parquet(f"{out}/links/{day}")
            if previous is None:
                hops = landmark_hops(links, store_landmarks(t.store, t.neighborhood))
            else:
                stored = spark.read.parquet(f"{out}/hops/{previous}")
                changed_hops(stored, spark.read.parquet(f"{out}/links/{previous}"), links).write.mode("overwrite").parquet(
                    f"{out}/changes/day={day}")
                changed = spark.read.parquet(f"{out}/changes/day={day}")
                hops = stored.join(changed, PAIR, "left_anti").unionByName(
                    changed.where("hops_after is not null").select(*PAIR, F.col("hops_after").alias("hops")))
            hops.write.mode("overwrite").parquet(f"{out}/hops/{day}")
        previous = day
    if len(days) == 1:
        return spark.createDataFrame([], _CHANGES).select("day", *PAIR, "hops_before", "hops_after")
    return spark.read.schema(_CHANGES).parquet(f"{out}/changes").select("day", *PAIR, "hops_before", "hops_after")

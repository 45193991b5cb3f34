"""Reports over the dated complexes tables that earlier runs published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.text import ustrip
from estatelens.sources import tables as S


def linked_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows that name a complex, with its stripped ``link``."""
    return snapshots.withColumn("link", ustrip(F.col("Ssylka"))).where("link <> ''")


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """``region, dates``: the dates of each region's snapshots, first to last."""
    return snapshots.groupBy("region").agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))


def complex_snapshot_diff(
    spark: SparkSession, base_dir: str, old_date: dt.date | None = None, new_date: dt.date | None = None
) -> DataFrame:
    """Complexes that are new, dropped or of another sales status between two snapshots of a region.

    The dates default to each region's last two snapshots. A region without
    both snapshots gives no rows. Of repeated links the row read last counts.
    """
    snapshots = S.complex_snapshots(spark, base_dir)
    old = F.lit(old_date) if old_date else F.try_element_at("dates", F.lit(-2))
    new = F.lit(new_date) if new_date else F.try_element_at("dates", F.lit(-1))
    days = snapshot_dates(snapshots).select("region", "dates", old.alias("old_day"), new.alias("new_day"))
    days = days.where("array_contains(dates, old_day) and array_contains(dates, new_day)").drop("dates")

    def last_row(day: str) -> Column:
        row = F.struct(F.col("Naimenovanie_kompleksa").alias("name"), F.col("Status_prodaj").alias("status"))
        return F.max_by(row, F.when(F.col("snapshot_date") == F.col(day), F.col("row_id")))

    both = linked_rows(snapshots).join(days, "region").groupBy("region", "link").agg(
        last_row("old_day").alias("old"), last_row("new_day").alias("new")
    )
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "new")
        .when(F.col("new").isNull() & F.col("old").isNotNull(), "dropped")
        .when(~F.col("old.status").eqNullSafe(F.col("new.status")), "status")
    )
    return both.withColumn("change", change).where("change is not null").select(
        "region",
        "link",
        F.when(F.col("new").isNull(), F.col("old.name")).otherwise(F.col("new.name")).alias("name"),
        "change",
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
    )


def complex_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sales status and list flags each complex held from when to when.

    One row per longest run of consecutive snapshots of the region that hold
    the complex in one state; ``valid_to`` is the date of the snapshot after it.
    """
    snapshots = S.complex_snapshots(spark, base_dir)
    numbered = snapshot_dates(snapshots).select("region", "dates", F.posexplode("dates").alias("n", "snapshot_date"))
    numbered = numbered.select("region", "n", "snapshot_date", F.get("dates", F.col("n") + 1).alias("next_date"))
    state = F.struct(
        F.col("Status_prodaj").alias("status"), F.col("V_belom_spiske").alias("white"), F.col("V_cernom_spiske").alias("black")
    )
    states = linked_rows(snapshots).groupBy("region", "link", "snapshot_date").agg(F.max_by(state, "row_id").alias("state"))
    in_order = Window.partitionBy("region", "link").orderBy("n")
    goes_on = (F.lag("n").over(in_order) == F.col("n") - 1) & F.lag("state").over(in_order).eqNullSafe(F.col("state"))
    runs = (
        states.join(numbered, ["region", "snapshot_date"])
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(in_order))
    )
    return runs.groupBy("region", "link", "run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_date", "n").alias("valid_to"),
        F.max_by("state", "n").alias("state"),
        F.count("*").alias("snapshots"),
    ).select("region", "link", "valid_from", "valid_to", "state.status", "state.white", "state.black", "snapshots")


# Reference SQL (DuckDB): the row of each link that counts in each snapshot.
_LAST_ROWS_CTE = r"""
counted AS (
    SELECT region, snapshot_date, regexp_replace(Ssylka, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS link,
        Naimenovanie_kompleksa AS name, Status_prodaj AS status, V_belom_spiske AS white, V_cernom_spiske AS black
    FROM complex_snapshots WHERE link <> ''
    QUALIFY row_number() OVER (PARTITION BY region, snapshot_date, link ORDER BY row_id DESC) = 1
),
days AS (
    SELECT region, snapshot_date, row_number() OVER w AS n, count(*) OVER (PARTITION BY region) - n AS newer,
        lead(snapshot_date) OVER w AS next_date
    FROM (SELECT DISTINCT region, snapshot_date FROM complex_snapshots)
    WINDOW w AS (PARTITION BY region ORDER BY snapshot_date)
)
"""

COMPLEX_SNAPSHOT_DIFF_SQL = f"""
WITH {_LAST_ROWS_CTE},
pairs AS (SELECT region FROM days WHERE newer = 1),
old AS (SELECT c.* FROM counted c JOIN days USING (region, snapshot_date) SEMI JOIN pairs USING (region) WHERE newer = 1),
new AS (SELECT c.* FROM counted c JOIN days USING (region, snapshot_date) SEMI JOIN pairs USING (region) WHERE newer = 0)
SELECT region, link, CASE WHEN new.link IS NULL THEN old.name ELSE new.name END AS name,
    CASE WHEN old.link IS NULL THEN 'new' WHEN new.link IS NULL THEN 'dropped' ELSE 'status' END AS change,
    old.status AS old_status, new.status AS new_status
FROM old FULL JOIN new USING (region, link)
WHERE old.link IS NULL OR new.link IS NULL OR old.status IS DISTINCT FROM new.status
"""

COMPLEX_STATUS_HISTORY_SQL = f"""
WITH {_LAST_ROWS_CTE},
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY region, link, status, white, black ORDER BY n) AS run
    FROM counted JOIN days USING (region, snapshot_date)
)
SELECT region, link, min(snapshot_date) AS valid_from,
    CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS valid_to,
    status, white, black, count(*) AS snapshots
FROM runs GROUP BY region, link, status, white, black, run
"""

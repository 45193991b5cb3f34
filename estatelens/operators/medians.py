"""Exact medians of a changing set of numbers, from what each day adds and removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers that are counted together at first.
WIDTH = 4096


def _find(changes: DataFrame, asked: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add to ``asked (keys, day_no, rank)`` the ``value`` at that rank, and the rank among its equals.

    ``changes (keys, value, day_no, days, change)`` add up over the days. A count holds
    from its day until the next change, so there is a row for each day and value, not
    for each number counted.
    """
    over = Window.partitionBy(*keys, value).orderBy("day_no")
    standing = (
        changes.groupBy(*keys, value, "day_no").agg(F.sum("change").alias("change"), F.max("days").alias("days"))
        .withColumn("n", F.sum("change").over(over))
        .withColumn("until", F.coalesce(F.lead("day_no").over(over) - 1, F.col("days")))
        .where("n > 0")
        .select(*keys, value, "n", F.explode(F.sequence("day_no", "until")).alias("day_no"))
    )
    upto = F.sum("n").over(Window.partitionBy(*keys, "day_no").orderBy(value))
    ranked = standing.withColumn("upto", upto)
    found = asked.join(ranked, [*keys, "day_no"]).where("rank <= upto and rank > upto - n")
    return found.withColumn("rank", F.col("rank") - F.col("upto") + F.col("n")).drop("upto", "n")


def medians_by_day(changes: DataFrame, totals: DataFrame) -> DataFrame:
    """``region, day_no, median`` of all numbers present at the end of each day.

    ``changes (region, day_no, value, change)`` say how often each whole number comes
    or goes on a day. ``totals (region, day_no, days, n)`` has the days of each region,
    counted from 1 to ``days``, and how many numbers there are. The middle is found among
    ranges of numbers first and then within its range. An even total has the mean of
    the two in the middle; days without numbers are left out.
    """
    days = totals.groupBy("region").agg(F.max("days").alias("days"))
    changes = changes.join(days, "region").withColumn("span", F.floor(F.col("value") / WIDTH)).checkpoint()
    middle = F.explode(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))
    asked = totals.where("n > 0").select("region", "day_no", middle.alias("rank"))
    spans = _find(changes, asked, ["region"], "span").checkpoint()
    within = changes.join(spans.select("region", "span").distinct(), ["region", "span"], "left_semi")
    return _find(within, spans, ["region", "span"], "value").groupBy("region", "day_no").agg(F.avg("value").alias("median"))

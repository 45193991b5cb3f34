"""Row numbers in groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 1 without gaps, in a total ``order``.

    Rows are dealt to tasks by ranges of group and order, so a large group is sorted
    by several. Each task numbers its own part, from where the parts before it end.
    """
    rows = df.repartitionByRange(F.col(group), *order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = rows.groupBy(group, "part").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) + F.col("earlier")
    return rows.join(parts, [group, "part"]).withColumn(name, place).drop("part", "earlier")

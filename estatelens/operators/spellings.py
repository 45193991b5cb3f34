"""Spellings of one label: texts that differ by letter case, white space or one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import UNICODE_SPACE, ustrip
from estatelens.operators.groups import linked_groups


def comparable(label: Column) -> Column:
    """Lower case, each run of white space as one space, ends stripped."""
    return ustrip(F.regexp_replace(F.lower(label), f"{UNICODE_SPACE}+", " "))


def one_edit_apart(texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct ``texts (text)`` one inserted, deleted or replaced character apart.

    Every text is filed under what is left of it without each of its characters. Texts
    filed alike by the same position differ in that character only; a text that is
    itself what is left of others is one character shorter than they are. Each file
    links its texts to one of them, so no pairs are compared.
    """
    places = F.when(F.length("text") > 0, F.sequence(F.lit(1), F.length("text"))).otherwise(F.array().cast("array<int>"))
    left = F.transform(places, lambda i: F.struct(i.alias("at"), F.concat(F.substring(F.col("text"), F.lit(1), i - 1), F.substring(F.col("text"), i + 1, F.length("text"))).alias("rest")))
    without = texts.select("text", F.explode(left).alias("x")).select("text", "x.*")
    whole = texts.select("text", F.lit(0).alias("at"), F.col("text").alias("rest"))
    files = without.unionByName(without.withColumn("at", F.lit(0)).distinct()).unionByName(whole)
    hub = F.when(F.col("at") == 0, F.max(F.when(F.col("text") == F.col("rest"), F.col("text")))).otherwise(F.min("text"))
    hubs = files.groupBy("at", "rest").agg(hub.alias("b"), F.count("*").alias("n")).where("n > 1 and b is not null")
    return files.join(hubs, ["at", "rest"]).select(F.col("text").alias("a"), "b").where("a <> b").distinct()


def canonical_labels(labels: DataFrame) -> DataFrame:
    """Add ``canonical`` to distinct ``labels (label, pages)``: the label on most pages of those spelt alike.

    Labels joined by a chain of single edits are one group, however long the chain. Of
    equally frequent ones the first by code point is taken.
    """
    labels = labels.withColumn("text", comparable(F.col("label"))).checkpoint()
    groups = linked_groups(one_edit_apart(labels.select("text").distinct()))
    placed = labels.join(groups.withColumnRenamed("node", "text"), "text", "left").withColumn("group", F.coalesce("group", "text"))
    best = placed.groupBy("group").agg(F.min(F.struct(-F.col("pages"), F.col("label"))).getField("label").alias("canonical"))
    return placed.join(best, "group").select("label", "pages", "canonical")

"""Row numbers over several tasks equal those of one sort, on made-up rows."""

import random

from pyspark.sql import functions as F

from estatelens.operators.ranking import numbered


def test_numbers_of_large_and_small_groups(spark):
    rng = random.Random(2)
    rows = [("large" if i % 50 else f"small{i}", rng.choice([None, rng.randrange(20)]), f"u{i:04}") for i in range(3000)]
    df = spark.createDataFrame(rows, "region string, age int, url string").repartition(8)
    got = numbered(df, "region", [F.col("age").asc_nulls_first(), F.col("url").asc()], "place")
    want = {}
    for region, age, url in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2])):
        want[url] = 1 if not want or region != last else want[before] + 1
        last, before = region, url
    assert {r.url: r.place for r in got.collect()} == want

"""Jobs without reference SQL, checked against brute force, exact counts or
held-out accuracy on the test tables."""

import math
import os
from collections import deque

from pyspark.sql import functions as F

from estatelens.operators import listings as L
from estatelens.operators import pages as P
from estatelens.plans import analytics as PA
from estatelens.plans import flats as PF
from estatelens.plans import listings as PL
from estatelens.sources import tables as S


def test_price_model_beats_region_median_on_held_out(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    feats = PA.flat_features(S.fetched_pages(spark, base), S.site_regions(spark, base))
    priced = feats.where(F.col("per_m2").isNotNull()).cache()
    train, test = priced.randomSplit([0.8, 0.2], seed=11)
    model = PA.fit_price_model(train)
    pred = model.transform(test).select("region", "per_m2", "prediction")
    medians = train.groupBy("region").agg(F.percentile("per_m2", 0.5).alias("med"))
    scored = pred.join(medians, "region", "left").select(
        F.avg(F.abs(F.col("prediction") - F.col("per_m2"))).alias("model_mae"),
        F.avg(F.abs(F.col("med") - F.col("per_m2"))).alias("median_mae"),
    ).first()
    assert scored["model_mae"] < scored["median_mae"]


def test_discover_matches_breadth_first_search(spark, sf001):
    fetched, regions = S.fetched_pages(spark, sf001), S.site_regions(spark, sf001)
    got = {(r["region"], r["page_num"]): (r["depth"], r["fetched"]) for r in PL.discover_complex_listing_pages(spark, sf001).collect()}
    edges = {}
    for r in L.pager_values(fetched, regions).collect():
        edges[(r["region"], r["page_num"])] = set(r["pager"])
    ok = {r["url"] for r in P.successful(fetched).select("url").distinct().collect()}
    roots = {r["region"]: r["root_url"] for r in regions.where("lists_complexes").collect()}
    expect = {}
    for region, root in roots.items():
        seen = {1: 0}
        queue = deque([1])
        while queue:
            n = queue.popleft()
            for m in sorted(edges.get((region, n), ())):
                if m not in seen:
                    seen[m] = seen[n] + 1
                    queue.append(m)
        for n, dpt in seen.items():
            expect[(region, n)] = (dpt, f"{root}/buildings/?Building_page={n}" in ok)
    assert got == expect


def test_approximate_aggregates_within_promised_error(spark, sf001):
    fetched, regions = S.fetched_pages(spark, sf001), S.site_regions(spark, sf001)
    est = {r["region"]: r["est_flats"] for r in PF.approx_distinct_flats_by_region(spark, sf001).collect()}
    ok = P.successful(fetched).where(F.col("url").contains("/flats/"))
    exact = {
        r["region"]: r["n"]
        for r in P.with_region(ok, regions).where(F.col("region").isNotNull())
        .groupBy("region").agg(F.count_distinct("url").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for region, n in exact.items():
        assert abs(est[region] - n) <= 0.03 * n

    quant = {r["region"]: r for r in PF.approx_price_per_m2_quantiles(spark, sf001).collect()}
    values = {}
    for r in PF._flats_with_region(fetched, regions).select("region", PF._per_m2(F.col("main")).alias("v")).collect():
        if r["v"] is not None:
            values.setdefault(r["region"], []).append(r["v"])
    for region, vs in values.items():
        vs.sort()
        q = quant[region]
        assert q["flats"] == len(vs)
        for col, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == q[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * len(vs) + 1e-9

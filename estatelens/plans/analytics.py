"""Analytical jobs over current flat pages: near-duplicate descriptions and
a price-per-m² model for flats priced on request."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import leading_int, money
from estatelens.operators import cleaning as CL
from estatelens.operators import flats as FL
from estatelens.operators import pages as P
from estatelens.operators.similarity import near_duplicate_pairs
from estatelens.plans import flats as PF
from estatelens.session import ensure_checkpoint_dir
from estatelens.sources import tables as S

NEAR_COPY_THRESHOLD = 0.9


def near_duplicate_flat_descriptions(
    spark: SparkSession, base_dir: str, threshold: float = NEAR_COPY_THRESHOLD
) -> DataFrame:
    """Pairs of flat pages whose descriptions are near copies (Jaccard of
    word 3-gram sets >= ``threshold``), with the exact similarity."""
    ensure_checkpoint_dir(spark)
    d = FL.flat_details(S.fetched_pages(spark, base_dir)).where(F.col("description").isNotNull())
    docs = d.select("url", F.array_join("description", " ").alias("text"))
    pairs = near_duplicate_pairs(docs, "url", "text", threshold)
    return pairs.select(F.col("id_a").alias("url_a"), F.col("id_b").alias("url_b"), "similarity")


# Labels of the flat attributes the price model reads.
AREA = "main_Площадь"
FLOOR = "main_Этаж"
FINISH = "main_Отделка"
CATEGORICAL = ["region", "rooms", "finish"]
NUMERIC = ["area", "floor", "floors", "deadline_year", "metro_minutes"]


def flat_features(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Model features and the asking price per m² (NULL when on request) of
    every current flat page."""
    d = P.with_region(FL.flat_details(fetched).select("url", "main"), regions)
    m = F.col("main")

    def first_item(key):
        return F.try_element_at(m[key], F.lit(1))

    floor_text = F.array_join(m[FLOOR], " ")
    metro = CL.split_metro(m[CL.METRO])
    return d.select(
        "url",
        F.coalesce("region", F.lit("")).alias("region"),
        F.coalesce(F.array_join(m[CL.ROOMS], ", "), F.lit("")).alias("rooms"),
        F.coalesce(F.array_join(m[FINISH], ", "), F.lit("")).alias("finish"),
        F.regexp_replace(F.regexp_extract(F.array_join(m[AREA], " "), r"([0-9]+(?:[.,][0-9]+)?)", 1), ",", ".")
        .try_cast("double")
        .alias("area"),
        F.regexp_extract(floor_text, r"^\s*([0-9]+)", 1).try_cast("double").alias("floor"),
        F.regexp_extract(floor_text, r"из\s*([0-9]+)", 1).try_cast("double").alias("floors"),
        F.regexp_extract(first_item(CL.DEADLINE), r"([0-9]{4})", 1).try_cast("double").alias("deadline_year"),
        leading_int(metro["time"]).cast("double").alias("metro_minutes"),
        money(CL.split_price(m[CL.PRICE])["per_m2"]).cast("double").alias("per_m2"),
    )


def price_model(numeric: list[str], bins: int) -> Pipeline:
    """Categoricals indexed, missing numbers imputed, gradient-boosted trees."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_ix" for c in CATEGORICAL] + [f"{c}_f" for c in numeric], outputCol="features"
    )
    gbt = GBTRegressor(featuresCol="features", labelCol="per_m2", maxIter=40, maxDepth=5, maxBins=bins, seed=7)
    return Pipeline(stages=[*indexers, *([imputer] if numeric else []), assembler, gbt])


def fit_price_model(features: DataFrame) -> PipelineModel:
    """Learn from the flats with a price; numbers that none of them has are left out."""
    priced = features.where(F.col("per_m2").isNotNull())
    seen = priced.agg(*(F.count(c).alias(c) for c in NUMERIC), *(F.count_distinct(c).alias(c) for c in CATEGORICAL)).first()
    # A tree splits a text attribute only if each value, and one for unseen ones, has a bin.
    bins = max(64, *(seen[c] + 2 for c in CATEGORICAL))
    return price_model([c for c in NUMERIC if seen[c]], bins).fit(priced)


def flat_price_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated price per m² (and total) for flats priced on request, from a
    model learned on the priced flats."""
    ensure_checkpoint_dir(spark)
    feats = flat_features(S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)).checkpoint()
    model = fit_price_model(feats)
    unpriced = feats.where(F.col("per_m2").isNull())
    out = model.transform(unpriced).select(
        "url",
        "region",
        "rooms",
        "area",
        F.round("prediction").cast("bigint").alias("est_per_m2"),
        F.round(F.col("prediction") * F.col("area")).cast("bigint").alias("est_price"),
    )
    return out


# Reference SQL (DuckDB): every pair of current flat descriptions compared
# directly, without prefix filtering. Quadratic, so only for test-sized tables.
NEAR_DUPLICATE_FLAT_DESCRIPTIONS_SQL = f"""
WITH {PF._FLAT_PAGES_CTE},
d AS (
    SELECT url, regexp_extract(html, '<div id="bottom-text">(.*?)</div>', 1, 's') AS body
    FROM latest WHERE contains(html, '<div id="bottom-text">')
),
t AS (
    SELECT url, list_filter(regexp_split_to_array(lower(array_to_string(list_filter(list_transform(
        regexp_extract_all(body, '<p>(.*?)</p>', 1, 's'),
        lambda x: regexp_replace(x, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g')), lambda x: x <> ''), ' ')),
        '[\\s\\x{{a0}}]+'), lambda x: x <> '') AS w
    FROM d
),
s AS (
    SELECT url, list_distinct(list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS sh
    FROM t WHERE len(w) >= 3
),
pairs AS (
    SELECT a.url AS url_a, b.url AS url_b, len(list_intersect(a.sh, b.sh)) AS inter, len(a.sh) AS na, len(b.sh) AS nb
    FROM s a JOIN s b ON a.url < b.url
)
SELECT url_a, url_b, inter / (na + nb - inter) AS similarity FROM pairs WHERE inter / (na + nb - inter) >= {NEAR_COPY_THRESHOLD}
"""

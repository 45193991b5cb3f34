"""Values that must not get lost on the way into tables, on made-up input."""

import datetime as dt

from pyspark.sql import functions as F

from estatelens.operators.batches import is_loadable
from estatelens.operators.reshape import spark_type_of, unique_names, variant_leaf_paths, variant_path_expr
from estatelens.plans.analytics import CATEGORICAL, NUMERIC, fit_price_model
from estatelens.plans.batches import flatten_complex_frame
from estatelens.plans.flats import build_flats_frame
from estatelens.session import scratch_path
from estatelens.sources.tables import allow_repeated_keys
from estatelens.streaming.fetch_log import FETCH_SCHEMA, run_fetch_status_by_hour

REGIONS = "region string, root_url string, city string, lists_complexes boolean"
REGION = [("R", "http://r.example", "Г", True)]


def test_deep_records_and_keys_with_apostrophes(spark):
    deep = '{"a":{"b":{"c":{"d":{"e":{"f":{"g":{"h":"deep"}}}}}}},"O\'Hara":"kept"}'
    records = spark.createDataFrame([(deep,)], "j string").select(F.parse_json("j").alias("v"))
    leaves = {r["key"]: r for r in variant_leaf_paths(records, "v").collect()}
    assert set(leaves) == {"a.b.c.d.e.f.g.h", "O'Hara"}
    values = [variant_path_expr(F.col("v"), list(r["path"]), spark_type_of(r["vtype"])) for r in leaves.values()]
    assert set(records.select(*values).first()) == {"deep", "kept"}


def test_dotted_key_beside_nested_path(spark):
    records = spark.createDataFrame([('{"a.b":"dotted","a":{"b":"nested"}}',)], "j string").select(F.lit("077").alias("region"), F.parse_json("j").alias("rec_variant"))
    flat = flatten_complex_frame(records, ["region"], ("Метро",))
    assert flat.columns == ["region", "a_b", "a_b_2", "Metro"]
    assert tuple(flat.first()) == ("077", "nested", "dotted", None)


def test_repeated_key_keeps_the_file(spark):
    allow_repeated_keys(spark)
    assert spark.createDataFrame([('[{"a":"1","a":"2"}]',)], "c string").select(is_loadable(F.col("c"))).first()[0]


def test_names_pass_over_those_in_use():
    assert unique_names(["A", "a", "a_2"]) == {"A": "A", "a": "a_3", "a_2": "a_2"}


def test_late_fetches_count(spark):
    source, table, checkpoint = (scratch_path(spark, n) for n in ("log", "status", "progress"))
    regions = spark.createDataFrame(REGION, REGIONS)
    for run, day in enumerate((28, 28, 1)):
        at = dt.datetime(2027, 1, day, tzinfo=dt.timezone.utc)
        rows = [(run, "http://r.example/x/", at, 200, None), (0, "http://r.example/x/", dt.datetime(2027, 1, 28, tzinfo=dt.timezone.utc), 200, None)]
        spark.createDataFrame(rows, FETCH_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        got = run_fetch_status_by_hour(spark, source, regions, table, checkpoint)
    assert sorted(r.fetches for r in got.collect()) == [1, 2]


def test_flats_table_has_all_columns_without_metro_and_address(spark):
    at = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    pages = [
        ("/new-flats/", '<span class="count">1</span><span class="count">1</span>'),
        ("/new-flats/?page=0", '<a class="title bind-click" href="/flats/1/">f</a>'),
        ("/flats/1/", '<div id="info-about"><div class="name">Этаж</div><div class="value">2</div></div>'),
    ]
    rows = [(i, "http://r.example" + u, at, 200, h) for i, (u, h) in enumerate(pages)]
    table = build_flats_frame(spark.createDataFrame(rows, FETCH_SCHEMA), spark.createDataFrame(REGION, REGIONS))
    wanted = """main_Adres main_Metro_stancia main_Metro_vrema main_Metro_dop main_Cena_vsego main_Cena_metr
        main_Srok_sdaci_tekusij main_Srok_sdaci_perenos main_Srok_sdaci_izmenenia desc_Opisanie_kvartiry errors"""
    assert set(wanted.split()) <= set(table.columns)
    row = table.first()
    assert (row.main_Etaj, row.main_Adres, row.main_Metro_stancia, row.errors) == ("2", None, "", ["bottom-text"])


def test_price_model_with_many_finishes_and_a_missing_number(spark):
    columns = [F.lit("x").alias(c) for c in CATEGORICAL if c != "finish"] + [F.concat(F.lit("f"), F.col("id") % 90).alias("finish")]
    numbers = [(F.lit(None) if c == "metro_minutes" else F.col("id") % 7).cast("double").alias(c) for c in NUMERIC]
    priced = F.when(F.col("id") % 5 > 0, F.col("id") % 7 * 1000.0).alias("per_m2")
    flats = spark.range(400).select(*columns, *numbers, priced)
    left = fit_price_model(flats).transform(flats.where("per_m2 is null"))
    assert left.where("prediction is not null").count() == 80

"""Finishing stopped loads and publishing tables, with batches and pages made up for the test."""

from pyspark.sql import functions as F

from estatelens.plans import exports, loads
from estatelens.session import scratch_path
from estatelens.sinks import tables as ST
from estatelens.sinks.batches import page_batches, read_batches, write_batches
from estatelens.sinks.page_folder import read_pages, write_pages


def contents(spark, folder):
    return {(r.region, r.page_num): r.content.strip() for r in read_pages(spark, folder).collect()}


def test_finish_keeps_landed_and_replaces_torn_pages(spark):
    folder = scratch_path(spark, "load")
    landed = [("077", 0, '[{"a":"x"}]'), ("077", 1, '[{"a":"to'), ("077", 2, "[]"), ("St. P/1", 0, '{"no":"list"}'), ("077", 9, '[ {"b": "outside the plan"} ]')]
    write_pages(spark.createDataFrame(landed, "region string, page_num long, content string"), folder)
    plan = spark.createDataFrame([("077", n) for n in range(4)] + [("St. P/1", 0)], "region string, page_num long")
    records = spark.createDataFrame(
        [("077", n, pos, {"new": [f"é{n}-{pos}"]}) for n in range(3) for pos in (1, 0)], "region string, page_num long, pos int, record map<string,array<string>>"
    )
    before = contents(spark, folder)
    kept = loads.finish_load(folder, plan, records, ascii_only=True)
    assert {tuple(r) for r in kept.collect()} == {("077", 0), ("077", 2), ("077", 9)}
    want = {k: before[k] for k in (("077", 0), ("077", 2), ("077", 9))} | {("077", 3): "[]", ("St. P/1", 0): "[]"}
    want["077", 1] = '[{"new":["\\u00E91-0"]},{"new":["\\u00E91-1"]}]'
    assert contents(spark, folder) == want
    # A second run finds nothing to do.
    assert loads.finish_load(folder, plan, records, ascii_only=True).count() == len(want)
    assert contents(spark, folder) == want


def test_many_pages_make_few_files(spark):
    folder = scratch_path(spark, "many")
    pages = spark.range(300).select(F.lit("077").alias("region"), F.col("id").alias("page_num"), F.lit("[]").alias("content"))
    write_pages(pages, folder)
    write_pages(pages.where("page_num < 2").withColumn("content", F.lit('[{"a":"x"}]')), folder)
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).count() <= 2 * pages.rdd.getNumPartitions()
    assert contents(spark, folder) == {("077", n): '[{"a":"x"}]' if n < 2 else "[]" for n in range(300)}


def test_finishing_twice_changes_only_the_source(spark, sf001):
    for finish, load_files in ((loads.finish_flats_load, "flat"), (loads.finish_complexes_load, "complex")):
        folder = scratch_path(spark, load_files)
        files = loads.S.flat_batch_files if load_files == "flat" else loads.S.complex_batch_files
        loads.land_batches(files(spark, sf001), loads.B.FLAT_PATH if load_files == "flat" else loads.B.COMPLEX_PATH, folder)
        # The folder changes below, so the first result is kept.
        first = [r.asDict(recursive=True) for r in finish(spark, sf001, folder).collect()]
        second = [r.asDict(recursive=True) for r in finish(spark, sf001, folder).collect()]
        assert {r.pop("source") for r in first} == {"landed", "added"} and {r.pop("source") for r in second} == {"landed"}
        assert sorted(map(repr, first)) == sorted(map(repr, second))


def test_region_of_digits_stays_text(spark):
    folder = scratch_path(spark, "digits")
    plan = spark.createDataFrame([("077", 1)], "region string, page_num long")
    records = spark.createDataFrame([("077", 1, 0, "x")], "region string, page_num long, pos int, record string")
    for _ in range(2):
        write_batches(page_batches(plan, records, "record"), folder, ascii_only=True)
        assert [tuple(r) for r in read_batches(spark, folder, "string").collect()] == [("077", 1, ["x"])]


def test_published_table_is_replaced_whole_and_others_stay(spark):
    place = scratch_path(spark, "catalog")
    rows = lambda n, name: spark.range(n).select(F.col("id").alias(name))
    for table, df in (("one", rows(3, "a")), ("two", rows(2, "b")), ("one", rows(1, "c"))):
        assert ST.save_catalog_table(df, "made_up_db", table, place) == f"made_up_db.{table}"
    assert (ST.read_catalog_table(spark, "made_up_db", "one").columns, ST.read_catalog_table(spark, "made_up_db", "two").count()) == (["c"], 2)


def test_publishing_twice_gives_the_same_rows(spark, sf001):
    first = exports.publish_catalog_tables(spark, sf001, "published", "x").collect()
    assert sorted(first) == sorted(exports.publish_catalog_tables(spark, sf001, "published", "x").collect())
    assert {r.table_name for r in first} == {"published.data_flats_x", "published.data_jk_x"}
    assert {t.name for t in spark.catalog.listTables("published")} == {"data_flats_x", "data_jk_x"}

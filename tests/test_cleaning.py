"""Cleaning, splitting and naming rules on small made-up records."""

from pyspark.sql import functions as F

from estatelens.functions.text import normalize_ws, safe_name_py, transliterate
from estatelens.operators import cleaning as CL
from estatelens.operators.reshape import unique_name_table, unique_names


def _one(spark, expr, value, type_="array<string>"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_normalize_ws(spark):
    assert _one(spark, normalize_ws, "a \n b", "string") == "a   b"
    assert _one(spark, normalize_ws, "\t2,7\xa0м\r\n", "string") == "2,7 м"
    once = _one(spark, normalize_ws, " x\t\ty ", "string")
    assert _one(spark, normalize_ws, once, "string") == once


def test_clean_list_text(spark):
    assert _one(spark, CL.clean_list_text, ["Green Park", "a\nb [1]"]) == "Green Park, ab 1"
    assert _one(spark, CL.clean_list_text, ["on", "n'a\\b"]) == "on, nab"
    assert _one(spark, CL.clean_list_text, []) == ""
    assert _one(spark, CL.clean_list_text, None) is None


def _split(spark, fn, value):
    df = spark.createDataFrame([(value,)], "v array<string>")
    parts = fn(F.col("v"))
    return tuple(df.select(*[parts[k].alias(k) for k in parts]).collect()[0])


def test_splits(spark):
    assert _split(spark, CL.split_metro, ["Сокол", "10 мин"]) == ("Сокол", "10 мин", "10 мин")
    assert _split(spark, CL.split_metro, ["Сокол"]) == ("Сокол", "", "")
    assert _split(spark, CL.split_metro, None) == ("", "", "")
    assert _split(spark, CL.split_metro, ["A", "5", "x", "пешком"]) == ("A", "5", "пешком")
    assert _split(spark, CL.split_price, ["100\r\n\t(5)"]) == ("100", "5")
    assert _split(spark, CL.split_price, ["100", "(5)"]) == ("100", "5")
    assert _split(spark, CL.split_price, ["по запросу"]) == ("по запросу", "по запросу")
    assert _split(spark, CL.split_price, None) == ("", "")
    assert _split(spark, CL.split_deadline, ["[2019"]) == ("2019", "", "")
    assert _split(spark, CL.split_deadline, ["2019", "x", "2020"]) == ("", "2019", "2020")
    assert _split(spark, CL.split_deadline, None) == ("", "", "")


def test_transliteration_and_names(spark):
    assert _one(spark, transliterate, "Щёлково юг", "string") == "Selkovo_ug"
    assert safe_name_py("main_Площадь, м²") == "main_Plosad___m_"
    assert unique_names(["Цех", "Чех"]) == {"Цех": "Ceh", "Чех": "Ceh_2"}
    keys = spark.createDataFrame(
        [("flat", "Цех"), ("flat", "Чех"), ("flat", "чех"), ("complex", "Чех")], "source string, key string"
    )
    got = {(r["source"], r["key"]): r["column_name"] for r in unique_name_table(keys).collect()}
    assert got == {
        ("flat", "Цех"): "Ceh",
        ("flat", "Чех"): "Ceh_2",
        ("flat", "чех"): "ceh_3",
        ("complex", "Чех"): "Ceh",
    }
    names = list(unique_names(["Цех", "Чех", "чех", "a b", "a_b"]).values())
    assert len({n.lower() for n in names}) == len(names)

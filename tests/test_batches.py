"""Batch-file validation and loading on made-up file rows."""

import datetime as dt

from estatelens.operators import batches as B


def _files(spark, rows):
    base = dt.datetime(2026, 3, 1)
    data = [(p, base + dt.timedelta(hours=h), n if n is not None else len(c.encode()), c) for p, h, n, c in rows]
    return spark.createDataFrame(data, "path string, modified_at timestamp, length bigint, content string")


def test_quarantine_reasons_in_order(spark):
    # Made-up batch files covering each failure.
    files = _files(
        spark,
        [
            ("cache/Moscow/batches_load_0.txt", 0, None, '[{"a": "x"}]'),
            ("cache/Moscow/batches_load_1.txt", 0, None, '[{"a": "x"'),
            ("cache/Moscow/batches_load_2.txt", 0, None, '[{"a": "x"}, 3]'),
            ("cache/Moscow/batch_3.txt", 0, None, "[]"),
            ("cache/Moscow/batches_load_4.txt", 0, 999, "[]"),
            ("cache/Moscow/batch_5.txt", 0, 999, "not json"),
            ("cache/Moscow/batches_load_6.txt", 0, None, '{"a": "x"}'),
        ],
    )
    got = sorted((r["path"], r["reason"]) for r in B.quarantine(files, "flat", B.FLAT_PATH).collect())
    assert got == [
        ("cache/Moscow/batch_3.txt", "bad_path"),
        ("cache/Moscow/batch_5.txt", "unparsable"),
        ("cache/Moscow/batches_load_1.txt", "unparsable"),
        ("cache/Moscow/batches_load_2.txt", "unparsable"),
        ("cache/Moscow/batches_load_4.txt", "length_mismatch"),
        ("cache/Moscow/batches_load_6.txt", "unparsable"),
    ]


def test_latest_version_wins_and_repeats_are_kept(spark):
    rec = '{"main_Метро": ["A", "5 мин"], "main_Цена": "1 (2)", "desc_x": ["[a]"]}'
    files = _files(
        spark,
        [
            ("cache/Moscow/batches_load_0.txt", 0, None, "[" + rec + "]"),
            ("cache/Moscow/batches_load_0.txt", 5, None, "[" + rec + ", " + rec + "]"),
            ("cache/Kaluga/batches_load_3.txt", 1, None, "[]"),
            ("cache/Kaluga/batches_load_4.txt", 1, None, '[{"b": "x"'),
        ],
    )
    rows = sorted((r["region"], r["page_num"], r["idx"]) for r in B.load_flat_batches(files).collect())
    assert rows == [("Moscow", 0, 0), ("Moscow", 0, 1)]
    fields = B.load_flat_batches(files).first()["fields"]
    assert fields == {"main_Метро": ["A", "5 мин"], "main_Цена": ["1 (2)"], "desc_x": ["[a]"]}


def test_complex_records_keep_types_and_key_order(spark):
    rec = (
        '{"Ссылка": "/zhk/1/", "Наименование комплекса": "ЖК", "В белом списке": "", '
        '"Народный рейтинг": {"Агрегированый рейтинг": -0.5, "Максимально возможный агрегированный рейтинг": 5}, '
        '"Застройщик": {"Название": "Строй", "Рейтинг": ""}, "Адрес": {"Адрес": "ул.", "GPS": "1, 2"}}'
    )
    files = _files(spark, [("json/Moscow/page_2.json", 0, None, "[" + rec + "]")])
    r = B.load_complex_batches(files).first()
    assert (r["region"], r["page_num"], r["idx"]) == ("Moscow", 2, 0)
    assert (r["name"], r["link"], r["white"], r["black"]) == ("ЖК", "/zhk/1/", "", None)
    assert (r["people_score"], r["people_max"]) == (-0.5, 5)
    assert (r["builder_name"], r["address"], r["sales_status"]) == ("Строй", "ул.", None)
    assert r["record"].index("Ссылка") < r["record"].index("Наименование")

"""Physical plans: one Python pass per page kind, filters in the scan, no
row-at-a-time Python."""

import pytest

from estatelens.plans import complexes as PC
from estatelens.plans import flats as PF
from estatelens.plans import listings as PL
from estatelens.plans import market as PM


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job,python_stages,pushed",
    [
        (PF.flat_main_fields, 1, "StringContains(url,/flats/)"),
        (PC.aggregate_rating, 1, "StringContains(url,/zhk/)"),
        (PL.extract_flat_links, 1, "StringContains(url,/new-flats/?page=)"),
        (PL.attach_detail_pages, 2, "EqualTo(http_status,200)"),
        (PF.price_changes_between_fetches, 0, None),
        (PM.complex_offers, 1, None),  # complex pages; what it needs of the flat pages is stored by then
    ],
)
def test_python_stages_and_pushdown(spark, sf001, job, python_stages, pushed):
    plan = _plan(job(spark, sf001))
    if python_stages:
        assert plan.count("MapInArrow (") == python_stages
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if pushed:
        assert pushed in plan

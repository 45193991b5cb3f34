"""Persisted page records read back equal to the records computed directly."""

import os
import tempfile

from estatelens.operators import complexes as C
from estatelens.plans.records import COMPLEX_RECORDS, FLAT_RECORDS, write_detail_records
from estatelens.sources import tables as S


def test_records_round_trip(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="records-"), "r")
    tables = write_detail_records(spark, sf001, out)
    direct = C.complex_details(S.fetched_pages(spark, sf001))
    back = tables[COMPLEX_RECORDS]
    assert back.columns == direct.columns
    assert sorted(map(str, back.collect())) == sorted(map(str, direct.collect()))
    assert tables[FLAT_RECORDS].count() == tables[FLAT_RECORDS].select("url").distinct().count()

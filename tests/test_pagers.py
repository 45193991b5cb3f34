"""Search of listing pages along their pagers."""

from estatelens.operators.pagers import reachable_pages


def test_far_pages_of_a_sliding_pager_are_reached(spark):
    # Each page links to the first, its neighbours and, from page 9 on, one far page that
    # shortens the way back; one step at a time this takes thousands of rounds.
    last = 9000
    links = [("A", n, to) for n in range(1, last) for to in (1, n - 1, n + 1) if to > 0] + [("A", 9, 8500), ("B", 1, 2), ("B", 5, 6)]
    found = reachable_pages(
        spark.createDataFrame(links, "region string, page_num bigint, to bigint"),
        spark.createDataFrame([("A", 1), ("B", 1), ("C", 1)], "region string, page_num bigint"),
    )
    far = {n: min(n - 1, 9 + abs(8500 - n)) for n in range(1, last + 1)}
    expected = {("A", n): depth for n, depth in far.items()} | {("B", 1): 0, ("B", 2): 1, ("C", 1): 0}
    assert {(r["region"], r["page_num"]): r["depth"] for r in found.collect()} == expected

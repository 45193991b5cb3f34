"""Which listing pages a crawler reaches by following pagers, and in how many steps.

A sliding pager links a page to its neighbours, so the last page can be thousands of
steps away. Pages are therefore searched in blocks of consecutive numbers: each round
follows all links inside every block, and only steps from one block to another wait for
the next round.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block has 2 ** BLOCK_BITS consecutive page numbers of a region.
BLOCK_BITS = 12

_STEPS = "region string, page_num bigint, depth int, followed boolean"


def _follow_block(key: tuple, links: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
    """Follow the links of a block's pages that are not ``followed`` yet.

    Returns the block's reached pages, all followed now, and the pages of other blocks
    that they link to.
    """
    region, block = key
    depths = dict(zip(pages["page_num"].tolist(), pages["depth"].tolist()))
    queue = [(depths[page], page) for page in pages.loc[~pages["followed"], "page_num"].tolist()]
    targets = defaultdict(list)
    if queue:
        for page, to in zip(links["page_num"].tolist(), links["to"].tolist()):
            targets[page].append(to)
    heapq.heapify(queue)
    while queue:
        depth, page = heapq.heappop(queue)
        if depth > depths[page]:
            continue
        for to in targets[page]:
            if depth + 1 < depths.get(to, depth + 2):
                depths[to] = depth + 1
                if to >> BLOCK_BITS == block:
                    heapq.heappush(queue, (depth + 1, to))
    inside = [page >> BLOCK_BITS == block for page in depths]
    return pd.DataFrame({"region": region, "page_num": list(depths), "depth": list(depths.values()), "followed": inside})


def reachable_pages(links: DataFrame, start: DataFrame) -> DataFrame:
    """Pages reachable from ``start (region, page_num)`` over ``links (region, page_num, to)``.

    Returns ``region, page_num, depth``, the fewest links from a start page to the page.
    """
    block = F.shiftright("page_num", BLOCK_BITS).alias("block")
    links = links.where("page_num is not null").distinct().cache()
    pages = start.distinct().select("*", F.lit(0).alias("depth"), F.lit(False).alias("followed")).checkpoint()
    while not pages.where("not followed").isEmpty():
        steps = links.groupBy("region", block).cogroup(pages.groupBy("region", block)).applyInPandas(_follow_block, _STEPS)
        done = F.min(F.when(F.col("followed"), F.col("depth")))
        # A page is open again if another block offers a shorter way to it.
        pages = steps.groupBy("region", "page_num").agg(
            F.min("depth").alias("depth"), F.coalesce(done <= F.min("depth"), F.lit(False)).alias("followed")
        ).checkpoint()
    links.unpersist()
    return pages.select("region", "page_num", "depth")

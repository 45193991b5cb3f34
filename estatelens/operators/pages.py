"""Page-level operators over the fetch log: current page per URL, region and
page kind.

The fetch log repeats rows (exact copies share a ``page_id``), refetches URLs
and polls one count page constantly, so a single URL can hold a large share of
all rows. Every reduction here is an aggregate keyed by URL with a map-side
partial step, which collapses a hot URL before the shuffle, instead of a
window that would send all of that URL's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import bounded_broadcast


def successful(fetched: DataFrame) -> DataFrame:
    """Fetches that returned a body: HTTP 200 and html not NULL."""
    return fetched.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def latest_pages(fetched: DataFrame, url_filter: Column | None = None) -> DataFrame:
    """Each URL's latest successful fetch: greatest ``fetched_at``, ties to the
    larger ``page_id``. Returns ``url, page_id, fetched_at, html``.

    ``url_filter`` is applied before the reduction so it reaches the scan.
    """
    ok = successful(fetched.select("url", "page_id", "fetched_at", "http_status", "html"))
    if url_filter is not None:
        ok = ok.where(url_filter)
    return (
        ok.groupBy("url")
        .agg(
            F.max_by(
                F.struct("page_id", "fetched_at", "html"),
                F.struct("fetched_at", "page_id"),
            ).alias("p")
        )
        .select("url", "p.page_id", "p.fetched_at", "p.html")
    )


def latest_fetch_per_url(fetched: DataFrame) -> DataFrame:
    """One current page per URL plus ``fetches``, the number of distinct fetch
    ids of the URL over all statuses. URLs without a successful fetch are
    dropped."""
    fetches = fetched.groupBy("url").agg(F.count_distinct("page_id").alias("fetches"))
    # Counting beside the pages would send their bodies through a second shuffle.
    return latest_pages(fetched).join(fetches, "url").select("url", "page_id", "fetched_at", "html", "fetches")


def url_root(url: Column) -> Column:
    """Scheme and host of a URL (everything before the third slash)."""
    return F.substring_index(url, "/", 3)


def with_region(df: DataFrame, regions: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``region`` and ``root_url``: the region whose ``root_url + '/'``
    begins the URL, NULL when none does.

    Root URLs are scheme and host, so the match is an equi-join on the URL's
    scheme and host (broadcast, after a size check) plus the prefix test.
    """
    r = bounded_broadcast(regions.select("region", "root_url"))
    url = F.col(url_col)
    cond = (url_root(url) == r["root_url"]) & url.startswith(F.concat(r["root_url"], F.lit("/")))
    return df.join(r, cond, "left")


_FLAT_LISTING = r"^/new-flats/\?page=([0-9]+)$"
_COMPLEX_LISTING = r"^/buildings/\?Building_page=([0-9]+)$"


def page_kind(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``kind`` and ``page_num`` from the path after the region's root URL.

    Needs ``root_url`` (see :func:`with_region`). Kinds: ``count``,
    ``flat_listing``, ``complex_listing``, ``flat``, ``complex``, ``other``.
    """
    rest = F.when(
        F.col("root_url").isNotNull(),
        F.substring(F.col(url_col), F.length("root_url") + 1, 1 << 30),
    )
    flat_n = F.regexp_extract(rest, _FLAT_LISTING, 1)
    cplx_n = F.regexp_extract(rest, _COMPLEX_LISTING, 1)
    kind = (
        F.when(rest.isNull(), "other")
        .when(rest == "/new-flats/", "count")
        .when(rest.rlike(_FLAT_LISTING), "flat_listing")
        .when(rest.rlike(_COMPLEX_LISTING), "complex_listing")
        .when(rest.startswith("/flats/"), "flat")
        .when(rest.startswith("/zhk/"), "complex")
        .otherwise("other")
    )
    page_num = (
        F.when(kind == "flat_listing", flat_n.try_cast("bigint"))
        .when(kind == "complex_listing", cplx_n.try_cast("bigint"))
    )
    return df.withColumn("kind", kind).withColumn("page_num", page_num)


def tagged(df: DataFrame, regions: DataFrame, url_col: str = "url") -> DataFrame:
    """:func:`with_region` followed by :func:`page_kind`."""
    return page_kind(with_region(df, regions, url_col), url_col)


def page_regions(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per distinct fetched URL with its region, kind and page number."""
    urls = fetched.select("url").distinct()
    return tagged(urls, regions).select("url", "region", "kind", "page_num")


def listing_pages(
    fetched: DataFrame, regions: DataFrame, kind: str, url_marker: str
) -> DataFrame:
    """Latest successful fetch of each listing page of ``kind``
    (``flat_listing`` or ``complex_listing``) with region, root_url and
    page_num. ``url_marker`` is a substring every such URL contains; it is
    pushed to the scan."""
    pages = latest_pages(fetched, F.col("url").contains(url_marker))
    return tagged(pages, regions).where(F.col("kind") == kind)

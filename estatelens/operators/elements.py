"""Select elements from page bodies as arrays, one Python pass per page.

``select_elements`` is the single Python stage of every HTML job: it runs the
tokenising helper over each page inside ``mapInArrow`` (Arrow batches, no
per-row serialisation) and replaces the body column with ``nodes``, an
``array<struct<sel, node_id, end_id, tag, attrs, texts>>`` in document order.
Everything downstream is native Spark over that array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.html import PageReader, Selector
from estatelens.functions import nodes as N

NODE_TYPE = T.StructType(
    [
        T.StructField("sel", T.StringType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("end_id", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("texts", T.ArrayType(T.StringType())),
    ]
)
NODES_TYPE = T.ArrayType(NODE_TYPE)

_ARROW_NODE = pa.struct(
    [
        ("sel", pa.string()),
        ("node_id", pa.int32()),
        ("end_id", pa.int32()),
        ("tag", pa.string()),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("texts", pa.list_(pa.string())),
    ]
)
_ARROW_NODES = pa.list_(_ARROW_NODE)

#: Elements take many times the memory of the page they are in, so few pages are held parsed at once.
PARSED_BYTES = 1 << 20


def _nodes_array(parsed: Iterable[list[dict] | None]) -> pa.Array:
    """Build the ``nodes`` column directly from flat value lists (no per-row
    Arrow conversion). Pages are taken one at a time, so that each is freed before the next."""
    page_offsets, page_null = [0], []
    sel, node_id, end_id, tag = [], [], [], []
    attr_offsets, attr_keys, attr_vals = [0], [], []
    text_offsets, text_vals = [0], []
    for found in parsed:
        page_null.append(found is None)
        for e in found or ():
            sel.append(e["sel"])
            node_id.append(e["node_id"])
            end_id.append(e["end_id"])
            tag.append(e["tag"])
            attrs = e["attrs"]
            attr_keys.extend(attrs.keys())
            attr_vals.extend(attrs.values())
            attr_offsets.append(len(attr_keys))
            text_vals.extend(e["texts"])
            text_offsets.append(len(text_vals))
        page_offsets.append(len(sel))
    attrs_arr = pa.MapArray.from_arrays(
        pa.array(attr_offsets, pa.int32()), pa.array(attr_keys, pa.string()), pa.array(attr_vals, pa.string())
    )
    texts_arr = pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), pa.array(text_vals, pa.string()))
    nodes = pa.StructArray.from_arrays(
        [
            pa.array(sel, pa.string()),
            pa.array(node_id, pa.int32()),
            pa.array(end_id, pa.int32()),
            pa.array(tag, pa.string()),
            attrs_arr,
            texts_arr,
        ],
        fields=list(_ARROW_NODE),
    )
    return pa.ListArray.from_arrays(
        pa.array(page_offsets, pa.int32()), nodes, type=_ARROW_NODES, mask=pa.array(page_null, pa.bool_())
    )


def _slices(batch: pa.RecordBatch, html_col: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about :data:`PARSED_BYTES` of page bodies."""
    rows = max(1, batch.num_rows * PARSED_BYTES // max(1, batch.column(html_col).nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _parse_batches(selectors: dict[str, Selector], html_col: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader(selectors)
        for batch in batches:
            for pages in _slices(batch, html_col):
                nodes = _nodes_array(map(reader.select, pages.column(html_col).to_pylist()))
                yield pa.RecordBatch.from_arrays([*(pages.column(c) for c in keep), nodes], names=keep + ["nodes"])

    return run


def spread_for_python(df: DataFrame) -> DataFrame:
    """Round-robin a small input over all cores before a Python stage.

    Only when ``df`` has fewer partitions than the cluster's default
    parallelism (a single small file, say); large inputs already come in
    enough partitions and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def select_elements(
    pages: DataFrame,
    selectors: dict[str, Selector],
    html_col: str = "html",
) -> DataFrame:
    """Replace ``html_col`` with ``nodes``: the elements matching ``selectors``.

    Project ``pages`` down to the columns you need before calling: the Python
    stage receives every input column. A NULL body gives NULL ``nodes``.
    """
    keep = [c for c in pages.columns if c != html_col]
    schema = T.StructType(
        [f for f in pages.schema.fields if f.name != html_col]
        + [T.StructField("nodes", NODES_TYPE)]
    )
    return pages.mapInArrow(_parse_batches(dict(selectors), html_col, keep), schema)


def extract_text(nodes: Column, sel: str, mode: str = "text") -> Column:
    """Texts of the elements selected as ``sel``, one item per element.

    ``mode='text'`` gives each element's concatenated text; ``mode='strings'``
    gives each element's non-blank text nodes, stripped, as an array.
    """
    chosen = N.select(nodes, sel)
    if mode == "text":
        return F.transform(chosen, N.text)
    if mode == "strings":
        return F.transform(chosen, N.strings)
    raise ValueError(f"unknown mode {mode!r}")

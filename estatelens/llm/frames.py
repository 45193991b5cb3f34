"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import scratch_path


def others(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """The frame's columns but for those whose name is, ignoring case, among ``names``."""
    taken = {n.lower() for n in names}
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder in shared storage and read them back.

    Used where rows are needed several times: later stages then read files
    that outlive any executor instead of computing the rows again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose id falls in the given one of ``folds`` parts; a null id falls in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of the frame is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def packed(df: DataFrame, *columns: Column | str, keep: DataFrame | None = None) -> DataFrame:
    """The frame's columns as one struct ``row``, in which no name can clash, beside ``columns``.

    Only the columns that ``keep``, a selection of them, has go into the struct.
    """
    fields = [F.col(f"`{c.replace('`', '``')}`").alias(f"c{i}") for i, c in enumerate((df if keep is None else keep).columns)]
    return df.select(F.struct(*fields).alias("row"), *columns)


def unpacked(df: DataFrame, but: Iterable[str] = ()) -> list[Column]:
    """The columns that ``packed`` put into ``row``, but for those named, ignoring case, in ``but``."""
    taken = {n.lower() for n in but}
    return [F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(df.columns) if c.lower() not in taken]


def without_texts(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are not in ``gone (doc_id, text_hash)``, all columns kept."""
    rows = packed(docs, F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(gone, same, "left_anti").select(*unpacked(docs))

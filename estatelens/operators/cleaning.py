"""Cleaning of flat records: list text, metro, price and deadline splits.

Inputs are record maps ``map<string, array<string>>`` where a scalar field is
a one-item list. Missing fields give ``''`` in the derived columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record keys the cleaning step reads, as pages label them (with prefixes).
DESCRIPTION = "desc_Описание квартиры"
ADDRESS = "main_Адрес"
METRO = "main_Метро"
PRICE = "main_Цена"
DEADLINE = "main_Срок сдачи"
ROOMS = "main_Комнат"
COMPLEX = "main_Комплекс"

# Derived columns, named as the cleaned table names them before transliteration.
METRO_STATION = "main_Метро_станция"
METRO_TIME = "main_Метро_время"
METRO_EXTRA = "main_Метро_доп"
PRICE_TOTAL = "main_Цена_всего"
PRICE_PER_M2 = "main_Цена_метр"
DEADLINE_CURRENT = "main_Срок сдачи_текущий"
DEADLINE_POSTPONED = "main_Срок сдачи_перенос"
DEADLINE_CHANGES = "main_Срок сдачи_изменения"


def clean_list_text(items: Column) -> Column:
    """Items joined with ``', '``; brackets, apostrophes, backslashes and line
    feeds removed. NULL stays NULL; an empty list gives ``''``."""
    return F.regexp_replace(F.array_join(items, ", "), r"[\[\]'\\\n]", "")


def _or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def split_metro(m: Column) -> dict[str, Column]:
    """Station is the first item, time the second, extra the last; one item
    gives time and extra ``''``; a missing field gives ``''`` for all."""
    n = F.coalesce(F.size(m), F.lit(0))
    return {
        "station": _or_empty(F.try_element_at(m, F.lit(1))),
        "time": F.when(n >= 2, F.try_element_at(m, F.lit(2))).otherwise(""),
        "extra": F.when(n >= 2, F.try_element_at(m, F.lit(-1))).otherwise(""),
    }


def split_price(p: Column) -> dict[str, Column]:
    """Items joined with a line feed, parentheses removed, split at tab, CR
    and LF: total is the first piece and per m² the last."""
    pieces = F.split(F.regexp_replace(F.array_join(p, "\n"), r"[()]", ""), "[\t\r\n]", -1)
    return {
        "total": _or_empty(F.try_element_at(pieces, F.lit(1))),
        "per_m2": _or_empty(F.try_element_at(pieces, F.lit(-1))),
    }


def split_deadline(d: Column) -> dict[str, Column]:
    """One item: current is the item without ``[``. Two or more: postponed is
    the first item and changes the last. Missing: all ``''``."""
    n = F.coalesce(F.size(d), F.lit(0))
    return {
        "current": F.when(n == 1, F.regexp_replace(F.try_element_at(d, F.lit(1)), r"\[", "")).otherwise(""),
        "postponed": F.when(n >= 2, F.try_element_at(d, F.lit(1))).otherwise(""),
        "changes": F.when(n >= 2, F.try_element_at(d, F.lit(-1))).otherwise(""),
    }


def cleaned_columns(fields: Column, keys: list[str]) -> dict[str, Column]:
    """The cleaned flat columns keyed by their original (Cyrillic) names, for
    a record map and the record keys seen in the whole input.

    Raw metro, price and deadline are replaced by their splits; metro splits
    exist only when some record has the metro key. Description and address
    are list text; every other key becomes its items joined with ``', '``.
    """
    cols: dict[str, Column] = {}
    for key in sorted(keys):
        if key in (METRO, PRICE, DEADLINE):
            continue
        if key in (DESCRIPTION, ADDRESS):
            cols[key] = clean_list_text(fields[key])
        else:
            cols[key] = F.array_join(fields[key], ", ")
    if METRO in keys:
        m = split_metro(fields[METRO])
        cols[METRO_STATION] = m["station"]
        cols[METRO_TIME] = m["time"]
        cols[METRO_EXTRA] = m["extra"]
    p = split_price(fields[PRICE])
    d = split_deadline(fields[DEADLINE])
    cols[PRICE_TOTAL] = p["total"]
    cols[PRICE_PER_M2] = p["per_m2"]
    cols[DEADLINE_CURRENT] = d["current"]
    cols[DEADLINE_POSTPONED] = d["postponed"]
    cols[DEADLINE_CHANGES] = d["changes"]
    return cols


SPLIT_COLUMNS = (
    METRO_STATION, METRO_TIME, METRO_EXTRA, PRICE_TOTAL, PRICE_PER_M2,
    DEADLINE_CURRENT, DEADLINE_POSTPONED, DEADLINE_CHANGES,
)

"""Jobs over complex detail pages: field extraction, reports and the wide
complexes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import leading_int
from estatelens.operators import complexes as C
from estatelens.operators import listings as L
from estatelens.operators import pages as P
from estatelens.operators.reshape import unique_names
from estatelens.operators.topk import top_k_per_group
from estatelens.plans import listings as PL
from estatelens.plans.listings import latest_keys
from estatelens.session import ensure_checkpoint_dir
from estatelens.sources import tables as S


def _details(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.complex_details(S.fetched_pages(spark, base_dir))


def complex_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven known labelled parameters of every complex page, raw text."""
    d = _details(spark, base_dir)
    return d.select("url", F.explode("params").alias("p")).select(
        "url", F.col("p.label").alias("label"), F.col("p.value_text").alias("value_text")
    )


def expert_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expert ratings of each complex as criterion -> rating text."""
    return _details(spark, base_dir).select("url", "expert")


def criterion_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location, project and risks star scores of each complex."""
    d = _details(spark, base_dir).where(F.col("people").isNotNull())
    return d.select("url", F.explode("people.criteria").alias("c")).select(
        "url", F.col("c.label").alias("label"), F.col("c.score").alias("score"), F.col("c.max").alias("max")
    )


def aggregate_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregate user star score, maximum and voter count text of each complex."""
    return _details(spark, base_dir).select(
        "url",
        F.col("people.score").alias("score"),
        F.col("people.max").alias("max"),
        F.col("people.voters").alias("voters"),
    )


def builder_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builder name and builder rating of each complex."""
    return _details(spark, base_dir).select(
        "url", F.col("builder.name").alias("name"), F.col("builder.rating").alias("rating")
    )


def address_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street address and GPS text of each complex."""
    return _details(spark, base_dir).select(
        "url", F.col("address.text").alias("address"), F.col("address.gps").alias("gps")
    )


def metro_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """First listed metro station of each complex."""
    return _details(spark, base_dir).select("url", "metro")


def sales_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales status text of each complex."""
    return _details(spark, base_dir).select("url", F.col("sales_status").alias("status"))


def apartments_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apartment count of each complex as shown."""
    return _details(spark, base_dir).select("url", "apartments")


def floors_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of floors of each complex as shown."""
    return _details(spark, base_dir).select("url", "floors")


def ceiling_height(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ceiling height of each complex as shown."""
    return _details(spark, base_dir).select("url", "ceiling")


def project_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Construction type text of each complex."""
    return _details(spark, base_dir).select("url", "project_type")


def parking_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parking description of each complex, as text."""
    return _details(spark, base_dir).select("url", "parking")


def complex_deadline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion deadline of each complex, keyed by its first span's text."""
    return (
        _details(spark, base_dir)
        .where(F.col("deadline").isNotNull())
        .select(
            "url",
            F.col("deadline.key").alias("deadline_key"),
            F.col("deadline.status").alias("status"),
            F.col("deadline.buildings").alias("buildings"),
        )
    )


def complex_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-text description of each complex, whole."""
    return _details(spark, base_dir).select("url", "description")


def complex_rating_leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` complexes per region by aggregate user rating (at least ten voters)."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    d = C.complex_details(fetched).select(
        "url",
        F.col("h1").alias("name"),
        F.col("people.score").alias("score"),
        leading_int(F.col("people.voters")).alias("voters_n"),
    )
    d = d.where(F.col("score").isNotNull() & (F.col("voters_n") >= 10))
    d = P.with_region(d, regions).where(F.col("region").isNotNull()).drop("root_url")
    ranked = top_k_per_group(
        d, ["region"], [F.desc("score"), F.desc("voters_n"), F.asc("url")], k
    )
    return ranked.select(
        "region", F.col("rank").cast("int").alias("rank"), "url", "name", "score", "voters_n"
    )


def _badges_by_url(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    cards = L.complex_cards(fetched, regions)
    return cards.groupBy("url").agg(
        F.max(F.col("black") == "B").alias("black"),
        F.max(F.col("white") == "W").alias("white"),
        F.min(F.struct("region", "page_num", "pos", "name")).alias("first_card"),
    )


def builder_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per builder: complexes, regions, mean aggregate score, black-listed
    complexes and the distinct builder ratings shown."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    d = C.complex_details(fetched).where(F.col("builder.name").isNotNull()).select(
        "url",
        F.col("builder.name").alias("builder"),
        F.col("builder.rating").alias("rating"),
        F.col("people.score").alias("score"),
    )
    d = P.with_region(d, regions).join(_badges_by_url(fetched, regions).select("url", "black"), "url", "left")
    return d.groupBy("builder").agg(
        F.count_distinct("url").alias("complexes"),
        F.count_distinct("region").alias("regions"),
        F.avg("score").alias("avg_score"),
        F.count_distinct(F.when(F.col("black"), F.col("url"))).alias("black_listed"),
        F.array_sort(F.collect_set(F.when(F.col("rating") != "", F.col("rating")))).alias("ratings"),
    )


def blacklisted_complexes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Black-listed complexes per region with builder and address."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    cards = L.complex_cards(fetched, regions)
    black = cards.groupBy("url").agg(
        F.max(F.col("black") == "B").alias("is_black"),
        F.max(F.col("white") == "W").alias("is_white"),
        F.min(F.when(F.col("black") == "B", F.struct("region", "page_num", "pos", "name"))).alias("c"),
    ).where(F.col("is_black"))
    d = C.complex_details(fetched).select(
        "url", F.col("builder.name").alias("builder"), F.col("address.text").alias("address")
    )
    return black.join(d, "url", "left").select(
        "url",
        F.col("c.region").alias("region"),
        F.col("c.name").alias("name"),
        F.when(F.col("is_white"), "W").otherwise("").alias("white"),
        "builder",
        "address",
    )


# Record keys of the complexes table, as the complexes loader names them.
K_NAME, K_LINK, K_WHITE, K_BLACK = "Наименование комплекса", "Ссылка", "В белом списке", "В чёрном списке"
K_VOTERS = "Народный рейтинг.Количество оценивших"
K_SCORE = "Народный рейтинг.Агрегированый рейтинг"
K_MAX = "Народный рейтинг.Максимально возможный агрегированный рейтинг"
K_CRITERIA = "Народный рейтинг.Детальный рейтинг."
K_CRIT_SCORE, K_CRIT_MAX = "Оценка", "Максимально возможная оценка"
K_BUILDER_NAME, K_BUILDER_RATING = "Застройщик.Название", "Застройщик.Рейтинг"
K_ADDRESS, K_GPS = "Адрес.Адрес", "Адрес.GPS"
K_DEADLINE_STATUS, K_DEADLINE_BUILDINGS = "Статус", "Количество корпусов"
K_DESCRIPTION = "О жилищном комплексе"


def complex_records(fetched: DataFrame, regions: DataFrame, limit: int = 0) -> DataFrame:
    """One row per card on a planned complexes listing page with its detail
    fields (NULL when the page or block is missing) and ``errors``."""
    plan = L.plan_complexes_pages(fetched, regions, limit).select("region", "page_num")
    cards = L.complex_cards(fetched, regions).join(plan, ["region", "page_num"], "left_semi")
    details = C.complex_details(fetched)
    keys = latest_keys(fetched).select("url", F.lit(True).alias("has_page"))
    rows = cards.join(keys, "url", "left").join(details.drop("page_id", "fetched_at"), "url", "left")
    has_page = F.coalesce(F.col("has_page"), F.lit(False))
    errors = F.array_compact(
        F.array(
            F.when(~has_page, F.lit("page")),
            F.when(has_page & ~F.coalesce(F.col("has_block"), F.lit(False)), F.lit("parameters-block")),
        )
    )
    return rows.withColumn("errors", errors)


def wide_complexes(records: DataFrame) -> DataFrame:
    """Flatten complex records into one column per dotted record path, with
    safe Latin names. Data-keyed parts (expert criteria, star criteria,
    deadline keys) become columns named after their keys; their key names are
    found with a distributed distinct."""
    tagged_keys = (
        records.select(F.lit("expert").alias("part"), F.explode(F.map_keys("expert")).alias("key"))
        .unionByName(
            records.select(F.lit("crit").alias("part"), F.explode("people.criteria.label").alias("key"))
        )
        .unionByName(records.select(F.lit("deadline").alias("part"), F.col("deadline.key").alias("key")))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    found: dict[str, list[str]] = {"expert": [], "crit": [], "deadline": []}
    for row in tagged_keys.collect():
        found[row["part"]].append(row["key"])
    expert_keys, crit_keys, deadline_keys = (sorted(found[p]) for p in ("expert", "crit", "deadline"))
    cols = {
        K_NAME: F.col("name"),
        K_LINK: F.col("link"),
        K_WHITE: F.col("white"),
        K_BLACK: F.col("black"),
    }
    for k in expert_keys:
        cols[f"Экспертный рейтинг.{k}"] = F.col("expert")[k]
    cols[K_VOTERS] = F.col("people.voters")
    cols[K_SCORE] = F.col("people.score")
    cols[K_MAX] = F.col("people.max")
    for k in crit_keys:
        crit = F.filter("people.criteria", lambda c: c["label"] == F.lit(k))
        cols[f"{K_CRITERIA}{k}.{K_CRIT_SCORE}"] = F.try_element_at(crit, F.lit(1))["score"]
        cols[f"{K_CRITERIA}{k}.{K_CRIT_MAX}"] = F.try_element_at(crit, F.lit(1))["max"]
    cols[K_BUILDER_NAME] = F.col("builder.name")
    cols[K_BUILDER_RATING] = F.col("builder.rating")
    cols[K_ADDRESS] = F.col("address.text")
    cols[K_GPS] = F.col("address.gps")
    for label, c in [
        (C.METRO, "metro"),
        (C.SALES, "sales_status"),
        (C.APARTMENTS, "apartments"),
        (C.FLOORS, "floors"),
        (C.CEILING, "ceiling"),
        (C.PROJECT, "project_type"),
        (C.PARKING, "parking"),
    ]:
        cols[label] = F.col(c)
    for k in deadline_keys:
        hit = F.col("deadline.key") == F.lit(k)
        cols[f"{k}.{K_DEADLINE_STATUS}"] = F.when(hit, F.col("deadline.status"))
        cols[f"{k}.{K_DEADLINE_BUILDINGS}"] = F.when(hit, F.col("deadline.buildings"))
    cols[K_DESCRIPTION] = F.col("description")
    names = unique_names(list(cols) + ["region", "page_num", "pos", "url", "errors"])
    return records.select(
        "region",
        "page_num",
        "pos",
        "url",
        *[expr.alias(names[key]) for key, expr in cols.items()],
        "errors",
    )


def build_complexes_table(spark: SparkSession, base_dir: str, limit: int = 0) -> DataFrame:
    """The wide complexes table for all regions that list complexes."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    ensure_checkpoint_dir(spark)
    return wide_complexes(complex_records(fetched, regions, limit).checkpoint())


# Reference SQL (DuckDB) for the plain-text fields of complex pages, reading
# the regular markup of the parameters block directly.

def _sql_text(expr: str) -> str:
    """Tags removed, common character references decoded, whitespace normalised."""
    decoded = (
        f"replace(replace(replace(replace(replace(replace(replace(replace("
        f"regexp_replace({expr}, '<[^>]*>', '', 'g'), '&#10;', chr(10)), '&#9;', chr(9)), "
        f"'&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&')"
    )
    return f"trim(regexp_replace({decoded}, '[' || chr(10) || chr(9) || chr(13) || chr(160) || ']+', ' ', 'g'), ' ')"


_COMPLEX_PAGES_CTE = """
ok AS (
    SELECT DISTINCT page_id, url, fetched_at, html FROM fetched_pages
    WHERE http_status = 200 AND html IS NOT NULL AND contains(url, '/zhk/')
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok
    ) WHERE rn = 1
)"""


def _label_value_sql(label: str, column: str) -> str:
    values = f"regexp_extract_all(html, '<div class=\"name\">{label}</div><div class=\"value\">(.*?)</div>', 1, 's')"
    return f"""
WITH {_COMPLEX_PAGES_CTE}
SELECT url, CASE WHEN len(vals) > 0 THEN {_sql_text('vals[-1]')} END AS {column}
FROM (SELECT url, {values} AS vals FROM latest)
"""


SALES_STATUS_SQL = _label_value_sql("Статус продаж", "status")
FLOORS_COUNT_SQL = _label_value_sql("Этажей", "floors")
CEILING_HEIGHT_SQL = _label_value_sql("Высота потолков", "ceiling")
PROJECT_TYPE_SQL = _label_value_sql("Тип проекта", "project_type")
PARKING_TEXT_SQL = _label_value_sql("Парковка", "parking")

COMPLEX_DESCRIPTION_SQL = f"""
WITH {_COMPLEX_PAGES_CTE},
d AS (
    SELECT url, contains(html, '<div class="card-info description">') AS has_div,
        regexp_extract(html, '<div class="card-info description">(.*?)</div>', 1, 's') AS body
    FROM latest
)
SELECT url, CASE WHEN has_div THEN
    {_sql_text("array_to_string(regexp_extract_all(body, '<p>(.*?)</p>', 1, 's'), ' ')")} END AS description
FROM d
"""


def _label_value_cte(label: str) -> str:
    values = f"regexp_extract_all(html, '<div class=\"name\">{label}</div><div class=\"value\">(.*?)</div>', 1, 's')"
    return f"""
WITH {_COMPLEX_PAGES_CTE},
v AS (SELECT url, CASE WHEN len(vals) > 0 THEN vals[-1] END AS val FROM (SELECT url, {values} AS vals FROM latest))"""


def _first(pattern: str) -> str:
    """Text of the first match of ``pattern`` (one group) in the value, NULL if none."""
    quoted = "'" + pattern + "'"
    found = _sql_text(f"regexp_extract(val, {quoted}, 1, 's')")
    return f"CASE WHEN regexp_matches(val, {quoted}, 's') THEN {found} END"


APARTMENTS_COUNT_SQL = f"""{_label_value_cte("Квартиры")}
SELECT url, {_first('<span class="spl">(.*?)</span>')} AS apartments FROM v
"""

METRO_NAME_SQL = f"""{_label_value_cte("Метро")}
SELECT url, {_first('<a target="_blank"[^>]*>(.*?)</a>')} AS metro FROM v
"""

BUILDER_INFO_SQL = f"""{_label_value_cte("Застройщик")},
b AS (
    SELECT url, {_first('<a class="link"[^>]*>(.*?)</a>')} AS name,
        coalesce({_first('<span class="builder-rating[^"]*">(.*?)</span>')}, '') AS rating
    FROM v
)
SELECT url, name, CASE WHEN name IS NOT NULL THEN rating END AS rating FROM b
"""

ADDRESS_INFO_SQL = f"""{_label_value_cte("Адрес")},
a AS (SELECT url, {_first('<p>(.*?)</p>')} AS address, {_first('<a class="gps[^"]*"[^>]*>(.*?)</a>')} AS gps FROM v)
SELECT url, CASE WHEN address IS NOT NULL AND gps IS NOT NULL THEN address END AS address,
    CASE WHEN address IS NOT NULL AND gps IS NOT NULL THEN gps END AS gps
FROM a
"""

_STARS = """len(regexp_extract_all({w}, 'class="star [^"]*"'))"""
_ON = """len(regexp_extract_all({w}, 'class="(?:[^"]* )?on(?: [^"]*)?"'))"""
_OFF = """len(regexp_extract_all({w}, 'class="(?:[^"]* )?off(?: [^"]*)?"'))"""

AGGREGATE_RATING_SQL = f"""
WITH {_COMPLEX_PAGES_CTE},
p AS (
    SELECT url,
        contains(html, '<div class="name">Народный рейтинг</div>')
        AND contains(html, '<div class="criterion location"><div class="criterion_label">')
        AND contains(html, '<div class="criterion project"><div class="criterion_label">')
        AND contains(html, '<div class="criterion risks"><div class="criterion_label">')
        AND regexp_matches(html, '<div class="aggregate">.*?<div class="count">', 's') AS complete,
        regexp_extract(html, '<div class="aggregate">(.*?)<div class="count">', 1, 's') AS agg,
        regexp_extract(html, '<div class="aggregate">.*?<div class="count">(.*?)</div>', 1, 's') AS cnt
    FROM latest
),
s AS (
    SELECT url, complete, cnt, {_STARS.format(w="agg")} AS stars, {_ON.format(w="agg")} AS n_on,
        {_OFF.format(w="agg")} AS n_off
    FROM p
)
SELECT url,
    CASE WHEN complete THEN CASE WHEN n_on + n_off = stars THEN CAST(n_on AS DOUBLE) ELSE n_on - 0.5 END END AS score,
    CASE WHEN complete THEN CAST(stars AS BIGINT) END AS max,
    CASE WHEN complete THEN {_sql_text("cnt")} END AS voters
FROM s
"""

COMPLEX_DEADLINE_SQL = f"""
WITH {_COMPLEX_PAGES_CTE},
d AS (
    SELECT url, list_transform(
        regexp_extract_all(
            regexp_extract(html, '<div class="card-info deadline"><div class="title">(.*?)</div>', 1, 's'),
            '<span>(.*?)</span>', 1, 's'),
        lambda x: regexp_replace(x, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g')) AS spans
    FROM latest
)
SELECT url, spans[1] AS deadline_key, spans[2] AS status, coalesce(spans[3], '') AS buildings
FROM d WHERE len(spans) >= 2
"""


def _criterion(cls: str) -> str:
    return f"regexp_extract(html, '<div class=\"criterion {cls}\">(.*?)<div class=\"(?:criterion |aggregate)', 1, 's')"


CRITERION_RATINGS_SQL = f"""
WITH agg AS ({AGGREGATE_RATING_SQL}),
{_COMPLEX_PAGES_CTE},
c AS (
    SELECT l.url, unnest([{_criterion("location")}, {_criterion("project")}, {_criterion("risks")}]) AS w
    FROM latest l JOIN agg a USING (url) WHERE a.score IS NOT NULL
),
s AS (
    SELECT url, regexp_extract(w, '<div class="criterion_label">(.*?)</div>', 1, 's') AS label_raw,
        {_STARS.format(w="w")} AS stars, {_ON.format(w="w")} AS n_on, {_OFF.format(w="w")} AS n_off
    FROM c
)
SELECT url, {_sql_text("label_raw")} AS label,
    CASE WHEN n_on + n_off = stars THEN CAST(n_on AS DOUBLE) ELSE n_on - 0.5 END AS score,
    CAST(stars AS BIGINT) AS max
FROM s
"""

COMPLEX_RATING_LEADERBOARD_SQL = f"""
WITH agg AS ({AGGREGATE_RATING_SQL}),
{_COMPLEX_PAGES_CTE},
rated AS (
    SELECT a.url, r.region, a.score,
        TRY_CAST(regexp_extract(a.voters, '^([0-9]+)', 1) AS BIGINT) AS voters_n,
        regexp_replace(regexp_extract(l.html, '<h1>(.*?)</h1>', 1, 's'), '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g') AS name
    FROM agg a JOIN latest l USING (url) JOIN site_regions r ON starts_with(a.url, r.root_url || '/')
    WHERE a.score IS NOT NULL
)
SELECT region, CAST(rank AS INTEGER) AS rank, url, name, score, voters_n FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY score DESC, voters_n DESC, url ASC) AS rank
    FROM rated WHERE voters_n >= 10
) WHERE rank <= 10
"""

BLACKLISTED_COMPLEXES_SQL = f"""
WITH cards AS ({PL.EXTRACT_COMPLEX_CARDS_SQL}),
badges AS ({PL.FLAG_COMPLEX_BADGES_SQL}),
b AS (
    SELECT c.url, arg_min(c.region, (c.region, c.page_num, c.pos, c.name)) AS region,
        arg_min(c.name, (c.region, c.page_num, c.pos, c.name)) AS name,
        bool_or(g.black = 'B') AS is_black, bool_or(g.white = 'W') AS is_white
    FROM cards c JOIN badges g USING (region, page_num, pos) GROUP BY c.url
),
builder AS ({BUILDER_INFO_SQL}),
address AS ({ADDRESS_INFO_SQL})
SELECT b.url, b.region, b.name, CASE WHEN b.is_white THEN 'W' ELSE '' END AS white,
    bu.name AS builder, ad.address
FROM b LEFT JOIN builder bu USING (url) LEFT JOIN address ad USING (url)
WHERE b.is_black
"""

BUILDER_SUMMARY_SQL = f"""
WITH cards AS ({PL.EXTRACT_COMPLEX_CARDS_SQL}),
badges AS ({PL.FLAG_COMPLEX_BADGES_SQL}),
black AS (
    SELECT c.url, bool_or(g.black = 'B') AS black
    FROM cards c JOIN badges g USING (region, page_num, pos) GROUP BY c.url
),
builder AS ({BUILDER_INFO_SQL}),
agg AS ({AGGREGATE_RATING_SQL}),
x AS (
    SELECT bu.url, bu.name AS builder, bu.rating, a.score, r.region, coalesce(k.black, false) AS black
    FROM builder bu
    LEFT JOIN agg a USING (url)
    LEFT JOIN site_regions r ON starts_with(bu.url, r.root_url || '/')
    LEFT JOIN black k USING (url)
    WHERE bu.name IS NOT NULL
)
SELECT builder, count(DISTINCT url) AS complexes, count(DISTINCT region) AS regions, avg(score) AS avg_score,
    count(DISTINCT url) FILTER (WHERE black) AS black_listed,
    coalesce(list_sort(list_distinct(list(rating) FILTER (WHERE rating <> ''))), []) AS ratings
FROM x GROUP BY builder
"""

# Raw values of the parameters block, cut at each label (values hold nested
# markup): one row per page and label, the last repeat kept.
_PARAMS_CTE = f"""{_COMPLEX_PAGES_CTE},
chunks AS (
    SELECT url, string_split(split_part(split_part(split_part(html, '<div id="parameters-block">', 2),
        '<div class="card-info deadline">', 1), '<div class="card-info description">', 1), '<div class="name">')[2:] AS cs
    FROM latest WHERE contains(html, '<div id="parameters-block">')
),
params AS (
    SELECT url, label, raw FROM (
        SELECT url, split_part(c, '</div>', 1) AS label,
            regexp_replace(split_part(c, '<div class="value">', 2), '(</div>)+$', '') AS raw,
            row_number() OVER (PARTITION BY url, split_part(c, '</div>', 1) ORDER BY i DESC) AS last
        FROM (SELECT url, unnest(cs) AS c, generate_subscripts(cs, 1) AS i FROM chunks)
    ) WHERE last = 1
)"""

COMPLEX_PARAMETERS_SQL = f"""
WITH {_PARAMS_CTE}
SELECT url, label, replace(replace(replace(regexp_replace(raw, '<[^>]*>', '', 'g'), '&#10;', chr(10)), '&#9;', chr(9)),
    '&nbsp;', chr(160)) AS value_text
FROM params WHERE label IN ({", ".join("'" + lab + "'" for lab in C.KNOWN_LABELS)})
"""

EXPERT_RATINGS_SQL = f"""
WITH {_PARAMS_CTE},
e AS (
    SELECT url, list_transform(regexp_extract_all(raw, 'data-popup-text="([^"]*)"', 1),
        lambda x: list_transform(string_split(lower(replace(replace(x, '&nbsp;', chr(160)), '&amp;', '&')), '—'),
            lambda y: trim(regexp_replace(y, '[' || chr(10) || chr(9) || chr(13) || chr(160) || ']+', ' ', 'g'), ' ')))
        AS parts
    FROM params WHERE label = 'Экспертный рейтинг'
),
entries AS (
    SELECT url, parts, list_transform(parts, lambda p: {{'key': p[1], 'value': p[2]}}) AS es FROM e
)
SELECT l.url, CASE WHEN x.url IS NULL THEN NULL
    WHEN list_bool_and(list_transform(x.parts, lambda p: len(p) = 2)) IS FALSE THEN NULL
    ELSE map_from_entries(list_filter(x.es, lambda en, i: NOT list_contains(list_transform(x.es[i + 1:], lambda o: o.key), en.key)))
    END AS expert
FROM latest l LEFT JOIN entries x USING (url)
"""

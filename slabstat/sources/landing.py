"""Landed API responses: parsing, de-duplication and the paged-fetch rules.

``responses`` holds one row per final API response: ``seq`` (write order,
highest wins), ``feed``, ``run_id``, ``request_key``, ``page``, ``status``,
``fetched_at`` and the JSON ``body``.  About one row in a hundred is landed
twice (an identical copy with the same ``seq``).

Bodies are parsed with ``from_json`` and explicit schemas.  Parts whose shape
varies between records are typed ``VARIANT`` so that one odd value (a price
given as text, a scalar inside a map) never nulls its neighbours.  Where a
record must be shown as JSON text, elements are parsed as strings instead,
which keeps the original key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.money import number_from_text, number_from_variant

CORRUPT = "_corrupt"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# Body schemas.  ``_corrupt`` is filled when the body is not a JSON object.
PAGE_BODY = f"data array<variant>, totalCount variant, {CORRUPT} string"
PAGE_TEXT_BODY = f"data string, totalCount variant, {CORRUPT} string"
PAGE_FLAGS_BODY = "data string, totalCount string"
LOOKUP_BODY = f"data variant, {CORRUPT} string"
LOOKUP_TEXT_BODY = f"data string, {CORRUPT} string"
MOVERS_BODY = f"data variant, {CORRUPT} string"
FX_BODY = f"rates variant, {CORRUPT} string"
INTEREST_BODY = f"data array<map<string,string>>, {CORRUPT} string"
CHECK_BODY = f"data variant, rates variant, {CORRUPT} string"

LOOKUP_FEEDS = ("watch", "search", "mover_detail")

CATALOG_PAGE_SIZE = 250
SET_PAGE_SIZE = 50

# Market-mover categories in the vendor's priority order.
MOVER_CATEGORIES = [
    "mostActive",
    "volumeMovers",
    "percentageGainers",
    "percentageDroppers",
    "dollarGainers",
    "dollarDroppers",
    "newHighs",
    "newLows",
    "volatilityLeaders",
    "risingStars",
    "fallingKnives",
]


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse(body: Column, schema: str) -> Column:
    return F.from_json(body, schema, JSON_OPTIONS)


def is_object_body(parsed: Column, body: Column) -> Column:
    """True when ``body`` is one JSON object, with nothing but white space around it."""
    text = F.btrim(body, F.lit(" \t\r\n"))
    whole = text.startswith("{") & text.endswith("}")
    return F.coalesce(whole & parsed[CORRUPT].isNull(), F.lit(False))


def with_prices_as_text(responses: DataFrame) -> DataFrame:
    """Responses whose catalog price numbers are quoted, so that parsing keeps their spelling (``12.50``, ``1e3``).

    A quote inside a JSON string is always escaped, so only keys match.
    """
    number = r'(?<!\\)"(market|low|mid|high)"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    return responses.withColumn("body", F.regexp_replace("body", number, '"$1":"$2"'))


def last_key_wins(responses: DataFrame) -> DataFrame:
    """Let the last of equal keys count in a JSON object; by default one such card spoils its whole response.

    This is a setting of the session, which holds for all later parsing in it.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses


def landed(responses: DataFrame, *feeds: str) -> DataFrame:
    return last_key_wins(responses).filter(F.col("feed").isin(list(feeds)))


def distinct_landings(df: DataFrame) -> DataFrame:
    """One row per ``seq``: landed copies are identical, so any copy will do."""
    return df.distinct()


def latest_by(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """The row with the greatest ``order`` per key (an aggregate, combined map-side)."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_top")).select(*keys, "_top.*")


def text_elements(data_text: Column) -> Column:
    """Elements of a JSON array given as text, each as compact JSON text."""
    return F.when(F.ltrim(data_text).startswith("["), F.from_json(data_text, "array<string>"))


# ---------------------------------------------------------------------------
# Paged fetches (catalog pages and set pages)
# ---------------------------------------------------------------------------


def _walk(pages: DataFrame) -> DataFrame:
    """Apply the stop rules of a paged fetch within each run and request key.

    ``pages`` has one row per (run_id, request_key, page) and the flags ``_ok``
    (usable page) and ``_last`` (the fetch ends after this page); it carries
    no bodies, so even a run and set holding a large share of all pages stays
    a small group.  Pages are walked from 1 upward; the walk ends before a
    missing page number or an unusable page, and after a last page.  Returns
    the used pages with their other columns (such as ``seq``).
    """
    per_set = ["run_id", "request_key"]
    ordered = Window.partitionBy(*per_set).orderBy("page")
    whole = Window.partitionBy(*per_set)
    rn = F.col("_rn")
    stop = (
        F.when(F.col("page") != rn, rn - 1)
        .when(~F.col("_ok"), F.col("page") - 1)
        .when(F.col("_last"), F.col("page"))
    )
    return (
        pages.withColumn("_rn", F.row_number().over(ordered))
        .withColumn("_limit", F.min(stop).over(whole))
        .filter(F.col("_ok") & (F.col("_limit").isNull() | (F.col("page") <= F.col("_limit"))))
        .drop("_rn", "_limit", "_ok", "_last")
    )


def paged_cards(
    responses: DataFrame,
    feed: str,
    page_size: int,
    stop_on_short_page: bool,
    as_text: bool = False,
) -> DataFrame:
    """Cards of the used pages of a paged feed, one row per element of ``data``.

    Catalog pages end after the page where ``page * page_size >= totalCount``
    (a missing total counts as 0); set pages end after the first page holding
    fewer than ``page_size`` cards.  Columns: run_id, request_key, page, pos,
    seq, fetched_at, card (VARIANT, or JSON text when ``as_text``).

    The walk runs on per-page flags (a few small columns per page), so a run
    and set holding a large share of all pages is still a small group; the
    used (page, seq) keys then select the bodies to explode.
    """
    keys = ["run_id", "request_key", "page"]
    src = (
        landed(responses, feed)
        .filter(F.col("page") >= 1)
        .select("run_id", "request_key", "page", "seq", "status", "fetched_at", "body")
    )
    # Flags per landed page, computed where the rows are read; only these small
    # columns are shuffled to pick the latest response per page and to walk.
    light = parse(F.col("body"), PAGE_FLAGS_BODY)
    n = F.json_array_length(light["data"])
    ok = (F.col("status") == 200) & (F.coalesce(n, F.lit(0)) > 0)
    if stop_on_short_page:
        last = n < page_size
    else:
        last = F.col("page") * page_size >= F.coalesce(number_from_text(light["totalCount"]), F.lit(0.0))
    flags = latest_by(
        src.select(*keys, "seq", F.coalesce(ok, F.lit(False)).alias("_ok"), F.coalesce(last, F.lit(False)).alias("_last")),
        keys,
    )
    used = _walk(flags)
    # Bodies of used pages only, one copy each: the single shuffle of bodies.
    bodies = src.join(used, [*keys, "seq"], "left_semi").dropDuplicates([*keys, "seq"])
    j = parse(F.col("body"), PAGE_TEXT_BODY if as_text else PAGE_BODY)
    bodies = bodies.withColumn("_j", j)
    elements = text_elements(F.col("_j")["data"]) if as_text else F.col("_j")["data"]
    return bodies.select(*keys, F.posexplode(elements).alias("pos", "card"), "seq", "fetched_at").select(
        "run_id", "request_key", "page", "pos", "seq", "fetched_at", "card"
    )


def catalog_pages(responses: DataFrame, page_size: int = CATALOG_PAGE_SIZE, as_text: bool = True) -> DataFrame:
    """Cards from numbered catalog pages, honouring the stop rules of a paged fetch."""
    return paged_cards(responses, "catalog", page_size, stop_on_short_page=False, as_text=as_text)


def set_pages(responses: DataFrame, page_size: int = SET_PAGE_SIZE, as_text: bool = True) -> DataFrame:
    """Graded cards from offset pages of named sets (short-page and failure stops)."""
    return paged_cards(responses, "sets", page_size, stop_on_short_page=True, as_text=as_text)


# ---------------------------------------------------------------------------
# Lookups (watch, search and mover detail responses)
# ---------------------------------------------------------------------------


def _lookup_elements_variant(data: Column) -> Column:
    arr = F.try_variant_get(data, "$", "array<variant>")
    obj = F.try_variant_get(data, "$", "map<string,variant>")
    return F.when(arr.isNotNull(), arr).when(F.size(obj) > 0, F.array(data))


def _is_object_text(v: Column) -> Column:
    return F.ltrim(v).startswith("{")


def _is_object_variant(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def lookup_results(
    responses: DataFrame,
    feeds: Sequence[str] = LOOKUP_FEEDS,
    first_only: bool = False,
    as_text: bool = True,
    distinct: bool = True,
) -> DataFrame:
    """Card records of lookup responses whose ``data`` is a list, one object or null.

    Only status 200 responses with a JSON-object body count.  A list gives one
    row per object element (``hit`` is its list position), a lone non-empty
    object gives ``hit`` 0.  Columns: seq, feed, run_id, request_key,
    fetched_at, hit, card (JSON text, or VARIANT when ``as_text`` is false).

    With ``distinct`` false, landed copies are not removed: bodies are then
    parsed where they are read and never shuffled, which suits callers whose
    next step is a keyed reduction that identical copies cannot change.
    """
    src = (
        landed(responses, *feeds)
        .filter(F.col("status") == 200)
        .select("seq", "feed", "run_id", "request_key", "fetched_at", "body")
    )
    if distinct:
        src = distinct_landings(src)
    src = src.withColumn("_j", parse(F.col("body"), LOOKUP_TEXT_BODY if as_text else LOOKUP_BODY))
    j = F.col("_j")
    if as_text:
        data = F.ltrim(j["data"])
        elements = (
            F.when(data.startswith("["), F.from_json(j["data"], "array<string>"))
            .when(data.startswith("{") & (data != "{}"), F.array(j["data"]))
        )
        is_object = _is_object_text
    else:
        elements = _lookup_elements_variant(j["data"])
        is_object = _is_object_variant
    out = (
        src.filter(is_object_body(j, F.col("body")))
        .select("seq", "feed", "run_id", "request_key", "fetched_at", F.posexplode(elements).alias("hit", "card"))
        .filter(is_object(F.col("card")))
    )
    if first_only:
        out = out.filter(F.col("hit") == 0)
    return out


# ---------------------------------------------------------------------------
# Market movers
# ---------------------------------------------------------------------------


def mover_lists(responses: DataFrame, categories: Sequence[str] = tuple(MOVER_CATEGORIES)) -> DataFrame:
    """Entries of the market-mover category lists with category rank and position."""
    ranks = F.create_map(*[x for i, c in enumerate(categories) for x in (F.lit(c), F.lit(i + 1))])
    src = latest_by(
        landed(responses, "movers")
        .filter(F.col("status") == 200)
        .select("run_id", "request_key", "seq", "body"),
        ["run_id", "request_key"],
    ).withColumn("_j", parse(F.col("body"), MOVERS_BODY))
    j = F.col("_j")
    lists = F.try_variant_get(
        F.try_element_at(F.try_variant_get(j["data"], "$", "map<string,variant>"), F.col("request_key")),
        "$",
        "array<variant>",
    )
    entries = (
        src.withColumn("category_rank", F.try_element_at(ranks, F.col("request_key")))
        .filter(F.col("category_rank").isNotNull())
        .select(
            "run_id",
            F.col("request_key").alias("category"),
            F.col("category_rank").cast("int").alias("category_rank"),
            F.posexplode(lists).alias("pos", "m"),
        )
    )
    m = F.col("m")

    def text(path: str) -> Column:
        return F.try_variant_get(m, path, "string")

    return entries.select(
        "run_id",
        "category",
        "category_rank",
        "pos",
        F.nullif(text("$.tcgPlayerId"), F.lit("")).alias("tcgplayer_id"),
        text("$.name").alias("name"),
        text("$.setName").alias("set_name"),
        text("$.cardNumber").alias("card_number"),
        text("$.rarity").alias("rarity"),
        text("$.imageUrl").alias("image_url"),
        number_from_variant(F.try_variant_get(m, "$.currentPrice", "variant")).alias("current_price"),
    )


# ---------------------------------------------------------------------------
# Search interest (wide series, one column per requested term)
# ---------------------------------------------------------------------------


def interest_long(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Landed wide interest series as one row per (response, term, date).

    ``request_key`` lists the requested terms, comma-separated.  A term's
    series is the field named exactly like it; for a single-term request whose
    field is missing, the first field other than ``date`` and ``isPartial`` is
    used.  Values are truncated toward zero; null and non-numeric values give
    no row.  Rows flagged ``isPartial`` stay.  With ``distinct`` false,
    landed copies are kept (for callers that reduce by key next), so bodies
    are parsed where they are read and never shuffled.
    """
    src = landed(responses, "interest").filter(F.col("status") == 200).select("seq", "fetched_at", "request_key", "body")
    if distinct:
        src = distinct_landings(src)
    j = parse(F.col("body"), INTEREST_BODY)
    terms = F.split(F.col("request_key"), ",")
    points = src.select(
        "seq",
        "fetched_at",
        F.size(terms).alias("_n_terms"),
        F.posexplode(terms).alias("_term_pos", "term"),
        j["data"].alias("_data"),
    ).select("seq", "fetched_at", "_n_terms", "term", F.explode("_data").alias("_point"))
    point = F.col("_point")
    own = F.try_element_at(point, F.col("term"))
    has_own = F.map_contains_key(point, F.col("term"))
    data_keys = F.filter(F.map_keys(point), lambda k: ~k.isin("date", "isPartial"))
    fallback = F.try_element_at(point, F.try_element_at(data_keys, F.lit(1)))
    value = F.when(has_own, own).when(F.col("_n_terms") == 1, fallback)
    number = F.when(value.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), value.try_cast("double"))
    date = F.substring(F.try_element_at(point, F.lit("date")), 1, 10).try_cast("date")
    return (
        points.select(
            "seq",
            "fetched_at",
            "term",
            date.alias("trend_date"),
            number.try_cast("int").alias("interest"),
        )
        .filter(F.col("interest").isNotNull() & F.col("trend_date").isNotNull())
    )


# ---------------------------------------------------------------------------
# Exchange rates
# ---------------------------------------------------------------------------


def fx_rates(responses: DataFrame, default_mxn: float = 18.5, default_jpy: float = 150.0) -> DataFrame:
    """USD to MXN and JPY from the highest-seq exchange-rate response; always one row."""
    latest = landed(responses, "fx").agg(F.max_by(F.struct("status", "body"), F.col("seq")).alias("r"))
    latest = latest.withColumn("_j", parse(F.col("r.body"), FX_BODY))
    j = F.col("_j")
    usable = (F.col("r.status") == 200) & is_object_body(j, F.col("r.body"))

    def rate(code: str, default: float) -> Column:
        v = number_from_variant(F.try_variant_get(j["rates"], f"$.{code}", "variant"))
        chosen = F.when(usable & v.isNotNull() & (v != 0), v)
        return F.coalesce(chosen, F.lit(default)).cast("double")

    return latest.select(rate("MXN", default_mxn).alias("usd_mxn"), rate("JPY", default_jpy).alias("usd_jpy"))


# ---------------------------------------------------------------------------
# Landing checks
# ---------------------------------------------------------------------------


def response_verdict(feed: Column, request_key: Column, status: Column, body: Column, j: Column) -> Column:
    """Why a landed response is unusable ('network', 'http', 'unparsable', 'empty'), or 'ok'.

    ``j`` is ``body`` parsed with ``CHECK_BODY``, computed in an earlier
    projection so that the conditional branches below do not parse again.
    """
    data = j["data"]
    data_map = F.try_variant_get(data, "$", "map<string,variant>")
    data_arr = F.try_variant_get(data, "$", "array<variant>")
    data_empty = (
        data.isNull()
        | F.is_variant_null(data)
        | (F.coalesce(F.size(data_arr), F.lit(1)) == 0)
        | (F.coalesce(F.size(data_map), F.lit(1)) == 0)
    )
    category = F.try_element_at(data_map, request_key)
    empty = (
        F.when(feed == "fx", F.try_variant_get(j["rates"], "$", "map<string,variant>").isNull())
        .when(
            feed == "movers",
            ~F.coalesce(F.map_contains_key(data_map, request_key), F.lit(False))
            | F.coalesce(F.is_variant_null(category), F.lit(False)),
        )
        .otherwise(data_empty)
    )
    return (
        F.when(status.isNull(), F.lit("network"))
        .when(status != 200, F.lit("http"))
        .when(~is_object_body(j, body), F.lit("unparsable"))
        .when(empty, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def response_validation(responses: DataFrame) -> DataFrame:
    """Classify every landed response (one row per ``seq``) as ok or bad with a reason.

    Each landed row is classified where it is read; only (seq, verdict) and
    the short key columns are shuffled to count the identical copies.
    """
    parsed = last_key_wins(responses).select("seq", "feed", "request_key", "status", "body", parse(F.col("body"), CHECK_BODY).alias("_j"))
    verdict = response_verdict(F.col("feed"), F.col("request_key"), F.col("status"), F.col("body"), F.col("_j"))
    rows = parsed.select("seq", "feed", "request_key", verdict.alias("verdict"))
    return rows.groupBy("seq").agg(
        F.any_value("feed").alias("feed"),
        F.any_value("request_key").alias("request_key"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value("verdict").alias("verdict"),
    ).select("seq", "feed", "request_key", "copies", "verdict")


def landing_lag(responses: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Responses that landed after later fetches, with how far behind they were.

    ``ahead`` is the greatest ``fetched_at`` among responses with a smaller
    ``seq``.  The running maximum is computed in two levels so that no single
    task sees the whole table: per ``seq`` bucket a small table of bucket
    maxima gives the carry-in from earlier buckets, and a window within each
    bucket gives the rest.
    """
    # Partitioning by bucket serves the de-duplication, the bucket maxima and
    # the in-bucket window with a single exchange.
    rows = (
        responses.select("seq", "feed", "fetched_at")
        .withColumn("_bucket", F.floor(F.col("seq") / F.lit(bucket_size)))
        .repartition("_bucket")
        .dropDuplicates(["_bucket", "seq"])
    )
    per_bucket = rows.groupBy("_bucket").agg(F.max("fetched_at").alias("_bmax"))
    carry = per_bucket.select(
        "_bucket",
        F.max("_bmax")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    within = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.greatest(F.col("_carry"), F.col("_inner"))
    return (
        rows.withColumn("_inner", F.max("fetched_at").over(within))
        .join(carry, "_bucket", "left")
        .withColumn("ahead", ahead)
        .filter(F.col("fetched_at") < F.col("ahead"))
        .select(
            "seq",
            "feed",
            "fetched_at",
            "ahead",
            F.floor((F.unix_micros("ahead") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("bigint").alias(
                "lag_seconds"
            ),
        )
    )

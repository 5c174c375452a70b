"""Landed API responses: classify each poll and parse its body into ticks.

One row of ``landed_polls`` is one delivery of one HTTP poll. Bodies are
parsed in place with ``from_json`` and higher-order array functions, so a
poll's body is never shuffled; only the small rows derived from it are.
A redelivered poll carries the same content as its first delivery, so
de-duplicating the derived rows by their key is enough.

The tracked-pair universe is attached as a one-row broadcast (the pair
dimension is a fixed-size table), which lets every per-poll check
run as a row-local expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import latency_ms, order_key, parse_price
from tickflow.schemas import PRICE_SQL, PRIMARY_SOURCE, SECONDARY_SOURCE

TICKER_LIST = "array<struct<symbol:string,price:string>>"
TICKER_SINGLE = "struct<symbol:string,price:string>"
KEYED_QUOTES = "map<string,struct<usd:decimal(38,8)>>"
KEYED_QUOTES_TEXT = "map<string,struct<usd:string>>"
QUOTE = "struct<usd:decimal(38,8)>"
QUOTE_TEXT = "struct<usd:string>"


# Spark writes a value's raw JSON compactly, so a usd given as a JSON string shows as "usd":".
_STRING_USD = r'"usd":"'


def _numbers_only(parsed: Column, body) -> Column:
    """Blank the quote of every entry whose usd is a JSON string rather than a number."""
    # As the only element of an array, the raw map is parsed once for a body and not again for each entry.
    return F.transform(F.array(F.from_json(body, "map<string,string>")), lambda raw: F.transform_values(
        parsed, lambda k, v: F.when(~F.coalesce(raw[k].rlike(_STRING_USD), F.lit(False)), v)))[0]


def keyed_quotes(body) -> Column:
    """A keyed-quote body as map<provider id, struct<usd decimal(38,8)>>, NULL unless it is a JSON object.

    The typed parse reads numbers exactly. It fails for a whole body when any
    value is not an object, so such bodies are read entry by entry instead:
    those entries become NULL quotes, and numbers there pass through a
    double (exact up to 17 significant digits). A usd written as a JSON
    string is not a number, so its quote is NULL too.
    """
    strict = F.from_json(body, KEYED_QUOTES)
    loose = F.transform_values(F.from_json(body, "map<string,string>"), lambda k, v: F.from_json(v, QUOTE))
    return _numbers_only(F.coalesce(strict, loose), body)


def keyed_quote_texts(body) -> Column:
    """Like ``keyed_quotes`` with the usd value as text, to tell a large number from a missing value."""
    strict = F.from_json(body, KEYED_QUOTES_TEXT)
    loose = F.transform_values(F.from_json(body, "map<string,string>"), lambda k, v: F.from_json(v, QUOTE_TEXT))
    return _numbers_only(F.coalesce(strict, loose), body)


# A JSON number as text, for values too large for the exact decimal parse.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"

OK = "OK"
TIMEOUT = "API_TIMEOUT"
ERROR = "ERROR"


def universe(symbol_dim: DataFrame) -> DataFrame:
    """One row: tracked symbols, and provider ids of tracked pairs."""
    tracked = F.col("tracked")
    return symbol_dim.agg(
        F.coalesce(F.collect_set(F.when(tracked, F.col("symbol"))), F.array().cast("array<string>"))
        .alias("_tracked"),
        F.coalesce(F.collect_set(F.when(tracked, F.col("provider_id"))), F.array().cast("array<string>"))
        .alias("_tracked_ids"),
    )


def spread_for_parsing(polls: DataFrame) -> DataFrame:
    """Spread a landed-poll scan over all cores when it has fewer partitions than cores.

    Parsing is CPU-bound per row; a large landing area already scans in
    many splits and is left as it is.
    """
    cores = polls.sparkSession.sparkContext.defaultParallelism
    if polls.rdd.getNumPartitions() < cores:
        return polls.repartition(cores)
    return polls


def _attach_universe(polls: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    return polls.crossJoin(F.broadcast(universe(symbol_dim)))


def _http_ok(status: Column) -> Column:
    return (status >= 200) & (status < 300)


def parse_polls(polls: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    """Add classification and parsed payload columns to every landed poll row.

    Added columns: ``error_class`` ('OK', 'API_TIMEOUT', 'HTTP_<code>' or
    'ERROR'), ``error_message``, ``latency_ms`` (0 unless OK), ``entries``
    (ticker lists: every element with its body position, symbol, price text
    and parsed price), ``single`` (single tickers) and ``quotes`` (keyed
    quotes: provider id and exact usd value, in key order).
    """
    p = _attach_universe(spread_for_parsing(polls), symbol_dim)
    body = F.col("body")
    endpoint = F.col("endpoint")
    is_list = endpoint == "ticker_list"
    # Every body is parsed once, in this projection. The non-deterministic
    # column keeps the optimizer from pushing later filters below it, which
    # would re-run the JSON parsers inside each pushed predicate.
    p = p.select(
        "*",
        F.when(is_list, F.from_json(body, TICKER_LIST)).alias("_list"),
        F.when(is_list, F.expr("json_array_length(body)").isNotNull()).alias("_is_array"),
        F.when(~is_list, F.expr("json_object_keys(body)").isNotNull()).alias("_is_object"),
        F.when(endpoint == "ticker_single", F.from_json(body, TICKER_SINGLE)).alias("_single"),
        F.when(endpoint == "keyed_quotes", keyed_quotes(body)).alias("_quotes"),
        F.when(endpoint == "keyed_quotes", keyed_quote_texts(body)).alias("_qtext"),
        F.monotonically_increasing_id().alias("_parse_barrier"),
    )
    entries = F.when(
        F.col("_is_array") & (endpoint == "ticker_list"),
        F.transform("_list", lambda e, i: F.struct(
            i.alias("position"),
            e["symbol"].alias("symbol"),
            e["price"].alias("price_text"),
            parse_price(e["price"]).alias("price"),
        )),
    )
    keep = [c for c in p.columns if not c.startswith("_") or c == "_tracked"] + ["_tracked_ids"]
    p = p.select(
        *dict.fromkeys(keep),
        entries.alias("entries"),
        F.when(F.col("_is_object"), F.col("_single")).alias("single"),
        F.when(F.col("_is_object"), F.map_entries("_quotes")).alias("quotes"),
        F.when(F.col("_is_object"), F.col("_qtext")).alias("_quote_text"),
        F.monotonically_increasing_id().alias("_parse_barrier"),
    )

    list_problem = (
        F.when(F.col("entries").isNull(), F.lit("body is not a JSON array of objects"))
        .when(F.exists("entries", lambda e: e["symbol"].isNull()), F.lit("an entry has no symbol"))
        # Few entries lack a price; only those are looked up among the tracked pairs.
        .when(F.exists("entries", lambda e: e["price"].isNull()
                       & F.array_contains(F.col("_tracked"), e["symbol"])), F.lit("a tracked pair has no decimal price"))
    )
    single_problem = (
        F.when(F.col("single").isNull(), F.lit("body is not a JSON object"))
        .when(F.col("single.symbol").isNull(), F.lit("no symbol"))
        .when(parse_price(F.col("single.price")).isNull(), F.lit("no decimal price"))
    )
    def _no_usd_number(e):
        text = F.col("_quote_text")[e["key"]]["usd"]
        numeric_text = F.coalesce(text.rlike(NUMBER_TEXT), F.lit(False))
        return F.array_contains(F.col("_tracked_ids"), e["key"]) & e["value"]["usd"].isNull() & ~numeric_text

    quote_problem = (
        F.when(F.col("quotes").isNull(), F.lit("body is not a JSON object"))
        .when(F.exists(F.col("quotes"), _no_usd_number), F.lit("a tracked pair has no usd number"))
    )
    problem = (F.when(endpoint == "ticker_list", list_problem)
               .when(endpoint == "ticker_single", single_problem)
               .when(endpoint == "keyed_quotes", quote_problem)
               .otherwise(F.lit("unknown endpoint")))

    status = F.col("http_status")
    error_class = (
        F.when(F.col("timed_out"), F.lit(TIMEOUT))
        .when(status.isNull() | ~_http_ok(status), F.concat(F.lit("HTTP_"), F.coalesce(status.cast("string"), F.lit("NONE"))))
        .when(problem.isNotNull(), F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    p = p.withColumn("_problem", problem).withColumn("error_class", error_class)
    message = (F.when(F.col("error_class") == OK, F.lit(None).cast("string"))
               .when(F.col("error_class") == ERROR, F.concat(F.lit("ERROR_"), F.col("_problem")))
               .otherwise(F.col("error_class")))
    latency = F.when(F.col("error_class") == OK, latency_ms("requested_at", "fetched_at")).otherwise(
        F.lit(0).cast("long"))
    out = p.withColumn("error_message", message).withColumn("latency_ms", latency)
    cols = [c for c in out.columns if c not in ("_problem", "_quote_text", "_tracked_ids", "_parse_barrier")]
    # Same barrier as above: filters on the class stay above the per-entry checks.
    return out.select(*cols, F.monotonically_increasing_id().alias("_class_barrier")).drop("_class_barrier")


def first_deliveries(polls: DataFrame) -> DataFrame:
    """The delivery that counts for each poll id: the earliest landed (then earliest fetched) row.

    Only (poll_id, landed_at, fetched_at) are read, so the table is small;
    rows derived from bodies are matched to it with ``keep_first_delivery``
    and bodies are never shuffled.
    """
    k = order_key("landed_at", id_col=F.unix_micros("fetched_at"))
    return (polls.groupBy("poll_id")
            .agg(F.min("landed_at").alias("_first_landed"),
                 F.min_by(F.unix_micros("fetched_at"), k).alias("_first_fetched")))


def keep_first_delivery(derived: DataFrame, polls: DataFrame) -> DataFrame:
    """Rows derived from ``polls`` (carrying poll_id, landed_at, fetched_at) of each poll's first delivery."""
    first = first_deliveries(polls)
    cond = ((derived["poll_id"] == first["poll_id"]) & (derived["landed_at"] == first["_first_landed"])
            & (F.unix_micros(derived["fetched_at"]) == first["_first_fetched"]))
    return derived.join(first, cond, "left_semi")


def classify_poll_errors(polls: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    """One row per distinct poll, from its first delivery: failure class, logged message and latency."""
    parsed = parse_polls(polls, symbol_dim).select(
        "poll_id", "source", "endpoint", "error_class", "error_message", "latency_ms",
        "requested_at", "fetched_at", "landed_at")
    return keep_first_delivery(parsed, polls).dropDuplicates(["poll_id"])


def poll_latency_ms(polls: DataFrame) -> DataFrame:
    """Request time of every distinct poll (its first delivery) in whole milliseconds, failed polls included."""
    rows = polls.select("poll_id", "landed_at", "fetched_at",
                        latency_ms("requested_at", "fetched_at").alias("latency_ms"))
    return keep_first_delivery(rows, polls).select("poll_id", "latency_ms").dropDuplicates(["poll_id"])


def _delivered(polls: DataFrame) -> DataFrame:
    return polls.where(~F.col("timed_out") & (F.col("http_status") == 200))


def ticker_list_ticks(polls: DataFrame, symbol_dim: DataFrame, tracked_only: bool = True) -> DataFrame:
    """Ticks of primary all-market ticker lists, one row per (poll_id, position).

    A body that is not an array of objects, or has an element without a
    symbol, yields nothing. With ``tracked_only`` only tracked pairs are
    kept, and a poll in which a tracked pair has no decimal price yields
    nothing; bad prices of other pairs never drop a poll.
    """
    lists = _delivered(polls).where((F.col("source") == PRIMARY_SOURCE) & (F.col("endpoint") == "ticker_list"))
    parsed = parse_polls(lists, symbol_dim)
    well_formed = F.col("entries").isNotNull() & ~F.exists("entries", lambda e: e["symbol"].isNull())
    parsed = parsed.where(well_formed)
    if tracked_only:
        keep = F.filter("entries", lambda e: F.array_contains(F.col("_tracked"), e["symbol"]))
        parsed = (parsed.withColumn("entries", keep)
                  .where(~F.exists("entries", lambda e: e["price"].isNull())))
    rows = (parsed.select("poll_id", "fetched_at", "landed_at", F.explode("entries").alias("e"))
            .select("poll_id", "landed_at", "fetched_at", F.col("e.position").alias("position"),
                    F.col("e.symbol").alias("symbol"), F.col("e.price_text").alias("price_text"),
                    F.col("e.price").alias("price"), F.col("fetched_at").alias("timestamp"),
                    F.lit(PRIMARY_SOURCE).alias("source")))
    return (keep_first_delivery(rows, lists).drop("landed_at", "fetched_at")
            .dropDuplicates(["poll_id", "position"]))


def ticker_single_ticks(polls: DataFrame) -> DataFrame:
    """One tick per delivered single-pair ticker poll whose body holds a symbol and a decimal price."""
    single = F.from_json(F.col("body"), TICKER_SINGLE)
    value = F.try_parse_json("body")
    text = F.lit(True)
    for field in ("symbol", "price"):  # a number is read as text too, but is not a string field
        text &= F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant")) == "STRING"
    is_object = F.expr("json_object_keys(body)").isNotNull()
    singles = _delivered(polls).where(F.col("endpoint") == "ticker_single")
    rows = (singles.select("poll_id", "fetched_at", "landed_at", "source", F.when(is_object & text, single).alias("t"))
            .select("poll_id", "landed_at", "fetched_at", F.col("t.symbol").alias("symbol"),
                    parse_price(F.col("t.price")).alias("price"), F.col("fetched_at").alias("timestamp"), "source")
            .where(F.col("symbol").isNotNull() & F.col("price").isNotNull()))
    return keep_first_delivery(rows, singles).drop("landed_at", "fetched_at").dropDuplicates(["poll_id"])


def keyed_quote_entries(polls: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    """Every (poll, provider id) entry of delivered keyed-quote bodies that are JSON objects.

    ``price`` is the exact usd value rounded to 8 places (NULL beyond the
    price type or when there is no usd number); ``known`` marks ids of the
    pair dimension and ``tracked`` ids of tracked pairs.
    """
    quotes = keyed_quotes(F.col("body"))
    is_object = F.expr("json_object_keys(body)").isNotNull()
    keyed = _delivered(polls).where(F.col("endpoint") == "keyed_quotes")
    entries = (keyed.select("poll_id", "source", "fetched_at", "landed_at", "requested_at",
                            F.explode(F.map_entries(F.when(is_object, quotes))).alias("e"))
               .select("poll_id", "source", "fetched_at", "landed_at", "requested_at",
                       F.col("e.key").alias("provider_id"), F.col("e.value.usd").alias("usd")))
    entries = keep_first_delivery(entries, keyed)
    dim = (symbol_dim.where(F.col("provider_id").isNotNull())
           .select("provider_id", "symbol", F.coalesce("tracked", F.lit(False)).alias("tracked")))
    return (entries.join(F.broadcast(dim), "provider_id", "inner")
            .withColumn("price", F.col("usd").try_cast(PRICE_SQL)))


def keyed_quote_ticks(polls: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    """Secondary ticks from keyed quotes, one per known provider id that holds a usd number."""
    return (keyed_quote_entries(polls, symbol_dim)
            .where(F.col("usd").isNotNull())
            .select("poll_id", "provider_id", "symbol", "price", F.col("fetched_at").alias("timestamp"),
                    F.lit(SECONDARY_SOURCE).alias("source"))
            .dropDuplicates(["poll_id", "provider_id"]))


def profile_payloads(polls: DataFrame) -> DataFrame:
    """Feed check per delivered ticker list: entry count, first five symbols, first three price texts."""
    is_array = F.expr("json_array_length(body)")
    arr = F.from_json(F.col("body"), "array<string>")
    syms = F.transform(F.slice(arr, 1, 5), lambda s: F.get_json_object(s, "$.symbol"))
    prices = F.transform(F.slice(arr, 1, 3), lambda s: F.get_json_object(s, "$.price"))
    lists = _delivered(polls).where(F.col("endpoint") == "ticker_list")
    rows = lists.select("poll_id", "landed_at", "fetched_at", is_array.alias("n_entries"),
                        syms.alias("first_symbols"), prices.alias("first_prices"))
    return (keep_first_delivery(rows, lists).where(F.col("n_entries").isNotNull())
            .drop("landed_at", "fetched_at").dropDuplicates(["poll_id"]))

"""Secrets in documents, told apart by who owns them across the corpus.

Candidates are found by pattern: assignments to names like ``password``, access
key ids, long hexadecimal strings, and, beyond those, bare random-looking
strings. A pattern cannot tell a live credential from the example that every
tutorial repeats, but the corpus can: candidate values are hashed and counted
by the distinct repositories and owners that have them. A value with many
owners is a published example; one that stays with its owner looks live.

Everything is built from DataFrame functions. Positions come from splitting a
text by a pattern: the gaps and the matches between them add up to offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import ROW, read_documents, with_row_keys
from tickflow.session import configure, materialize

#: (kind, pattern, group that holds the value, least length of the value), in the order in which spans at one place are listed.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Bare strings count if they mix digits with letters of both cases and stay with few owners.
KINDS = (*BASE_KINDS, ("bare", r"[A-Za-z0-9_-]{24,}", 0, 24))
MIXED = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"

#: A value that more owners than this have is a published example.
MOST_OWNERS = 3

_SPANS = "array<struct<start:int,place:int,kind:string,stop:int,value:string>>"


#: Lists are built up in blocks of so many items, as every step of an aggregate copies its list.
BLOCK = 256


def bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once for each row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def in_blocks(values: Column, body) -> Column:
    """``body`` of each block of consecutive items of a list that is not empty."""
    return bound(values, lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")), lambda k: body(F.slice(v, k * BLOCK + 1, BLOCK))))


def running(values: Column, join) -> Column:
    """For each item of a list of integers, all up to it joined, for example their sum or greatest."""
    def scan(items: Column) -> Column:
        return F.aggregate(F.slice(items, 2, F.size(items)), F.slice(items, 1, 1), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    def joined(blocks: Column) -> Column:
        before = scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("own"), F.concat(F.array(F.lit(None).cast("int")), before).alias("before")),
                                     lambda b: F.transform(F.coalesce(b["own"], F.array().cast("array<int>")), lambda x: F.when(b["before"].isNull(), x).otherwise(join(b["before"], x)))))

    return bound(in_blocks(values, scan), joined)


def _spans(text: Column, place: int) -> Column:
    """All matches of one kind in a text, as (start, place, kind, stop, value) in code points."""
    kind, pattern, group, least = KINDS[place]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    length = lambda c: F.coalesce(F.length(c), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def placed(pieces: Column) -> Column:
        stops = running(F.transform(pieces, lambda p: F.length(p["gap"]) + length(p["whole"])), lambda a, b: a + b)
        return F.transform(F.arrays_zip(pieces.alias("piece"), stops.alias("stop")), lambda p: F.struct(
            (p["stop"] - length(p["piece"]["whole"])).alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
            p["stop"].alias("stop"), p["piece"]["value"].alias("value")))

    keep = lambda s: (F.length(s["value"]) >= least) & (s["value"].rlike(MIXED) if kind == "bare" else F.lit(True))
    return F.when(text.rlike(pattern), F.filter(bound(pieces, placed), keep).cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _with_alone(spans: Column) -> Column:
    """The spans with a flag ``alone``: no span of another kind than "bare" shares a character with it."""
    known = lambda s, value, other: F.when(s["kind"] != "bare", value).otherwise(F.lit(other))
    reach = running(F.transform(spans, lambda s: known(s, s["stop"], 0)), F.greatest)
    ahead = F.reverse(running(F.reverse(F.transform(spans, lambda s: known(s, s["start"], 2**31 - 1))), F.least))
    each = F.transform(F.arrays_zip(spans.alias("span"), reach.alias("reach"), ahead.alias("ahead")), lambda z: z["span"].withField(
        "alone", (z["reach"] <= z["span"]["start"]) & (z["ahead"] >= z["span"]["stop"])))
    return F.when(F.size(spans) > 0, each).otherwise(F.array())


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                    owner_col: str = "source") -> DataFrame:
    """(id, repo, owner, spans) of every document; ``spans`` lists its candidates by start, then kind."""
    found = F.flatten(F.array(*[_spans(F.col(text_col), place) for place in range(len(KINDS))]))
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo"),
                        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), bound(F.array_sort(found), _with_alone).alias("spans")))


def value_owners(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every candidate value, by the value's hash."""
    each = candidates.select("owner", "repo", F.explode("spans.value").alias("value"))
    return (each.select(F.sha2("value", 256).alias("value_hash"), "owner", "repo").distinct()
            .groupBy("value_hash", "owner").agg(F.count("*").alias("repos"))
            .groupBy("value_hash").agg(F.sum("repos").alias("repos"), F.count("*").alias("owners")))


def scan_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                     owner_col: str = "source", most_owners: int = MOST_OWNERS) -> DataFrame:
    """The secrets of each document that has any: (id, spans).

    ``spans`` is an array of (start, place, kind, stop, value, repos, owners,
    live), by start and then kind; ``live`` says that at most ``most_owners``
    owners have the value. Spans of the kind "bare" are listed only if they are
    live and overlap no other span. A null text has no secrets; a null owner or
    repository counts as one owner or repository; rows with equal ids share one
    list of all their spans. The texts are read once: the candidates, few and
    short, are written to the checkpoint folder before they are counted.
    """
    candidates = materialize(find_candidates(docs, id_col, text_col, repo_col, owner_col).where(F.size("spans") > 0))
    return judge_candidates(candidates, most_owners).withColumnRenamed("id", id_col)


def judge_candidates(candidates: DataFrame, most_owners: int = MOST_OWNERS) -> DataFrame:
    """(id, spans) as ``scan_credentials`` returns them, from stored candidates."""
    span = F.col("span")
    each = (candidates.select("id", F.explode("spans").alias("span"))
            .where((span["kind"] != "bare") | span["alone"])
            .select("id", "span", F.sha2(span["value"], 256).alias("value_hash")))
    live = F.col("owners") <= most_owners
    return (each.join(value_owners(candidates), "value_hash")
            .where((span["kind"] != "bare") | live)
            .select("id", F.struct(*[span[c] for c in ("start", "place", "kind", "stop", "value")], "repos", "owners", live.alias("live")).alias("span"))
            .groupBy("id").agg(F.array_sort(F.collect_set("span")).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with the value of every span replaced: [REDACTED] if it looks live, [EXAMPLE] if many owners have it."""

    def marked(reach: Column) -> Column:
        """The spans that reach beyond all before them, with the end of those."""
        before = lambda k: F.coalesce(F.get(reach, k - 1), F.lit(0))
        each = F.transform(spans, lambda s, k: F.struct(before(k).alias("before"), F.greatest(s["stop"] - F.length(s["value"]), before(k)).alias("begin"),
                                                        s["stop"].alias("stop"), F.when(s["live"], "[REDACTED]").otherwise("[EXAMPLE]").alias("mark")))
        return F.filter(each, lambda m: m["stop"] > m["before"])

    def pieces(block: Column) -> Column:
        """The text up to the last span of a block, each value replaced. It is cut out first: finding a place takes longer the further back it lies."""
        first, last = block[0]["before"], F.element_at(block, -1)["stop"]
        return bound(F.substring(text, first + 1, last - first), lambda own: F.array_join(F.transform(
            block, lambda m: F.concat(F.substring(own, m["before"] - first + 1, m["begin"] - m["before"]), m["mark"])), ""))

    end = F.array_max(F.transform(spans, lambda s: s["stop"]))
    clean = F.concat(F.array_join(in_blocks(bound(running(F.transform(spans, lambda s: s["stop"]), F.greatest), marked), pieces), ""),
                     F.substring(text, end + 1, F.length(text)))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def redact_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents with the values of their secrets replaced, all columns kept. Each row has its own secrets, whatever its id."""
    rows = with_row_keys(docs)
    found = scan_credentials(rows, ROW, text_col, **options).withColumnRenamed(ROW, "_found_row")
    text = F.when(F.col("_found_row").isNull(), rows[text_col]).otherwise(redact(rows[text_col], found["spans"]))
    return (rows.join(found, rows[ROW] == F.col("_found_row"), "left")
            .select(*[text.alias(c) if c == text_col else rows[c] for c in docs.columns]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def credentials_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each kind per document, a digest of the plain matches and the list of all spans."""
    docs = read_documents(configure(spark), data_dir)
    # Ids can be null or repeated, so each row is numbered; all rows are stored, without their texts.
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    rows = materialize(find_candidates(numbered.withColumn("_id", F.struct(ROW, "doc_id")), "_id"))
    found = judge_candidates(rows.where(F.size("spans") > 0).withColumn("id", F.col(f"id.{ROW}"))).withColumnRenamed("id", ROW)
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (rows.select("id.*").join(found, ROW, "left").select("doc_id", spans.alias("spans"))
            .select("doc_id", *[of(kind[0]) for kind in BASE_KINDS],
                    F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "bare")), 256).alias("base_sha256"),
                    _listed(F.col("spans")).alias("spans"),
                    F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live")))

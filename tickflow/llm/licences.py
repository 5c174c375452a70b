"""Licences of files, from their own texts or from the nearest directory above.

A file states its licence in one of four ways, tried in this order: an SPDX
identifier; in a licence file (LICENSE, COPYING and the like), the licence's name
in the title; the text of a licence, as the whole of a licence file, or in another
file as a passage or the comment at its head; or a sentence that puts the file under a
licence by name. Names count with their version and variant, and texts are
compared by the cosine of their TF-IDF vectors of word pairs with the full texts
in ``licence_texts``, so that licences that read alike are told apart.

What a licence file states also holds for its directory: a file that states
nothing takes the licence of the nearest directory above it. All steps are
DataFrame functions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import materialize

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][a-z0-9.-]*)?$"
#: A text is that of a licence if its cosine to it is at least this.
SIMILARITY = 0.6

_GNU = r"(?:gnu )?(?:(?:affero|lesser|library) )?(?:general public licen[cs]e|gpl)|agpl|lgpl"
_VERSION = r"(?: ?v ?| version )?"
#: Names of licences in plain words, each with its version.
_NAMES = "|".join([
    rf"version [1-3](?:\.[01])? of the (?:{_GNU})",
    rf"(?:{_GNU})(?: a?l?gpl)?(?: as published by the free software foundation)?(?: either)?{_VERSION} ?[1-3](?:\.[01])?",
    r"apache(?: software)?(?: licen[cs]e)?(?: v ?| version )? ?2(?:\.0)?",
    rf"(?:mozilla public licen[cs]e|mpl)(?: mpl)?{_VERSION} ?[12]\.[01]",
    r"(?:cc|creative commons)(?: cc)? (?:by|attribution)(?: (?:nc|noncommercial|non commercial))?(?: (?:sa|sharealike|share alike|nd|noderivatives|noderivs))? [1-4]\.[05]",
    r"attribution(?: (?:noncommercial|non commercial))?(?: (?:sharealike|share alike|noderivatives|noderivs))? [1-4]\.[05]",
    r"(?:cc0|creative commons zero)(?: v?1\.0)?", r"(?:bsd )?[23] clause(?: bsd)?", r"(?:the )?isc licen[cs]e", r"(?:mit|expat) licen[cs]e",
])
_STATED = rf"(?:licen[cs]ed|released|distributed|available|published|redistribute it and or modify it|terms|governed|covered) (?:under|of|by) (?:(?!under )[^ ]+ ){{0,8}}?({_NAMES})(?= |$)"
_DIRECT = rf"licen[cs]ed?(?: is| under| the){{0,3}} ({_NAMES}|mit|isc)(?= |$)"
_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
#: The short licences from their first to their last words.
_PASSAGE = (r"(?:permission is hereby granted|permission to use copy|redistribution and use in source)(?: [^ ]+){10,400}?"
            r" (?:dealings (?:in|with) the software|such damage|performance of this software)")
_TITLE = rf"^ ?(?:[^ ]+ ){{0,8}}?({_NAMES})(?= |$)"
_SPDX = r"(?i)SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+)"
#: Comment lines and blank lines from the start, or one comment over several lines.
_HEAD = r"^\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:(?:#|//|--|;|%)[^\n]*+\s*+)++)"


def _plain(text: Column) -> Column:
    """Lower-case words between single blanks; full stops stay inside numbers."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"\.(?![0-9])", " "), r"[^\p{L}\p{N}.]+", " ")


def _identifier(name: Column) -> Column:
    """The SPDX identifier of a name that ``_NAMES`` found."""
    number = F.regexp_extract(name, r"([0-9](?:\.[0-9])?)(?: of the .*)?$", 1)
    version = F.when(F.instr(number, ".") > 0, number).otherwise(F.concat(number, F.lit(".0")))
    has = name.rlike
    gnu = F.when(has("affero|agpl"), "AGPL-").when(has("lesser|library|lgpl"), "LGPL-").otherwise("GPL-")
    variant = F.concat(F.when(has(r"\bnc\b|non ?commercial"), "-NC").otherwise(""),
                       F.when(has(r"\bsa\b|share ?alike"), "-SA").when(has(r"\bnd\b|noderiv"), "-ND").otherwise(""))
    return (F.when(name == "", None).when(has("general public|gpl"), F.concat(gnu, version)).when(has("apache"), "Apache-2.0")
            .when(has("mozilla|mpl"), F.concat(F.lit("MPL-"), version)).when(has("cc0|commons zero"), "CC0-1.0")
            .when(has("attribution|^cc"), F.concat(F.lit("CC-BY"), variant, F.lit("-"), version))
            .when(has("clause"), F.concat(F.lit("BSD-"), F.regexp_extract(name, "([23]) clause", 1), F.lit("-Clause")))
            .when(has("isc"), "ISC").when(has("mit|expat"), "MIT"))


def _header(text: Column) -> Column:
    """The comment at the head of a file; empty if there is none."""
    return F.regexp_extract(text, _HEAD, 0)


def match_texts(blocks: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(key, licence, similarity) of the blocks (key, text) that are the text of a licence; the first by name if several match best."""
    known = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in resources.files("tickflow.llm").joinpath("licence_texts").iterdir()]

    def pairs(texts: DataFrame, key: str) -> DataFrame:
        words = texts.select(key, F.split(F.trim(_plain(F.col("text"))), " ").alias("words"))
        return words.select(key, F.explode(F.array_distinct(F.zip_with("words", F.slice("words", 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b)))).alias("term"))

    terms = pairs(blocks.sparkSession.createDataFrame(known, "licence string, text string"), "licence")
    rarity = lambda n: F.log((1 + F.lit(len(known))) / (1 + n)) + 1
    weights = terms.groupBy("term").agg(F.collect_list("licence").alias("licences"), rarity(F.count("*")).alias("weight"))
    lengths = terms.join(weights, "term").groupBy("licence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("other"))
    weighed = pairs(blocks, "key").join(F.broadcast(weights), "term", "left").withColumn("square", F.coalesce("weight", rarity(F.lit(0))) ** 2)
    names = sorted(name for name, _ in known)
    sums = weighed.groupBy("key").agg(F.sum("square").alias("own"), *[F.sum(F.when(F.array_contains("licences", n), F.col("square"))).alias(n) for n in names])
    each = sums.select("key", "own", F.explode(F.array(*[F.struct(F.lit(n).alias("licence"), F.col(f"`{n}`").alias("common")) for n in names])).alias("at"))
    return (each.select("key", "own", "at.*").where("common is not null").join(F.broadcast(lengths), "licence")
            .withColumn("similarity", F.round(F.col("common") / F.sqrt("own") / F.col("other"), 9)).where(F.col("similarity") >= similarity)
            .groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "licence")).alias("best"))
            .select("key", "best.licence", (-F.col("best.rank")).alias("similarity")))


def find_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(path, licence, similarity, basis, holder) of every file.

    ``basis`` is "notice" for a file that states a licence itself, "inherited"
    for one that takes the licence of a directory above, whose licence file is
    then the ``holder``, and null for one without a licence. ``similarity`` is 1
    for a licence stated by name. Of several licence files in a directory the first by
    path decides. A null text states nothing, a null path has no
    directories; rows with equal paths are one file. Other columns are ignored.
    """
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    text, plain = F.col("text"), _plain(F.col("text"))
    of_licence = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    spdx = F.regexp_replace(F.regexp_extract(text, _SPDX, 1), r"(?:-only|-or-later|\+)$", "")
    title = F.when(of_licence, _identifier(F.regexp_extract(plain, _TITLE, 1)))
    named = F.coalesce(F.when(spdx != "", spdx), title)
    passage = F.regexp_extract(plain, _PASSAGE, 0)
    block = F.when(named.isNull(), F.when(of_licence, text).when(passage != "", passage).otherwise(_header(text)))
    sentence = F.coalesce(*[_identifier(F.regexp_extract(plain, p, 1)) for p in (_STATED, _DIRECT)], F.when(F.instr(plain, _GRANT) > 0, "MIT"))
    stated = materialize(files.where("path is not null and text is not null")
                         .select("path", named.alias("named"), F.when(block != "", block).alias("text"), sentence.alias("sentence"))
                         .where("named is not null or text is not null or sentence is not null")
                         .withColumn("key", F.struct("path", F.xxhash64("text"))))
    matched = match_texts(stated.where("text is not null").select("key", "text"), similarity).withColumnRenamed("licence", "matched")
    ways = F.when(F.col("named").isNotNull(), 1).when(F.col("matched").isNotNull(), 2).otherwise(3)
    own = (stated.select("path", "key", "named", "sentence").join(matched, "key", "left")
           .select("path", ways.alias("way"), F.coalesce("named", "matched", "sentence").alias("licence"),
                   F.when(ways == 2, F.col("similarity")).otherwise(1.0).alias("similarity"))
           .where("licence is not null").groupBy("path").agg(F.min(F.struct("way", (-F.col("similarity")).alias("rank"), "licence")).alias("best"))
           .select("path", "best.licence", (-F.col("best.rank")).alias("similarity")))
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    holders = (own.where(F.element_at(parts, -1).rlike(LICENCE_FILE))
               .groupBy(directory.alias("directory")).agg(F.min(F.struct("path", "licence", "similarity")).alias("holder")))
    depth = F.explode(F.sequence(F.lit(0), F.size(parts) - 1))
    names = files.select("path").distinct()
    above = (names.where("path is not null").join(own.select("path"), "path", "left_anti").select("path", depth.alias("depth"))
             .select("path", "depth", F.array_join(F.slice(parts, 1, F.col("depth")), "/").alias("directory"))
             .join(holders, "directory").groupBy("path").agg(F.max_by("holder", "depth").alias("holder"))
             .select("path", "holder.licence", "holder.similarity", F.lit("inherited").alias("basis"), F.col("holder.path").alias("holder")))
    found = own.select("*", F.lit("notice").alias("basis"), F.lit(None).cast("string").alias("holder")).unionByName(above)
    return names.join(found, "path", "left").withColumnRenamed("path", path_col)

"""Credentials in texts, found through an inverted index of trigrams.

A text can only match a rule if it holds certain three-letter pieces: for
``(password|token)=`` these are all of ``pas, ass, ...`` or all of ``tok, oke, ken``.
Those Boolean queries are derived from the rules' patterns.  Their trigrams are
indexed over all texts, the postings are intersected, and only the texts left are
searched.  A rule without mandatory trigrams, like a run of hexadecimal digits, is
searched in every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.llm.tables import read, rows_with, saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``at_least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are taken whole, so asking for 24 digits at once finds the same ones.
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams, in lower case, that every match of ``pattern`` holds: all of one of the sets.

    Empty if some match may hold none.
    """
    found: list[tuple[frozenset[str], str]] = [(frozenset(), "")]

    def pieces(text: str) -> frozenset[str]:
        return frozenset(text[i : i + 3] for i in range(len(text) - 2))

    def walk(nodes, found):
        for op, value in nodes:
            if op is ops.LITERAL:
                found = [(have, text + chr(value).lower()) for have, text in found]
            elif op is ops.SUBPATTERN:
                found = walk(value[3], found)
            elif op is ops.BRANCH:
                found = [x for branch in value[1] for x in walk(branch, found)]
            elif op is ops.MAX_REPEAT and value[:2] == (0, 1) and len(value[2]) == 1 and value[2][0][0] is ops.LITERAL:
                found = found + walk(value[2], found)
            else:
                found = [(have | pieces(text), "") for have, text in found]
        return found

    sets = {have | pieces(text) for have, text in walk(parser.parse(pattern), found)}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Texts that hold the trigrams of a rule: ``kind, doc_id``."""
    wanted = [(r.kind, n, t, len(s)) for r in rules for n, s in enumerate(trigram_query(r.pattern)) for t in s]
    queries = texts.sparkSession.createDataFrame(wanted, "kind string, way int, trigram string, needed int")
    # Searching a text for each trigram in turn is much cheaper than a pattern that tries all of them at every letter.
    held = F.array(*[F.when(F.col("lower").contains(t), t) for t in sorted({t for _, _, t, _ in wanted})])
    lower = texts.select("doc_id", F.lower("text").alias("lower")).select("doc_id", held.alias("held"))
    postings = saved(lower.select("doc_id", F.explode_outer("held").alias("trigram")).where("trigram is not null"), "postings")
    return (
        postings.join(F.broadcast(queries), "trigram")
        .groupBy("doc_id", "kind", "way", "needed").agg(F.count_distinct("trigram").alias("held"))
        .where("held = needed").select("kind", "doc_id").distinct()
    )


def spans(texts: DataFrame, rule: Rule) -> DataFrame:
    """All matches of a rule, leftmost first and not overlapping: ``doc_id, kind, start, end`` in characters."""
    # Each piece runs from the end of one match to the end of the next.
    plain = rule.pattern.removeprefix("(?i)")
    flags = "(?is)" if plain != rule.pattern else "(?s)"
    pieces = F.regexp_extract_all("text", F.lit(rf"{flags}\G.*?(?:{plain})"), F.lit(0))
    so_far = Window.partitionBy("doc_id", "copy").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (
        # Few texts hold a match, and looking for the first one is cheaper than cutting the text into pieces.
        texts.where(F.col("text").rlike(rule.pattern))
        .withColumn("copy", F.monotonically_increasing_id())
        .select("doc_id", "copy", F.posexplode_outer(pieces).alias("number", "piece"))
        .where("piece is not null")
        .select(
            "doc_id", "copy", "number", F.length("piece").alias("size"),
            F.length(F.regexp_extract("piece", rule.pattern, 0)).alias("match_size"),
            F.length(F.regexp_extract("piece", rule.pattern, rule.group)).alias("value_size"),
        )
        .withColumn("end", F.sum("size").over(so_far))
        .where(F.col("value_size") >= rule.at_least)
        .select("doc_id", F.lit(rule.kind).alias("kind"), (F.col("end") - F.col("match_size")).alias("start"), "end")
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Find every rule's matches in whole texts: ``doc_id, kind, start, end``, ends exclusive.

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts hold nothing.  Rows
    without a ``doc_id`` take no part.  Matches of different kinds may overlap; rows
    that repeat a document repeat no match.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = [spans(texts, rule) for rule in rules if rule not in indexed]
    if indexed:
        likely = saved(candidates(texts, indexed), "candidates")
        likely_texts = saved(rows_with(texts, "doc_id", likely.select("doc_id").distinct()), "likely_texts")
        for rule in indexed:
            found.append(spans(rows_with(likely_texts, "doc_id", likely.where(F.col("kind") == rule.kind).select("doc_id")), rule))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.distinct()


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their places, and all places.

    Places read ``kind:start:end`` and are joined by commas, by start and then by
    the order of the rules.
    """
    docs = read(spark, folder, "documents")
    rules = BASE_RULES + MORE_RULES
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    place = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("place"))
    found = saved(find_secrets(docs, rules), "secrets").groupBy(F.col("doc_id").alias("found_in")).agg(F.sort_array(F.collect_list(place)).alias("places"))
    places = F.coalesce("places", F.array().cast("array<struct<start:bigint,order:bigint,place:string>>"))
    base = F.filter(places, lambda p: p["order"] <= len(BASE_RULES))

    def joined(some):
        return F.array_join(F.transform(some, lambda p: p["place"]), ",")

    def count(number):
        return F.size(F.filter(places, lambda p: p["order"] == number)).cast("long")

    counts = [count(number).alias(f"n_{rule.kind}") for number, rule in enumerate(BASE_RULES, 1)]
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("found_in"), "left").select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(places).alias("spans")
    )

"""Lines that repeat an earlier line but for one word, by deletion neighbourhoods.

Two lines are one word apart if dropping a word from one gives the other, or
dropping one from each gives the same.  So every line emits a hash of each of its
shortened forms, and of itself, and equal hashes are joined.  Most lines have no
near copy at all and needn't emit anything: one changed word leaves the first or the
last half of a line as it was, so only lines that share a half with another go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.llm.tables import read, rows_with, saved, small

#: Shorter lines only count as repeats when no word differs: one word is too much of them.
MIN_WORDS = 5


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _words(line: Column) -> Column:
    """Hashes of a line's words, lower-cased."""
    return F.transform(F.array_remove(F.split(F.lower(line), r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode_outer(_split(F.col("text"))).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", "line", _words(F.col("line")).alias("words"))


def _halves(words: Column) -> Column:
    """Hashes of the first and last half, as for a line of this length and of one word more."""
    def half(longer: int) -> list[Column]:
        size = F.size(words) + longer
        part = F.floor(size / 2).cast("int")
        return [F.xxhash64(F.lit("first"), size, F.slice(words, 1, part)), F.xxhash64(F.lit("last"), size, F.slice(words, -part, part))]

    return F.array(*half(0), *half(1))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of which an earlier line is a copy but for at most one word.

    ``docs`` needs ``doc_id`` and ``text``.  A word may be changed, added or dropped;
    case and white space don't matter.  Lines under ``MIN_WORDS`` words must be equal and
    hold a letter, so that brackets, rules and list marks stay.
    Returns ``doc_id, line_no, first_doc_id, first_line_no, edits``: each repeated
    line (numbered from 0) with the earliest such line, by document and line number.

    Null and empty texts have no such lines.  Rows without a ``doc_id`` take no part;
    a row that repeats a document adds no lines.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    long_enough = F.size("words") >= MIN_WORDS
    compared = long_enough | F.col("line").rlike(r"\p{L}")
    hashed = _lines(docs).select(
        "doc_id", "line_no", F.when(compared, F.xxhash64("words")).alias("whole"), F.when(long_enough, _halves(F.col("words"))).alias("halves")
    )
    # Filtered once written: a filter on the hashes would have Spark compute them twice.
    lines = saved(hashed, "lines").where("whole is not null")
    place = F.struct("doc_id", "line_no")
    # Equal lines are one from here on, however often they come.
    firsts = saved(lines.groupBy("whole").agg(F.min(place).alias("first"), F.max(place).alias("last")), "firsts")
    halves = lines.select("whole", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low != high").select("half")
    partnered = saved(halves.join(small(saved(shared, "halves")), "half", "left_semi").select("whole").distinct(), "partnered")
    near = _one_word_apart(docs, firsts.join(small(partnered), "whole", "left_semi").select("first.*", "whole"))

    exact = firsts.where("first != last").select("whole", F.struct(F.lit(0).alias("edits"), "first").alias("found"))
    close = near.select("whole", F.struct(F.lit(1).alias("edits"), "first").alias("found"))
    # A line's earliest near copy comes first; else its own first occurrence stays.
    earlier = exact.unionByName(close).groupBy("whole").agg(F.min_by("found", F.struct("found.first", "found.edits")).alias("found"))
    return (
        lines.join(small(saved(earlier, "earlier")), "whole").where(F.struct("doc_id", "line_no") > F.col("found.first"))
        .select("doc_id", "line_no", F.col("found.first.doc_id").alias("first_doc_id"), F.col("found.first.line_no").alias("first_line_no"), "found.edits")
        .distinct()
    )


def _one_word_apart(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """For each of the distinct ``lines``, the earliest one before it that is one word apart."""
    lines = saved(lines, "near-lines")
    texts = rows_with(docs, "doc_id", saved(lines.select("doc_id").distinct(), "near-docs"))
    words = saved(_lines(texts).drop("line").withColumn("whole", F.xxhash64("words")).join(small(lines), ["doc_id", "line_no", "whole"], "left_semi").distinct(), "near-words")
    # What stands before and after each word is hashed by position, from the left and
    # from the right, so a line of n words emits 2 n + 1 hashes at a cost of order n.
    each = words.select("doc_id", "line_no", "whole", F.size("words").alias("size"), F.posexplode_outer("words").alias("at", "word"))
    order = Window.partitionBy("doc_id", "line_no").orderBy("at")
    from_left = F.xxhash64("word", "at")
    from_right = F.xxhash64("word", F.col("size") - F.col("at"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    parts = each.select(
        "doc_id", "line_no", "whole", "size", "at", from_left.alias("own_left"), from_right.alias("own"),
        F.coalesce(F.bit_xor(from_left).over(before), F.lit(0)).alias("left"), F.coalesce(F.bit_xor(from_right).over(after), F.lit(0)).alias("right"),
    )
    nothing = F.lit(0).cast("long")
    forms = F.array(
        F.xxhash64("left", "right", F.col("size") - 1),  # without this word
        F.xxhash64("left", F.col("right").bitwiseXOR(F.col("own")), "size"),  # the line itself, parted before this word
        F.when(F.col("at") == F.col("size") - 1, F.xxhash64(F.col("left").bitwiseXOR(F.col("own_left")), nothing, "size")),  # and at its end
    )
    variants = parts.select(F.struct("doc_id", "line_no").alias("place"), "whole", F.explode(forms).alias("variant")).where("variant is not null")
    hubs = variants.groupBy("variant").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last").select("variant", "first")
    pairs = variants.join(small(saved(hubs, "variants")), "variant").where("place > first").select("place", "whole", "first").distinct()
    own = words.select(F.struct("doc_id", "line_no").alias("place"), F.col("words").alias("own"))
    other = words.select(F.struct("doc_id", "line_no").alias("first"), F.col("words").alias("other"))
    return (
        pairs.join(own, "place").join(other, "first").where(_apart(F.col("own"), F.col("other")))
        .groupBy("whole").agg(F.min("first").alias("first"))
    )


def _apart(a: Column, b: Column) -> Column:
    """Whether two arrays become equal by changing, adding or dropping one element."""
    unlike = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False)).cast("int")
    at = F.greatest(unlike, F.lit(1))
    rest_a, rest_b = F.slice(a, at, F.size(a)), F.slice(b, at, F.size(b))
    tail_a, tail_b = F.slice(a, at + 1, F.size(a)), F.slice(b, at + 1, F.size(b))
    return (unlike > 0) & ((tail_a == tail_b) | (rest_a == tail_b) | (tail_a == rest_b))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that repeat earlier ones: ``doc_id, text, n_lines, n_dropped``."""
    repeated = saved(repeated_lines(docs), "repeated")
    by_doc = repeated.groupBy(F.col("doc_id").alias("repeats_in")).agg(F.collect_list("line_no").alias("dropped"))
    by_doc = F.broadcast(by_doc) if repeated.count() <= 1_000_000 else by_doc
    lines = _split(F.col("text"))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(numbers, "dropped"), lambda n: F.get("lines", n))
    return docs.select("doc_id", "text", lines.alias("lines")).join(by_doc, F.col("doc_id") == F.col("repeats_in"), "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines."""
    return without_repeated_lines(read(spark, folder, "documents"))

"""What the stored listings tell about homes over time: reposts, supply, prices against
the market, and how rents move.

Dates are the first ten characters of a text column, where they form a valid date
written YYYY-MM-DD.  Sites are compared exactly and needn't be cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.operators.components import connected_components
from placerank.plans.scoring import rental_ratio
from placerank.sources.tables import Tables
from placerank.workspace import materialize, new_run_dir

#: Size of the rent sketches: their ranks are off by about 0.4 %, where 1 % is allowed.
SKETCH_SIZE = 800


def day_of(text: str) -> Column:
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


# ----------------------------------------------------------------------------
# Reposts
# ----------------------------------------------------------------------------

def repost_histories_of(listings: DataFrame) -> DataFrame:
    """One row per home: all postings that reposts link, directly or through others.

    Returns ``first_id, postings, first_posted, last_updated, lowest_price, highest_price``.
    Links also lead through ids that aren't stored; circles and postings that name
    themselves do no harm.
    """
    per_posting = listings.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("create_date").alias("first_posted"), F.max("last_updated").alias("last_updated"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
    )
    links = connected_components(listings.where("id IS NOT NULL AND repost_of IS NOT NULL").select("id", "repost_of"))
    homes = per_posting.join(links, F.col("id") == F.col("node"), "left").withColumn("home", F.coalesce("component", "id"))
    return homes.groupBy("home").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("postings"), F.min("first_posted").alias("first_posted"),
        F.max("last_updated").alias("last_updated"), F.min("lowest_price").alias("lowest_price"), F.max("highest_price").alias("highest_price"),
    ).drop("home")


def repost_histories(spark: SparkSession, root: str) -> DataFrame:
    """The postings of each home, with how long and at what prices it was offered."""
    return repost_histories_of(Tables(spark, root).listings)


# ----------------------------------------------------------------------------
# Supply
# ----------------------------------------------------------------------------

def homes_on_offer_of(listings: DataFrame) -> DataFrame:
    """Postings on offer per site and day: ``site, day, on_offer, posted, ended``.

    A posting counts from its first ``create_date`` to its last ``last_updated``.  Only the
    days on which something starts or ends are summed; the days between carry the number on.
    """
    dated = listings.select("site", "id", day_of("create_date").alias("first"), day_of("last_updated").alias("last"))
    postings = (
        dated.where("first IS NOT NULL AND last IS NOT NULL").groupBy("site", "id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <= last")
    )
    turns = postings.select("site", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("posted"), F.lit(0).alias("ended")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("posted"), F.lit(1).alias("ended")),
    )))
    by_day = Window.partitionBy("site").orderBy("day")
    steps = (
        turns.groupBy("site", "day").agg(F.sum("posted").alias("posted"), F.sum("ended").alias("ended"))
        .withColumn("left", F.sum(F.col("posted") - F.col("ended")).over(by_day))
        .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day"))
    )
    on_day = F.col("day") == F.col("step_day")
    return (
        steps.withColumnRenamed("day", "step_day").select("*", F.explode(F.sequence("step_day", F.when(F.col("left") > 0, F.col("until")).otherwise(F.col("step_day")))).alias("day"))
        .select(
            "site", "day", (F.col("left") + F.when(on_day, F.col("ended")).otherwise(0)).alias("on_offer"),
            F.when(on_day, F.col("posted")).otherwise(0).alias("posted"), F.when(on_day, F.col("ended")).otherwise(0).alias("ended"),
        )
    )


def homes_on_offer(spark: SparkSession, root: str) -> DataFrame:
    """How many homes are on offer per site and day."""
    return homes_on_offer_of(Tables(spark, root).listings)


# ----------------------------------------------------------------------------
# Prices against the market
# ----------------------------------------------------------------------------

def price_against_market_of(listings: DataFrame) -> DataFrame:
    """Each posting's price per square foot beside the latest earlier median of its market.

    A market is a site and a number of bedrooms; its medians are weekly.  Each week is
    linked to the one before it that has postings, so postings meet the market by an equal
    key and no search over earlier weeks is needed.
    """
    usable = listings.where("price > 100 AND bedrooms IS NOT NULL AND square_feet > 0 AND site IS NOT NULL").select(
        "id", "site", "bedrooms", F.date_trunc("week", day_of("create_date")).cast("date").alias("week"),
        (F.col("price") / F.col("square_feet")).alias("price_per_sqft"),
    ).where("week IS NOT NULL")
    weeks = usable.groupBy("site", "bedrooms", "week").agg(F.median("price_per_sqft").alias("median"))
    earlier = Window.partitionBy("site", "bedrooms").orderBy("week")
    market = weeks.select(
        "site", "bedrooms", "week", F.lag("week").over(earlier).alias("market_week"), F.lag("median").over(earlier).alias("market_median")
    )
    return usable.join(market, ["site", "bedrooms", "week"]).select(
        "id", "site", "bedrooms", "week", "price_per_sqft", "market_week", "market_median",
        (F.col("price_per_sqft") / F.col("market_median")).alias("times_market"),
    )


def price_against_market(spark: SparkSession, root: str) -> DataFrame:
    """How every stored posting's price compares with the market just before it appeared."""
    return price_against_market_of(Tables(spark, root).listings)


# ----------------------------------------------------------------------------
# How rents move
# ----------------------------------------------------------------------------

def rent_summaries_of(listings: DataFrame, bedrooms: int = 2) -> DataFrame:
    """One summary per site and day: ``site, day, n, rents``, the last being a mergeable quantile sketch."""
    usable = (F.col("price") > 100) & (F.col("bedrooms") == bedrooms) & (F.col("square_feet") != 0)
    rents = listings.where(usable).select(
        "site", day_of("create_date").alias("day"), rental_ratio().alias("ratio")
    )
    return rents.where("day IS NOT NULL AND ratio IS NOT NULL").groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("ratio", SKETCH_SIZE).alias("rents")
    )


def rent_trend_of(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Median and 90th percentile of the rents of the last ``days`` days, per site and day with rents.

    Only the summaries are read.  Each is copied to the days whose span it lies in.
    """
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spans = summaries.select("site", ends.alias("day"), "n", "rents").join(summaries.select("site", "day"), ["site", "day"], "left_semi")
    merged = spans.groupBy("site", "day").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("rents", SKETCH_SIZE).alias("rents"))
    return merged.select(
        "site", "day", "n", *[F.kll_sketch_get_quantile_double("rents", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))]
    )


def rent_trend(spark: SparkSession, root: str, bedrooms: int = 2, days: int = 28, summaries: str | None = None) -> DataFrame:
    """How rents per square foot times bedrooms move per site.

    Writes the daily summaries to the folder ``summaries`` (default: a fresh work folder);
    ``rent_trend_of`` answers any other span from them.
    """
    folder = summaries or f"{new_run_dir(spark, 'rent_trend')}/summaries"
    rent_summaries_of(Tables(spark, root).listings, bedrooms).write.mode("overwrite").parquet(folder)
    return rent_trend_of(spark.read.parquet(folder), days)


# ----------------------------------------------------------------------------
# Estimated prices
# ----------------------------------------------------------------------------

#: What a price depends on, in the order in which it is explained, and the number of
#: postings that count as having no effect of their own when a group's is estimated.
RENT_FACTORS = (("site",), ("bedrooms",), ("size",), ("site", "bedrooms"), ("site", "size"))
DOUBT = 10


def estimate_rents_of(listings: DataFrame, hold_out: int = 5) -> DataFrame:
    """What each posting should cost by the other ones: ``id, price, held_out, estimate``.

    On a logarithmic scale an estimate is the median price plus an effect for each of
    ``RENT_FACTORS``, learnt one after the other from what the earlier ones leave over.
    Groups with few postings get smaller effects, and unknown values are a group of their
    own, so every posting has an estimate.  Ids divisible by ``hold_out`` are not learnt from.
    """
    size = F.when(F.col("square_feet") > 0, F.round(4 * F.log("square_feet")))
    rows = listings.select("id", "price", "site", "bedrooms", size.alias("size"), F.coalesce(F.col("id") % hold_out == 0, F.lit(False)).alias("held_out"))
    known = rows.where(~F.col("held_out") & (F.col("price") > 100)).withColumn("left", F.log("price"))
    # From here on a group of postings is a row with the sum of their logarithms.
    every = ["site", "bedrooms", "size"]
    start = known.agg(F.percentile_approx("left", 0.5, 10_000)).first()[0]
    known = materialize(known.groupBy(*every).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("left") - F.lit(start)).alias("left")))
    estimate = F.lit(start)
    for number, factor in enumerate(RENT_FACTORS):
        name = f"effect_{number}"
        effects = materialize(known.groupBy(*factor).agg((F.sum("left") / (F.sum("n") + DOUBT)).alias(name)))
        known, rows = (_with_effect(df, effects, factor, name) for df in (known, rows))
        known = known.withColumn("left", F.col("left") - F.col("n") * F.col(name))
        estimate = estimate + F.col(name)
    return rows.select("id", "price", "held_out", F.exp(estimate).alias("estimate"))


def _with_effect(df: DataFrame, effects: DataFrame, factor: tuple[str, ...], name: str) -> DataFrame:
    keyed = effects.select(name, *[F.col(c).alias(f"_{c}") for c in factor])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in factor]
    return df.join(keyed, same, "left").select(*df.columns, F.coalesce(name, F.lit(0.0)).alias(name))


def estimate_rents(spark: SparkSession, root: str) -> DataFrame:
    """What each stored posting should cost, to fill unknown prices and expose implausible ones."""
    return estimate_rents_of(Tables(spark, root).listings)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.
# ----------------------------------------------------------------------------

def _day_sql(column: str) -> str:
    day = f"substr({column}, 1, 10)"
    return f"CASE WHEN regexp_full_match({day}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({day} AS DATE) END"


REPOST_HISTORIES_SQL = """
WITH RECURSIVE links AS (
  SELECT id AS a, repost_of AS b FROM listings WHERE repost_of IS NOT NULL
  UNION SELECT repost_of, id FROM listings WHERE repost_of IS NOT NULL),
reached(id, other) AS (
  SELECT id, id FROM listings
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a),
homes AS (SELECT id, min(other) AS home FROM reached GROUP BY id)
SELECT min(l.id) AS first_id, count(DISTINCT l.id) AS postings, min(create_date) AS first_posted,
       max(last_updated) AS last_updated, min(price) AS lowest_price, max(price) AS highest_price
FROM listings l JOIN homes h ON l.id = h.id GROUP BY home
"""

HOMES_ON_OFFER_SQL = f"""
WITH postings AS (
  SELECT site, id, min(f) AS f, max(l) AS l
  FROM (SELECT site, id, {_day_sql('create_date')} AS f, {_day_sql('last_updated')} AS l FROM listings)
  WHERE f IS NOT NULL AND l IS NOT NULL GROUP BY site, id HAVING min(f) <= max(l)),
days AS (SELECT site, f, l, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM postings)
SELECT site, day, count(*) AS on_offer, count(*) FILTER (f = day) AS posted, count(*) FILTER (l = day) AS ended
FROM days GROUP BY site, day
"""

PRICE_AGAINST_MARKET_SQL = f"""
WITH usable AS (
  SELECT * FROM (
    SELECT id, site, bedrooms, CAST(date_trunc('week', {_day_sql('create_date')}) AS DATE) AS week,
           price / square_feet AS price_per_sqft
    FROM listings WHERE price > 100 AND bedrooms IS NOT NULL AND square_feet > 0)
  WHERE week IS NOT NULL),
weeks AS (SELECT site, bedrooms, week AS market_week, median(price_per_sqft) AS market_median FROM usable GROUP BY ALL)
SELECT u.*, w.market_week, w.market_median, u.price_per_sqft / w.market_median AS times_market
FROM usable u ASOF LEFT JOIN weeks w ON u.site = w.site AND u.bedrooms = w.bedrooms AND u.week > w.market_week
"""

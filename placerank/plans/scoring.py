"""Per-city metrics and the preference ranking built on them.

Six metrics describe a city: mean rent per square foot times bedrooms, an
income-weighted bracket rank, the diversity and education shares, the share
of commuters using the chosen mode, and a temperature-preference score.  A
ranking min-max normalises each metric over all cities, multiplies the three
named priorities by 3, 2 and 1.25, and sums.

Scale notes
-----------
* The large tables (listings, income, daily weather) are reduced to one row
  per site, city or station by partial-then-final aggregations before any
  join, so every join here is between small per-entity tables and Spark's
  adaptive execution broadcasts them by their measured size.
* Income rows are pre-aggregated per postal area and label before they meet
  the postal-area mapping, so a hot postal area collapses map-side.
* The six metrics are merged with one union and one aggregation instead of a
  chain of full outer joins.
* Whole-table min/max bounds are read from a materialised per-city table, so
  the heavy upstream plan runs once and normalising needs neither a
  single-partition window nor a join.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.functions.numeric import round_half_even, sum_skipping_nulls
from placerank.operators.merge import fail_on_repeated_key, outer_merge
from placerank.operators.normalize import column_bounds, normalize_columns, normalize_within, scale_with_bounds
from placerank.operators.ranking import global_position
from placerank.plans import climate
from placerank.plans.profile import (
    BEDROOMS,
    COMMUTE_COLUMNS,
    LEVEL_PREFERENCES,
    PRIORITY_COLUMNS,
    TEMPERATURE_PREFERENCES,
    Profile,
    check_commute,
    check_level,
    check_temperature,
    priority_multipliers,
)
from placerank.sources.tables import Tables
from placerank.workspace import materialize

# The six income bracket labels in rank order; a label's weight is its rank 1-6.
BRACKETS = [
    "$1 under $25,000",
    "$25,000 under $50,000",
    "$50,000 under $75,000",
    "$75,000 under $100,000",
    "$100,000 under $200,000",
    "$200,000 or more",
]
# Output column of each bracket in the income chart table, in the same order.
BRACKET_COLUMNS = [
    "pct_under_25k", "pct_25k_50k", "pct_50k_75k", "pct_75k_100k", "pct_100k_200k", "pct_200k_plus",
]
METRICS = ["rental_score", "income_score", "diversity", "education", "commute", "weather"]
HEADLINE_PREFIX = "Looks like you're landing in "


# ----------------------------------------------------------------------------
# Rent
# ----------------------------------------------------------------------------

def rental_ratio() -> Column:
    """Price per square foot times bedrooms; NULL when the area is 0."""
    return F.try_divide(F.col("price"), F.col("square_feet")) * F.col("bedrooms")


def filter_rentals_of(listings: DataFrame, bedrooms: int = 2) -> DataFrame:
    """Listings usable for rent scoring with the chosen bedroom count."""
    return listings.select("id", "site", "price", "bedrooms", "square_feet").where(
        (F.col("price") > 100)
        & F.col("bedrooms").isNotNull()
        & F.col("square_feet").isNotNull()
        & (F.col("bedrooms") == bedrooms)
    )


def rental_ratio_by_site_of(listings: DataFrame, bedrooms: int = 2) -> DataFrame:
    return (
        filter_rentals_of(listings, bedrooms)
        .groupBy("site")
        .agg(F.avg(rental_ratio()).alias("rental_score"), F.count(F.lit(1)).alias("kept"))
    )


def score_rentals_of(listings: DataFrame, cities: DataFrame, bedrooms: int = 2) -> DataFrame:
    by_site = rental_ratio_by_site_of(listings, bedrooms)
    return by_site.join(cities.select("city_id", F.col("city").alias("site")), "site").select(
        "city_id", "rental_score"
    )


def rental_scores_all_bedrooms_of(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rent metric for every bedroom count in one scan and one aggregation."""
    kept = listings.select("site", "price", "bedrooms", "square_feet").where(
        (F.col("price") > 100)
        & F.col("square_feet").isNotNull()
        & F.col("bedrooms").isin(*BEDROOMS)
    )
    by_site = kept.groupBy("site", "bedrooms").agg(F.avg(rental_ratio()).alias("rental_score"))
    return by_site.join(cities.select("city_id", F.col("city").alias("site")), "site").select(
        "city_id", F.col("bedrooms").cast("int").alias("bedrooms"), "rental_score"
    )


def filter_rentals(spark: SparkSession, root: str, bedrooms: int = 2) -> DataFrame:
    """Listings with price above 100, known bedrooms and area, and ``bedrooms`` rooms."""
    return filter_rentals_of(Tables(spark, root).listings, bedrooms)


def rental_ratio_by_site(spark: SparkSession, root: str, bedrooms: int = 2) -> DataFrame:
    """Mean rent ratio and number of kept listings per listing site."""
    return rental_ratio_by_site_of(Tables(spark, root).listings, bedrooms)


def score_rentals(spark: SparkSession, root: str, bedrooms: int = 2) -> DataFrame:
    """Rent metric per city: mean of price / square feet * bedrooms."""
    t = Tables(spark, root)
    return score_rentals_of(t.listings, t.cities, bedrooms)


def rental_scores_all_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Rent metric per city for bedroom counts 1 to 4."""
    t = Tables(spark, root)
    return rental_scores_all_bedrooms_of(t.listings, t.cities)


def approx_rent_quantiles(spark: SparkSession, root: str, bedrooms: int = 2, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the rent ratio per site.

    ``percentile_approx`` keeps a bounded-size summary per site and merges
    summaries across partitions, so no site's ratios are ever gathered in one
    place; with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    ratios = filter_rentals(spark, root, bedrooms).select("site", rental_ratio().alias("ratio")).where(
        F.col("ratio").isNotNull()
    )
    q = F.percentile_approx("ratio", [0.5, 0.9], accuracy)
    return (
        ratios.groupBy("site")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("site", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# ----------------------------------------------------------------------------
# Income
# ----------------------------------------------------------------------------

def bracket_weight(bracket: Column) -> Column:
    """Rank 1-6 of a bracket label, matched exactly; 0 for any other label."""
    expr = None
    for rank, label in enumerate(BRACKETS, start=1):
        cond = bracket == F.lit(label)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(0))


def income_by_city_of(income: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Each bracket label's share of a city's summed income.

    Rows are summed per postal area and label first (a map-side combine), so
    only one row per area and label meets the area-to-city mapping; a postal
    area mapped to two cities counts for both.
    """
    per_zip = income.groupBy("zip", "bracket").agg(F.sum("agi").alias("agi"))
    per_city = (
        per_zip.join(zip_codes.select("zip", "city_id"), "zip")
        .groupBy("city_id", "bracket")
        .agg(F.sum("agi").alias("agi"))
    )
    total = F.sum("agi").over(Window.partitionBy("city_id"))
    return per_city.select("city_id", "bracket", "agi", F.try_divide(F.col("agi"), total).alias("pct"))


def income_weight_terms_of(shares: DataFrame) -> DataFrame:
    w = bracket_weight(F.col("bracket"))
    return shares.select("city_id", "bracket", w.alias("weight"), (F.col("pct") * w).alias("term"))


def score_income_of(income: DataFrame, zip_codes: DataFrame) -> DataFrame:
    terms = income_weight_terms_of(income_by_city_of(income, zip_codes))
    return terms.groupBy("city_id").agg(F.coalesce(F.sum("term"), F.lit(0.0)).alias("income_score"))


def income_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Share of summed income per city and bracket label."""
    t = Tables(spark, root)
    return income_by_city_of(t.income, t.zip_codes)


def income_weight_terms(spark: SparkSession, root: str) -> DataFrame:
    """Bracket weight and weighted share per city and bracket label."""
    return income_weight_terms_of(income_by_city(spark, root))


def score_income(spark: SparkSession, root: str) -> DataFrame:
    """Income metric per city: the income-weighted mean bracket rank."""
    t = Tables(spark, root)
    return score_income_of(t.income, t.zip_codes)


def income_distribution(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Percent of summed income in each of the six brackets, for a list of cities.

    ``names`` is an ordered list of display names (default: every city in
    ``city_id`` order); ``position`` is a name's 1-based place in the list.
    """
    t = Tables(spark, root)
    shares = income_by_city_of(t.income, t.zip_codes)
    wide = shares.groupBy("city_id").agg(
        *[
            F.max(F.when(F.col("bracket") == F.lit(label), F.col("pct") * F.lit(100.0))).alias(col)
            for label, col in zip(BRACKETS, BRACKET_COLUMNS)
        ]
    )
    cities = t.cities.select("city_id", "formatted_name")
    if names is None:
        chosen = global_position(cities, [F.col("city_id")])
    else:
        listed = spark.createDataFrame(
            [(n, i + 1) for i, n in enumerate(names)], "formatted_name STRING, position INT"
        )
        chosen = cities.join(listed, "formatted_name")
    return chosen.join(wide, "city_id", "left").select(
        "city_id", "formatted_name", *BRACKET_COLUMNS, F.col("position").cast("int")
    )


# ----------------------------------------------------------------------------
# Demographics
# ----------------------------------------------------------------------------

def _oriented(c: str, preference: str) -> Column:
    return -F.col(c) if preference == "Lower" else F.col(c)


def city_demographics_of(
    demographics: DataFrame, cities: DataFrame, diversity: str = "Higher", education: str = "Higher",
    commute: str = "Public Transportation",
) -> DataFrame:
    """Oriented diversity and education and the chosen commute share per city.

    Fails when the survey holds two rows for one city slug.
    """
    check_level("diversity", diversity)
    check_level("education", education)
    check_commute(commute)
    survey = fail_on_repeated_key(demographics, "city", "demographics")
    return survey.join(cities.select("city_id", "city"), "city").select(
        "city_id",
        _oriented("diversity", diversity).alias("diversity"),
        _oriented("education", education).alias("education"),
        F.col(COMMUTE_COLUMNS[commute]).alias("commute"),
    )


def city_demographics(
    spark: SparkSession, root: str, diversity: str = "Higher", education: str = "Higher",
    commute: str = "Public Transportation",
) -> DataFrame:
    """Per city the oriented diversity and education and the chosen commute share."""
    t = Tables(spark, root)
    return city_demographics_of(t.demographics, t.cities, diversity, education, commute)


# ----------------------------------------------------------------------------
# Weather
# ----------------------------------------------------------------------------

def city_season_means_of(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Mean summer and winter temperature normals per city."""
    return (
        weather.where(F.col("season").isin("Summer", "Winter"))
        .join(cities.select("city_id", "city", "formatted_name"), "city")
        .groupBy("city_id", "season", "formatted_name")
        .agg(F.avg("tavg").alias("tavg"), F.avg("tmin").alias("tmin"), F.avg("tmax").alias("tmax"))
    )


def temperature_index() -> Column:
    """Mean plus half the minimum plus half the maximum temperature."""
    return F.col("tavg") + F.lit(0.5) * F.col("tmin") + F.lit(0.5) * F.col("tmax")


def season_weather_index_of(means: DataFrame, summer: str = "Cooler", winter: str = "Warmer") -> DataFrame:
    """Temperature index oriented by preference, normalised within each season."""
    check_temperature("summer", summer)
    check_temperature("winter", winter)
    warmer = (
        F.when(F.col("season") == "Summer", F.lit(summer == "Warmer"))
        .otherwise(F.lit(winter == "Warmer"))
    )
    idx = means.select(
        "city_id", "season",
        F.when(warmer, temperature_index()).otherwise(-temperature_index()).alias("index"),
    )
    return normalize_within(idx, "index", ["season"], "norm").select("city_id", "season", "index", "norm")


def score_weather_of(index: DataFrame) -> DataFrame:
    """Summer norm plus winter norm; NULL when either is missing."""
    return index.groupBy("city_id").agg(
        (
            F.max(F.when(F.col("season") == "Summer", F.col("norm")))
            + F.max(F.when(F.col("season") == "Winter", F.col("norm")))
        ).alias("weather")
    )


def _city_season_means(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_season_means_of(climate.climatology_of(t.daily_weather, t.cities, climate.DEFAULT_START,
                                                       climate.DEFAULT_END), t.cities)


def city_season_means(spark: SparkSession, root: str) -> DataFrame:
    """Summer and winter temperature normals per city from the climatology."""
    return _city_season_means(spark, root)


def season_weather_index(spark: SparkSession, root: str, summer: str = "Cooler", winter: str = "Warmer") -> DataFrame:
    """Oriented, per-season normalised temperature index per city."""
    return season_weather_index_of(_city_season_means(spark, root), summer, winter)


def score_weather(spark: SparkSession, root: str, summer: str = "Cooler", winter: str = "Warmer") -> DataFrame:
    """Weather metric in [0, 2] per city."""
    return score_weather_of(season_weather_index(spark, root, summer, winter))


def weather_scores_all_preferences_of(means: DataFrame) -> DataFrame:
    """Weather metric for all four (summer, winter) preference pairs in one plan.

    Both orientations of the index are normalised within each season at once
    (grouped by season and orientation); the four sums are then read off the
    per-city row.
    """
    idx = means.select(
        "city_id", "season", F.explode(F.array(*[F.lit(p) for p in TEMPERATURE_PREFERENCES])).alias("pref"),
        temperature_index().alias("_raw"),
    ).withColumn("index", F.when(F.col("pref") == "Warmer", F.col("_raw")).otherwise(-F.col("_raw")))
    normed = normalize_within(idx, "index", ["season", "pref"], "norm")
    per_city = normed.groupBy("city_id").agg(
        *[
            F.max(F.when((F.col("season") == s) & (F.col("pref") == p), F.col("norm"))).alias(f"{s}_{p}")
            for s in ("Summer", "Winter")
            for p in TEMPERATURE_PREFERENCES
        ]
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("summer"), F.lit(w).alias("winter"),
                    (F.col(f"Summer_{s}") + F.col(f"Winter_{w}")).alias("weather"),
                )
                for s, w in product(TEMPERATURE_PREFERENCES, TEMPERATURE_PREFERENCES)
            ]
        )
    )
    return per_city.select("city_id", pairs.alias("p")).select("p.summer", "p.winter", "city_id", "p.weather")


def weather_scores_all_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Weather metric per city for every summer and winter preference pair."""
    return weather_scores_all_preferences_of(_city_season_means(spark, root))


# ----------------------------------------------------------------------------
# Merge, normalise, weight, rank
# ----------------------------------------------------------------------------

def city_metrics_of(
    cities: DataFrame, listings: DataFrame, income: DataFrame, zip_codes: DataFrame, demographics: DataFrame,
    weather: DataFrame, profile: Profile = Profile(),
) -> DataFrame:
    """The six raw metrics of one profile, one row per city id known to any
    source; ``weather`` is the per-city seasonal normals table."""
    means = city_season_means_of(weather, cities)
    frames = [
        cities.select("city_id", "formatted_name"),
        score_rentals_of(listings, cities, profile.bedrooms),
        score_income_of(income, zip_codes),
        city_demographics_of(demographics, cities, profile.diversity, profile.education, profile.commute),
        score_weather_of(season_weather_index_of(means, profile.summer, profile.winter)),
    ]
    return outer_merge(frames, "city_id").select("city_id", "formatted_name", *METRICS)


def city_metrics(spark: SparkSession, root: str, profile: Profile = Profile()) -> DataFrame:
    """The six raw metrics of one profile, one row per city id known to any source."""
    t = Tables(spark, root)
    weather = climate.climatology_of(t.daily_weather, t.cities, climate.DEFAULT_START, climate.DEFAULT_END)
    return city_metrics_of(t.cities, t.listings, t.income, t.zip_codes, t.demographics, weather, profile)


def normalized_metrics(spark: SparkSession, root: str, profile: Profile = Profile()) -> DataFrame:
    """Each metric min-max normalised over all cities."""
    return normalize_columns(city_metrics(spark, root, profile), METRICS)


def apply_priorities(df: DataFrame, priorities: tuple[str, str, str]) -> DataFrame:
    """Multiply the prioritised metrics (first x3, second x2, third x1.25)."""
    mult = priority_multipliers(priorities)
    out = []
    for c in df.columns:
        col = F.col(c)
        for w in mult.get(c, []):
            col = col * F.lit(w)
        out.append(col.alias(c))
    return df.select(*out)


def total_score(cols: list[Column]) -> Column:
    """Sum of the weighted metrics, NULLs adding nothing, rounded to 3 places."""
    return round_half_even(sum_skipping_nulls(cols), 3)


def scored_of(metrics: DataFrame, priorities: tuple[str, str, str]) -> DataFrame:
    """Normalise, weight and sum merged city metrics into ``score``."""
    weighted = apply_priorities(normalize_columns(metrics, METRICS), priorities)
    return weighted.withColumn("score", total_score([F.col(m) for m in METRICS]))


def ranked_of(scored: DataFrame) -> DataFrame:
    """``city_id, formatted_name, score, position`` (1 = best, ties by city id)."""
    return global_position(
        scored.select("city_id", "formatted_name", "score"), [F.col("score").desc(), F.col("city_id").asc()]
    )


def headline_of(scored: DataFrame) -> DataFrame:
    """The best row of a scored table as a headline (top-1, no global sort)."""
    best = scored.orderBy(F.col("score").desc(), F.col("city_id").asc()).limit(1)
    return best.select(
        "formatted_name", "score",
        F.concat(F.lit(HEADLINE_PREFIX), F.col("formatted_name"), F.lit("!")).alias("headline"),
    )


def _weighted(spark: SparkSession, root: str, profile: Profile) -> DataFrame:
    return scored_of(city_metrics(spark, root, profile), profile.priorities)


def weighted_metrics(spark: SparkSession, root: str, profile: Profile = Profile()) -> DataFrame:
    """Priority-weighted normalised metrics and their rounded sum per city."""
    return _weighted(spark, root, profile).select("city_id", *METRICS, "score")


def rank_cities(spark: SparkSession, root: str, profile: Profile = Profile()) -> DataFrame:
    """Every city ranked for one profile, best first (position 1)."""
    return ranked_of(_weighted(spark, root, profile))


def top_city(spark: SparkSession, root: str, profile: Profile = Profile()) -> DataFrame:
    """The headline naming the best city for one profile."""
    return headline_of(_weighted(spark, root, profile))


# ----------------------------------------------------------------------------
# Every profile at once
# ----------------------------------------------------------------------------

_PRIORITY_CHOICES = list(PRIORITY_COLUMNS)
_COMMUTES = list(COMMUTE_COLUMNS)


def _profile_grid_columns(p: Column) -> dict[str, Column]:
    """Decode profile number ``p`` in [0, 16384) into its nine values."""
    def pick(values, index):
        return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))

    digits = {}
    rest = p
    for name, size in [
        ("third", 4), ("second", 4), ("first", 4), ("education", 2), ("diversity", 2),
        ("winter", 2), ("summer", 2), ("commute", 4), ("bedrooms", 4),
    ]:
        digits[name] = F.pmod(rest, F.lit(size))
        rest = F.floor(rest / size)
    return {
        "bedrooms": (digits["bedrooms"] + 1).cast("int"),
        "commute": pick(_COMMUTES, digits["commute"]),
        "summer": pick(TEMPERATURE_PREFERENCES, digits["summer"]),
        "winter": pick(TEMPERATURE_PREFERENCES, digits["winter"]),
        "diversity": pick(LEVEL_PREFERENCES, digits["diversity"]),
        "education": pick(LEVEL_PREFERENCES, digits["education"]),
        "first": pick(_PRIORITY_CHOICES, digits["first"]),
        "second": pick(_PRIORITY_CHOICES, digits["second"]),
        "third": pick(_PRIORITY_CHOICES, digits["third"]),
    }


PROFILE_METRIC_PREFIX = "m_"
PROFILE_RANGE = "profile_range"
N_PROFILES = len(BEDROOMS) * len(COMMUTE_COLUMNS) * 2 ** 4 * len(PRIORITY_COLUMNS) ** 3


def profile_number() -> Column:
    """The number of the profile in the columns ``PROFILE_COLUMNS``; null where a value isn't offered."""
    offered = {
        "bedrooms": BEDROOMS, "commute": _COMMUTES, "summer": TEMPERATURE_PREFERENCES, "winter": TEMPERATURE_PREFERENCES,
        "diversity": LEVEL_PREFERENCES, "education": LEVEL_PREFERENCES,
        "first": _PRIORITY_CHOICES, "second": _PRIORITY_CHOICES, "third": _PRIORITY_CHOICES,
    }
    number = F.lit(0)
    for name, values in offered.items():
        place = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(name).cast("int") if name == "bedrooms" else F.col(name))
        number = number * len(values) + F.when(place > 0, place - 1)
    return number


def profile_city_metrics(spark: SparkSession, root: str, profiles: DataFrame | None = None) -> DataFrame:
    """Every (profile, city) pair with the city's six normalised metrics under
    that profile (before priority weights): ``profile`` number, the nine
    profile values, ``city_id`` and the six metric columns.

    Each metric has only a few variants (4 bedroom counts, 2 orientations of
    diversity and education, 4 commute modes, 4 weather preference pairs), so
    all 19 variant columns are computed once per city and normalised once;
    the per-profile values are then a projection over the per-city row.  The
    city rows are spread over the cluster before each is expanded into one
    row per profile.  ``profiles`` limits them to the numbers in its column ``profile``,
    of which there are at most ``N_PROFILES``.  Metric columns carry the prefix ``m_`` (the profile has
    its own ``commute``, ``diversity`` and ``education`` columns).
    """
    t = Tables(spark, root)
    means = city_season_means_of(
        climate.climatology_of(t.daily_weather, t.cities, climate.DEFAULT_START, climate.DEFAULT_END), t.cities
    )
    rentals = rental_scores_all_bedrooms_of(t.listings, t.cities).groupBy("city_id").agg(
        *[F.max(F.when(F.col("bedrooms") == b, F.col("rental_score"))).alias(f"rent_{b}") for b in BEDROOMS]
    )
    survey = fail_on_repeated_key(t.demographics, "city", "demographics").join(
        t.cities.select("city_id", "city"), "city"
    )
    demo = survey.select(
        "city_id",
        *[_oriented("diversity", p).alias(f"diversity_{p}") for p in LEVEL_PREFERENCES],
        *[_oriented("education", p).alias(f"education_{p}") for p in LEVEL_PREFERENCES],
        *[F.col(c).alias(f"commute_{i}") for i, c in enumerate(COMMUTE_COLUMNS.values())],
    )
    weather = weather_scores_all_preferences_of(means).groupBy("city_id").agg(
        *[
            F.max(F.when((F.col("summer") == s) & (F.col("winter") == w), F.col("weather"))).alias(f"weather_{s}_{w}")
            for s, w in product(TEMPERATURE_PREFERENCES, TEMPERATURE_PREFERENCES)
        ]
    )
    wide = outer_merge(
        [t.cities.select("city_id"), rentals, score_income_of(t.income, t.zip_codes), demo, weather], "city_id"
    )
    variant_cols = [c for c in wide.columns if c != "city_id"]
    wide = materialize(wide)
    bounds = column_bounds(wide, variant_cols)
    normed = wide.select(
        "city_id", *[scale_with_bounds(F.col(c), *bounds[c]).alias(c) for c in variant_cols]
    )
    # Each task takes a contiguous range of profile numbers: the per-city rows
    # are copied once per range (ranges x cities rows move), range-partitioned
    # on the range number, and expanded in place.  Every profile's rows then
    # sit in one task, partitioned by ``profile_range``, so a window over
    # (profile_range, profile) needs no further shuffle.
    n_ranges = max(1, min(spark.sparkContext.defaultParallelism, N_PROFILES))
    step = -(-N_PROFILES // n_ranges)
    expanded = (
        normed.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_ranges - 1))).alias(PROFILE_RANGE))
        .repartitionByRange(n_ranges, PROFILE_RANGE)
        .select(
            "*",
            F.explode(
                F.sequence(
                    F.col(PROFILE_RANGE) * step,
                    F.least(F.col(PROFILE_RANGE) * step + (step - 1), F.lit(N_PROFILES - 1)),
                )
            ).alias("profile"),
        )
    )
    if profiles is not None:
        expanded = expanded.join(F.broadcast(profiles.select("profile").distinct()), "profile", "left_semi")
    prof = _profile_grid_columns(F.col("profile"))
    expanded = expanded.select("*", *[c.alias(n) for n, c in prof.items()])

    def choose(prefix: str, values, selector: Column) -> Column:
        expr = None
        for v in values:
            cond = selector == F.lit(v)
            col = F.col(f"{prefix}_{v}")
            expr = F.when(cond, col) if expr is None else expr.when(cond, col)
        return expr

    commute_index = F.array_position(F.array(*[F.lit(c) for c in _COMMUTES]), F.col("commute")) - 1
    weather_pair = F.concat_ws("_", F.col("summer"), F.col("winter"))
    metric = {
        "rental_score": choose("rent", BEDROOMS, F.col("bedrooms")),
        "income_score": F.col("income_score"),
        "diversity": choose("diversity", LEVEL_PREFERENCES, F.col("diversity")),
        "education": choose("education", LEVEL_PREFERENCES, F.col("education")),
        "commute": choose("commute", range(len(_COMMUTES)), commute_index),
        "weather": choose("weather", [f"{s}_{w}" for s, w in product(TEMPERATURE_PREFERENCES, TEMPERATURE_PREFERENCES)],
                          weather_pair),
    }
    return expanded.select(
        PROFILE_RANGE, "profile", *prof.keys(), "city_id",
        *[metric[m].alias(PROFILE_METRIC_PREFIX + m) for m in METRICS],
    )


def profile_weighted_metrics() -> dict[str, Column]:
    """Each ``m_`` metric times its row's own priorities (columns first,
    second, third), applied in the order first, second, third as
    ``apply_priorities`` does."""
    out = {}
    for m in METRICS:
        value = F.col(PROFILE_METRIC_PREFIX + m)
        for choice, col in PRIORITY_COLUMNS.items():
            if col != m:
                continue
            for slot, w in zip(("first", "second", "third"), (3.0, 2.0, 1.25)):
                value = F.when(F.col(slot) == F.lit(choice), value * F.lit(w)).otherwise(value)
        out[PROFILE_METRIC_PREFIX + m] = value
    return out


def weight_by_profile(df: DataFrame) -> DataFrame:
    """Replace the ``m_`` metrics by their priority-weighted values."""
    return df.withColumns(profile_weighted_metrics())


def profile_score() -> Column:
    """The rounded ranking score of a (profile, city) row of ``m_`` metrics."""
    return total_score(list(profile_weighted_metrics().values()))


PROFILE_COLUMNS = ["bedrooms", "commute", "summer", "winter", "diversity", "education", "first", "second", "third"]


def rank_all_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every city ranked under each of the 16,384 valid preference profiles.

    Scores are those ``rank_cities`` gives; positions are assigned within each
    profile.  The grid rows are already partitioned by profile range, and the
    window's partition key includes the range, so ranking sorts within tasks
    without a shuffle of the grid.
    """
    scored = profile_city_metrics(spark, root).select(
        PROFILE_RANGE, "profile", *PROFILE_COLUMNS, "city_id", profile_score().alias("score")
    )
    by_profile = Window.partitionBy(PROFILE_RANGE, "profile").orderBy(F.col("score").desc(), F.col("city_id").asc())
    return scored.select(
        *PROFILE_COLUMNS, "city_id", "score", F.row_number().over(by_profile).alias("position")
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default profile, over views named like the
# tables.  ``_SAFE_DIV`` spells out "NULL on a zero divisor".
# ----------------------------------------------------------------------------

def _safe_div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


FILTER_RENTALS_SQL = """
SELECT id, site, price, bedrooms, square_feet FROM listings
WHERE price > 100 AND bedrooms IS NOT NULL AND square_feet IS NOT NULL AND bedrooms = 2
"""

RENTAL_RATIO_BY_SITE_SQL = f"""
SELECT site, avg({_safe_div('price', 'square_feet')} * bedrooms) AS rental_score, count(*) AS kept
FROM ({FILTER_RENTALS_SQL}) GROUP BY site
"""

SCORE_RENTALS_SQL = f"""
SELECT c.city_id, r.rental_score FROM ({RENTAL_RATIO_BY_SITE_SQL}) r JOIN cities c ON r.site = c.city
"""

RENTAL_SCORES_ALL_BEDROOMS_SQL = f"""
SELECT c.city_id, CAST(r.bedrooms AS INT) AS bedrooms, r.rental_score FROM (
  SELECT site, bedrooms, avg({_safe_div('price', 'square_feet')} * bedrooms) AS rental_score
  FROM listings WHERE price > 100 AND square_feet IS NOT NULL AND bedrooms IN (1, 2, 3, 4)
  GROUP BY site, bedrooms) r
JOIN cities c ON r.site = c.city
"""

APPROX_RENT_QUANTILES_SQL = f"""
SELECT site, count(*) AS n,
       quantile_disc(ratio, 0.5) AS p50, quantile_disc(ratio, 0.9) AS p90
FROM (SELECT site, {_safe_div('price', 'square_feet')} * bedrooms AS ratio FROM ({FILTER_RENTALS_SQL}))
WHERE ratio IS NOT NULL GROUP BY site
"""

INCOME_BY_CITY_SQL = f"""
WITH j AS (SELECT z.city_id, i.bracket, i.agi FROM income i JOIN zip_codes z ON i.zip = z.zip),
     l AS (SELECT city_id, bracket, sum(agi) AS agi FROM j GROUP BY city_id, bracket),
     t AS (SELECT city_id, sum(agi) AS total FROM j GROUP BY city_id)
SELECT l.city_id, l.bracket, l.agi, {_safe_div('l.agi', 't.total')} AS pct
FROM l JOIN t ON l.city_id = t.city_id
"""

_WEIGHT_SQL = (
    "CASE WHEN bracket = '$1 under $25,000' THEN 1 WHEN bracket = '$25,000 under $50,000' THEN 2 "
    "WHEN bracket = '$50,000 under $75,000' THEN 3 WHEN bracket = '$75,000 under $100,000' THEN 4 "
    "WHEN bracket = '$100,000 under $200,000' THEN 5 WHEN bracket = '$200,000 or more' THEN 6 ELSE 0 END"
)

INCOME_WEIGHT_TERMS_SQL = f"""
SELECT city_id, bracket, CAST({_WEIGHT_SQL} AS INT) AS weight, pct * ({_WEIGHT_SQL}) AS term
FROM ({INCOME_BY_CITY_SQL})
"""

SCORE_INCOME_SQL = f"""
SELECT city_id, coalesce(sum(term), 0.0) AS income_score FROM ({INCOME_WEIGHT_TERMS_SQL}) GROUP BY city_id
"""

INCOME_DISTRIBUTION_SQL = f"""
WITH s AS ({INCOME_BY_CITY_SQL}),
     w AS (SELECT city_id,
             max(CASE WHEN bracket = '$1 under $25,000' THEN pct * 100.0 END) AS pct_under_25k,
             max(CASE WHEN bracket = '$25,000 under $50,000' THEN pct * 100.0 END) AS pct_25k_50k,
             max(CASE WHEN bracket = '$50,000 under $75,000' THEN pct * 100.0 END) AS pct_50k_75k,
             max(CASE WHEN bracket = '$75,000 under $100,000' THEN pct * 100.0 END) AS pct_75k_100k,
             max(CASE WHEN bracket = '$100,000 under $200,000' THEN pct * 100.0 END) AS pct_100k_200k,
             max(CASE WHEN bracket = '$200,000 or more' THEN pct * 100.0 END) AS pct_200k_plus
           FROM s GROUP BY city_id)
SELECT c.city_id, c.formatted_name, w.pct_under_25k, w.pct_25k_50k, w.pct_50k_75k, w.pct_75k_100k,
       w.pct_100k_200k, w.pct_200k_plus, CAST(row_number() OVER (ORDER BY c.city_id) AS INT) AS position
FROM cities c LEFT JOIN w ON c.city_id = w.city_id
"""

CITY_DEMOGRAPHICS_SQL = """
SELECT c.city_id, d.diversity, d.education, d.transit AS commute
FROM demographics d JOIN cities c ON d.city = c.city
"""

CITY_SEASON_MEANS_SQL = f"""
SELECT c.city_id, w.season, c.formatted_name, avg(w.tavg) AS tavg, avg(w.tmin) AS tmin, avg(w.tmax) AS tmax
FROM ({climate.BUILD_CLIMATOLOGY_SQL}) w JOIN cities c ON w.city = c.city
WHERE w.season IN ('Summer', 'Winter')
GROUP BY c.city_id, w.season, c.formatted_name
"""

SEASON_WEATHER_INDEX_SQL = f"""
WITH i AS (
  SELECT city_id, season,
         CASE WHEN season = 'Winter' THEN tavg + 0.5 * tmin + 0.5 * tmax
              ELSE -(tavg + 0.5 * tmin + 0.5 * tmax) END AS "index"
  FROM ({CITY_SEASON_MEANS_SQL})),
     b AS (SELECT season, min("index") AS lo, max("index") AS hi FROM i GROUP BY season)
SELECT i.city_id, i.season, i."index", {_safe_div('i."index" - b.lo', 'b.hi - b.lo')} AS norm
FROM i JOIN b ON i.season = b.season
"""

SCORE_WEATHER_SQL = f"""
SELECT city_id, max(CASE WHEN season = 'Summer' THEN norm END)
                + max(CASE WHEN season = 'Winter' THEN norm END) AS weather
FROM ({SEASON_WEATHER_INDEX_SQL}) GROUP BY city_id
"""

WEATHER_SCORES_ALL_PREFERENCES_SQL = f"""
WITH raw AS (SELECT city_id, season, tavg + 0.5 * tmin + 0.5 * tmax AS x FROM ({CITY_SEASON_MEANS_SQL})),
     o AS (SELECT city_id, season, p.pref, CASE WHEN p.pref = 'Warmer' THEN x ELSE -x END AS idx
           FROM raw, (VALUES ('Warmer'), ('Cooler')) p(pref)),
     b AS (SELECT season, pref, min(idx) AS lo, max(idx) AS hi FROM o GROUP BY season, pref),
     n AS (SELECT o.city_id, o.season, o.pref, {_safe_div('o.idx - b.lo', 'b.hi - b.lo')} AS norm
           FROM o JOIN b ON o.season = b.season AND o.pref = b.pref),
     pc AS (SELECT city_id,
              max(CASE WHEN season = 'Summer' AND pref = 'Warmer' THEN norm END) AS sw,
              max(CASE WHEN season = 'Summer' AND pref = 'Cooler' THEN norm END) AS sc,
              max(CASE WHEN season = 'Winter' AND pref = 'Warmer' THEN norm END) AS ww,
              max(CASE WHEN season = 'Winter' AND pref = 'Cooler' THEN norm END) AS wc
            FROM n GROUP BY city_id)
SELECT s.summer, w.winter, pc.city_id,
       CASE s.summer WHEN 'Warmer' THEN sw ELSE sc END + CASE w.winter WHEN 'Warmer' THEN ww ELSE wc END AS weather
FROM pc, (VALUES ('Warmer'), ('Cooler')) s(summer), (VALUES ('Warmer'), ('Cooler')) w(winter)
"""

CITY_METRICS_SQL = f"""
WITH r AS ({SCORE_RENTALS_SQL}), inc AS ({SCORE_INCOME_SQL}), d AS ({CITY_DEMOGRAPHICS_SQL}),
     w AS ({SCORE_WEATHER_SQL}),
     ids AS (SELECT city_id FROM cities UNION SELECT city_id FROM r UNION SELECT city_id FROM inc
             UNION SELECT city_id FROM d UNION SELECT city_id FROM w)
SELECT ids.city_id, c.formatted_name, r.rental_score, inc.income_score, d.diversity, d.education,
       d.commute, w.weather
FROM ids LEFT JOIN cities c ON ids.city_id = c.city_id LEFT JOIN r ON ids.city_id = r.city_id
LEFT JOIN inc ON ids.city_id = inc.city_id LEFT JOIN d ON ids.city_id = d.city_id
LEFT JOIN w ON ids.city_id = w.city_id
"""


def _norm_sql(c: str) -> str:
    return _safe_div(f"m.{c} - b.lo_{c}", f"b.hi_{c} - b.lo_{c}") + f" AS {c}"


NORMALIZED_METRICS_SQL = f"""
WITH m AS ({CITY_METRICS_SQL}),
     b AS (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in METRICS)} FROM m)
SELECT m.city_id, m.formatted_name, {', '.join(_norm_sql(c) for c in METRICS)}
FROM m, b
"""

# Default priorities: Weather first (x3), Commute second (x2), Diversity third (x1.25).
WEIGHTED_METRICS_SQL = f"""
WITH n AS ({NORMALIZED_METRICS_SQL}),
     w AS (SELECT city_id, formatted_name, rental_score, income_score, diversity * 1.25::DOUBLE AS diversity,
                  education, commute * 2.0 AS commute, weather * 3.0 AS weather FROM n)
SELECT city_id, rental_score, income_score, diversity, education, commute, weather,
       round_even((0.0 + coalesce(rental_score, 0.0) + coalesce(income_score, 0.0) + coalesce(diversity, 0.0)
                   + coalesce(education, 0.0) + coalesce(commute, 0.0) + coalesce(weather, 0.0)) * 1000, 0)
       / 1000 AS score
FROM w
"""

RANK_CITIES_SQL = f"""
WITH s AS ({WEIGHTED_METRICS_SQL})
SELECT s.city_id, c.formatted_name, s.score,
       CAST(row_number() OVER (ORDER BY s.score DESC, s.city_id) AS INT) AS position
FROM s LEFT JOIN cities c ON s.city_id = c.city_id
"""

TOP_CITY_SQL = f"""
SELECT formatted_name, score, 'Looks like you''re landing in ' || formatted_name || '!' AS headline
FROM ({RANK_CITIES_SQL}) WHERE position = 1
"""

# Every profile at once.  The profile grid is the cross product of the nine
# form values; each metric is normalised within its profile (over the same
# city ids for every profile) and weighted by the profile's priorities in the
# order first, second, third.
_PROFILE_KEYS_SQL = ", ".join(PROFILE_COLUMNS)


def _priority_factor_sql(choice: str) -> str:
    return " * ".join(
        f"(CASE WHEN {slot} = '{choice}' THEN {w}::DOUBLE ELSE 1.0::DOUBLE END)"
        for slot, w in (("first", "3.0"), ("second", "2.0"), ("third", "1.25"))
    )


def _norm_in_profile_sql(c: str) -> str:
    lo, hi = f"min({c}) OVER p", f"max({c}) OVER p"
    return _safe_div(f"{c} - {lo}", f"{hi} - {lo}") + f" AS n_{c}"


RANK_ALL_PROFILES_SQL = f"""
WITH r AS ({RENTAL_SCORES_ALL_BEDROOMS_SQL}),
     inc AS ({SCORE_INCOME_SQL}),
     d AS (SELECT c.city_id, d.diversity, d.education, d.drove, d.transit, d.walked, d.other
           FROM demographics d JOIN cities c ON d.city = c.city),
     w AS ({WEATHER_SCORES_ALL_PREFERENCES_SQL}),
     ids AS (SELECT city_id FROM cities UNION SELECT city_id FROM r UNION SELECT city_id FROM inc
             UNION SELECT city_id FROM d UNION SELECT city_id FROM w),
     levels AS (SELECT * FROM (VALUES ('Higher'), ('Lower')) t(v)),
     temps AS (SELECT * FROM (VALUES ('Warmer'), ('Cooler')) t(v)),
     choices AS (SELECT * FROM (VALUES ('Commute'), ('Weather'), ('Diversity'), ('Education')) t(v)),
     profiles AS (
       SELECT CAST(b.v AS INT) AS bedrooms, cm.v AS commute, su.v AS summer, wi.v AS winter,
              dv.v AS diversity, ed.v AS education, f.v AS first, s.v AS second, t.v AS third
       FROM (VALUES (1), (2), (3), (4)) b(v),
            (VALUES ('Driving'), ('Public Transportation'), ('Walking'), ('Other')) cm(v),
            temps su, temps wi, levels dv, levels ed, choices f, choices s, choices t),
     m AS (
       SELECT p.*, ids.city_id, r.rental_score AS rent, inc.income_score AS income,
              CASE WHEN p.diversity = 'Lower' THEN -d.diversity ELSE d.diversity END AS div,
              CASE WHEN p.education = 'Lower' THEN -d.education ELSE d.education END AS edu,
              CASE p.commute WHEN 'Driving' THEN d.drove WHEN 'Public Transportation' THEN d.transit
                             WHEN 'Walking' THEN d.walked ELSE d.other END AS com,
              w.weather AS wea
       FROM profiles p CROSS JOIN ids
       LEFT JOIN r ON r.city_id = ids.city_id AND r.bedrooms = p.bedrooms
       LEFT JOIN inc ON inc.city_id = ids.city_id
       LEFT JOIN d ON d.city_id = ids.city_id
       LEFT JOIN w ON w.city_id = ids.city_id AND w.summer = p.summer AND w.winter = p.winter),
     n AS (
       SELECT {_PROFILE_KEYS_SQL}, city_id,
              {', '.join(_norm_in_profile_sql(c) for c in ('rent', 'income', 'div', 'edu', 'com', 'wea'))}
       FROM m WINDOW p AS (PARTITION BY {_PROFILE_KEYS_SQL})),
     s AS (
       SELECT {_PROFILE_KEYS_SQL}, city_id,
              round_even((0.0 + coalesce(n_rent, 0.0) + coalesce(n_income, 0.0)
                          + coalesce(n_div * {_priority_factor_sql('Diversity')}, 0.0)
                          + coalesce(n_edu * {_priority_factor_sql('Education')}, 0.0)
                          + coalesce(n_com * {_priority_factor_sql('Commute')}, 0.0)
                          + coalesce(n_wea * {_priority_factor_sql('Weather')}, 0.0)) * 1000, 0) / 1000 AS score
       FROM n)
SELECT {_PROFILE_KEYS_SQL}, city_id, score,
       CAST(row_number() OVER (PARTITION BY {_PROFILE_KEYS_SQL} ORDER BY score DESC, city_id) AS INT) AS position
FROM s
"""

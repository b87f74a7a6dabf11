"""Per-country marts over the airport and airline feeds.

Counting happens before any join: each side is reduced to one row per
country with a map-side partial aggregate, so the join that follows moves one
row per country whatever the feed sizes. The only join that is not
pre-aggregated, :func:`airline_airport_pairs`, produces one row per matching
pair by definition; its hot countries are split by salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions.expressions import count_ratio, to_int_checked, year_of_key

def _require_country(df: DataFrame, what: str) -> None:
    if "country" not in df.columns:
        raise ValueError(f"{what} has no 'country' column")


def rows_per_country(df: DataFrame, what: str = "feed") -> DataFrame:
    """Rows per exact country value: ``country, count``. NULL and '' are groups of their own."""
    _require_country(df, what)
    return df.groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def airports_per_country(airports: DataFrame) -> DataFrame:
    return rows_per_country(airports, "airports")


def airlines_per_country(airlines: DataFrame) -> DataFrame:
    return rows_per_country(airlines, "airlines")


def country_counts_join(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Countries present in both feeds with both row counts; NULL never matches."""
    a = airlines_per_country(airlines).withColumnRenamed("count", "airlines_count")
    p = airports_per_country(airports).withColumnRenamed("count", "airports_count")
    return a.join(p, "country", "inner").select("country", "airlines_count", "airports_count")


def count_ratio_per_country(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Both counts for every country of either feed and their unrounded ratio (NULL when a side is absent)."""
    a = airlines_per_country(airlines).withColumnRenamed("count", "airlines_count")
    p = airports_per_country(airports).withColumnRenamed("count", "airports_count")
    joined = a.join(p, a["country"].eqNullSafe(p["country"]), "full_outer").select(
        F.coalesce(a["country"], p["country"]).alias("country"),
        a["airlines_count"],
        p["airports_count"],
    )
    return joined.withColumn("ratio", count_ratio("airlines_count", "airports_count"))


def airlines_per_airport_counts(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Per country in both feeds: 64-bit counts and ``avg_airlines_per_airport``, a ratio of counts."""
    return country_counts_join(airlines, airports).withColumn(
        "avg_airlines_per_airport", count_ratio("airlines_count", "airports_count")
    )


def mart_casts(df: DataFrame) -> DataFrame:
    """Narrow mart counts to INT (an overflow raises) and ratios to DOUBLE, keeping column order."""
    out = []
    for c in df.columns:
        if c in ("count", "airlines_count", "airports_count"):
            out.append(to_int_checked(c, c).alias(c))
        elif c == "avg_airlines_per_airport":
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def avg_airlines_per_airport(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The airlines-per-airport mart with 32-bit counts."""
    return mart_casts(airlines_per_airport_counts(airlines, airports))


def sort_desc(df: DataFrame, metric: str) -> DataFrame:
    """Order a mart by ``metric`` descending, ties by country in code-point order with NULL last."""
    return df.orderBy(F.col(metric).desc(), F.col("country").asc_nulls_last())


def top_rows(df: DataFrame, metric: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`sort_desc`; planned as a per-partition top-k, not a full sort."""
    return sort_desc(df, metric).limit(n)


def top_countries(airlines: DataFrame, airports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest rows of each of the three marts: ``mart, position, country, metric``."""
    marts = [
        ("airports_per_country", airports_per_country(airports), "count"),
        ("airlines_per_country", airlines_per_country(airlines), "count"),
        ("avg_airlines_per_airport", airlines_per_airport_counts(airlines, airports), "avg_airlines_per_airport"),
    ]
    parts = []
    for name, mart, metric in marts:
        top = top_rows(mart.select("country", F.col(metric).cast("double").alias("metric")), "metric", n)
        parts.append(top.withColumn("mart", F.lit(name)))
    tops = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # At most 3 * n rows reach this window, so one partition per mart is bounded.
    order = Window.partitionBy("mart").orderBy(F.col("metric").desc(), F.col("country").asc_nulls_last())
    return tops.select("mart", F.row_number().over(order).cast("int").alias("position"), "country", "metric")


def airline_airport_pairs(airlines: DataFrame, airports: DataFrame, pairs_per_task: int = 2_000_000) -> DataFrame:
    """Every (airline row, airport row) pair of the same country; NULL never pairs, '' pairs with ''.

    The pair count of a country is the product of its row counts, so one hot
    country can produce most of the output. Countries are first counted on
    both sides (partial aggregates); a country expected to produce more than
    ``pairs_per_task`` pairs is split: its airport rows are spread over
    ``splits`` salts by a hash of the whole row and its airline rows are
    copied once per salt, so its pairs are produced by ``splits`` tasks. Other
    countries join unsalted. The split table holds one row per hot country,
    at most the output size divided by ``pairs_per_task``.
    """
    _require_country(airlines, "airlines")
    _require_country(airports, "airports")
    a = airlines.filter(F.col("country").isNotNull()).select(
        F.col("country"),
        F.col("name").alias("airline_name"),
        F.col("code"),
        F.col("icao").alias("airline_icao"),
        F.col("fetched_at").alias("airline_fetched_at"),
    )
    p = airports.filter(F.col("country").isNotNull()).select(
        F.col("country").alias("_p_country"),
        F.col("name").alias("airport_name"),
        F.col("iata"),
        F.col("icao").alias("airport_icao"),
        F.col("lat"),
        F.col("lon"),
        F.col("alt"),
        F.col("fetched_at").alias("airport_fetched_at"),
    )
    a_counts = a.groupBy("country").agg(F.count(F.lit(1)).alias("_a_rows"))
    p_counts = p.groupBy(F.col("_p_country").alias("country")).agg(F.count(F.lit(1)).alias("_p_rows"))
    splits = F.least(F.ceil(F.col("_a_rows") * F.col("_p_rows") / F.lit(pairs_per_task)), F.col("_p_rows")).cast("int")
    hot = a_counts.join(p_counts, "country").select("country", splits.alias("_splits")).filter(F.col("_splits") > 1)
    p_hot = hot.select(F.col("country").alias("_p_country"), "_splits")
    p = p.join(p_hot, "_p_country", "left").withColumn(
        "_salt",
        F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in p.columns]), F.col("_splits")).cast("int")
        ),
    ).drop("_splits")
    a = a.join(hot, "country", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1))
    ).drop("_splits")
    joined = a.join(p, (a["country"] == p["_p_country"]) & (a["_salt"] == p["_salt"]), "inner")
    return joined.select(
        "country",
        "airline_name",
        "code",
        "airline_icao",
        "airline_fetched_at",
        "airport_name",
        "iata",
        "airport_icao",
        "lat",
        "lon",
        "alt",
        "airport_fetched_at",
    )


def country_of_airport(airports: DataFrame) -> DataFrame:
    """(airport_code, country): each airport's latest fetched country that is neither NULL nor empty; ties go to the greatest."""
    named = airports.filter("iata IS NOT NULL AND country <> ''")
    return named.groupBy(F.col("iata").alias("airport_code")).agg(F.max(F.struct("fetched_at", "country"))["country"].alias("country"))


def country_delay_mart(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Per country and year: airports, arrivals, late arrivals, cancellations and delay minutes, with their ratios.

    Every fact counts once, however often the feed lists its airport; facts of
    airports without a known country count under country NULL. The facts are
    summed per airport and year before they meet the feed.
    """
    measures = ["arr_flights", "arr_del15", "arr_cancelled", "arr_delay"]
    yearly = facts.groupBy("airport_code", year_of_key("time_id").alias("year")).agg(*[F.sum(F.col(m).cast("double")).alias(m) for m in measures])
    placed = yearly.join(country_of_airport(airports), "airport_code", "left")
    total = placed.groupBy("country", "year").agg(F.count("airport_code").alias("airports"), *[F.sum(m).alias(m) for m in measures])
    return total.select("*", count_ratio("arr_del15", "arr_flights").alias("late_share"), count_ratio("arr_delay", "arr_flights").alias("minutes_per_flight"))

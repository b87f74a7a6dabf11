"""Properties of the country marts over generated feeds."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostar.operators import marts

COUNTRIES = st.sampled_from(["X", "Y", "", " X", "x", None])


def feed(spark, countries, kind):
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(countries)], "name string, country string")
    if kind == "airports":
        return df.select("name", F.col("name").alias("iata"), F.lit(None).cast("string").alias("icao"), F.lit("0").alias("lat"),
                         F.lit("0").alias("lon"), "country", F.lit(None).cast("string").alias("alt"),
                         F.current_timestamp().alias("fetched_at"))
    return df.select("name", F.lit("").alias("code"), F.col("name").alias("icao"), "country", F.current_timestamp().alias("fetched_at"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(COUNTRIES, max_size=12), st.lists(COUNTRIES, max_size=12))
def test_counts_sum_and_pairs_are_products(spark, airport_countries, airline_countries):
    airports = feed(spark, airport_countries, "airports")
    airlines = feed(spark, airline_countries, "airlines")
    counts = {r.country: r["count"] for r in marts.airports_per_country(airports).collect()}
    assert sum(counts.values()) == len(airport_countries)
    expected_pairs = sum(
        airport_countries.count(c) * airline_countries.count(c) for c in set(airport_countries) if c is not None
    )
    pairs = sorted((r.airline_name, r.airport_name) for r in marts.airline_airport_pairs(airlines, airports, pairs_per_task=2).collect())
    brute = sorted(
        (str(i), str(j))
        for i, ca in enumerate(airline_countries)
        for j, cp in enumerate(airport_countries)
        if ca is not None and ca == cp
    )
    assert len(pairs) == expected_pairs
    assert pairs == brute
    both = {r.country for r in marts.country_counts_join(airlines, airports).collect()}
    assert both == {c for c in set(airport_countries) & set(airline_countries) if c is not None}

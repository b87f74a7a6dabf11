"""Reports over individual flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions.expressions import calendar_date, year_of_key


def route_traffic(flights: DataFrame) -> DataFrame:
    """Per directed (origin, destination): flights, cancellations (NULL ``dep_time``), mean air time and distance."""
    rows = flights.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    return rows.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
        F.avg("air_time").alias("avg_air_time"),
        F.avg("distance").alias("avg_distance"),
    )


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Flights that have an origin and a real calendar date, with that date as ``flight_date``."""
    return flights.withColumn("flight_date", calendar_date("year", "month", "day")).filter(
        F.col("origin").isNotNull() & F.col("flight_date").isNotNull()
    )


def airport_daily_departures(flights: DataFrame) -> DataFrame:
    """Departures (non-NULL ``dep_time``) and cancellations per origin and calendar day."""
    return with_flight_date(flights).groupBy("origin", "flight_date").agg(
        F.count_if(F.col("dep_time").isNotNull()).alias("departures"),
        F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
    )


def minutes_of_day(clock) -> F.Column:
    """Minutes since midnight of a local ``HH:MM`` text; ``24:00`` is midnight; anything else is NULL."""
    c = F.col(clock) if isinstance(clock, str) else clock
    ok = c.rlike(r"^[0-9]{2}:[0-9]{2}$")
    hours = F.substring(c, 1, 2).try_cast("int")
    mins = F.substring(c, 4, 2).try_cast("int")
    valid = ok & (mins < 60) & ((hours < 24) | ((hours == 24) & (mins == 0)))
    return F.when(valid, F.pmod(hours * 60 + mins, F.lit(1440)))


def flight_block_times(flights: DataFrame) -> DataFrame:
    """Per directed route: minutes between the departure and arrival clock times (crossing midnight), and air time.

    Only rows with both clock times valid count. Both are local times, so
    between time zones the clock minutes differ from the time under way.
    """
    timed = flights.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull()).select(
        "origin",
        "destination",
        "air_time",
        F.pmod(minutes_of_day("arr_time") - minutes_of_day("dep_time"), F.lit(1440)).alias("clock"),
    ).filter(F.col("clock").isNotNull())
    return timed.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("timed_flights"),
        F.avg(F.col("clock").cast("double")).alias("avg_clock_minutes"),
        F.avg("air_time").alias("avg_air_time"),
    )


def airport_month_traffic_check(flights: DataFrame, facts: DataFrame) -> DataFrame:
    """Per airport and month: arrivals in the flight records against arrivals reported in the delay facts.

    Both sides are aggregated to one row per (airport, month) before a full
    outer join, so the join moves one row per airport and month. Flight rows
    need a destination, a departure time (cancelled flights have none) and a
    valid year and month; facts need an airport code and
    a month key. Columns: ``airport_code, time_id, flight_arrivals,
    reported_arrivals`` (NULL where a side has no row).
    """
    flown = (
        flights.filter(F.col("destination").isNotNull() & F.col("dep_time").isNotNull() & F.col("year").isNotNull() & F.col("month").between(1, 12))
        .groupBy(F.col("destination").alias("airport_code"), (F.col("year") * 100 + F.col("month")).cast("int").alias("time_id"))
        .agg(F.count(F.lit(1)).alias("flight_arrivals"))
    )
    arrivals = (
        facts.filter(F.col("airport_code").isNotNull() & F.col("time_id").isNotNull())
        .groupBy("airport_code", "time_id")
        .agg(F.sum(F.col("arr_flights").cast("double")).alias("reported_arrivals"))
    )
    return flown.join(arrivals, ["airport_code", "time_id"], "full_outer").select(
        "airport_code", "time_id", "flight_arrivals", "reported_arrivals"
    )


def carrier_of_flight(flight_number: str) -> F.Column:
    """The carrier code that a flight number starts with: letter, digit and letter for regional carriers, else two characters."""
    number = F.col(flight_number)
    return F.when(number.rlike("^[A-Za-z][0-9][A-Za-z]"), F.substring(number, 1, 3)).otherwise(F.substring(number, 1, 2))


def route_delay_risk(flights: DataFrame, facts: DataFrame) -> DataFrame:
    """Per directed route and carrier: flights, how many could be rated, and the mean chance that they arrive late.

    A flight's chance is the carrier's share of late arrivals at the
    destination in the year flown. Flights without such a record count as
    flights but do not change the mean. Cancelled flights, without a departure
    time, are left out. Both tables are reduced to a row per carrier, airport
    and year before they meet.
    """
    late, arrived = F.col("arr_del15").cast("double"), F.col("arr_flights").cast("double")
    known = facts.filter("arr_del15 IS NOT NULL AND arr_flights IS NOT NULL")
    record = known.groupBy("carrier_code", F.col("airport_code").alias("destination"), year_of_key("time_id").alias("year")).agg(
        F.try_divide(F.sum(late), F.sum(arrived)).alias("chance")
    )
    flown = flights.dropna(subset=["flight_number", "year", "origin", "destination", "dep_time"])
    yearly = flown.groupBy("origin", "destination", carrier_of_flight("flight_number").alias("carrier_code"), "year").agg(F.count("*").alias("n"))
    rated = yearly.join(record, ["carrier_code", "destination", "year"], "left")
    n = F.when(F.col("chance").isNotNull(), F.col("n"))
    return rated.groupBy("origin", "destination", "carrier_code").agg(
        F.sum("n").alias("flights"), F.coalesce(F.sum(n), F.lit(0)).alias("rated_flights"), F.try_divide(F.sum(n * F.col("chance")), F.sum(n)).alias("late_risk")
    )

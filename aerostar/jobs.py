"""Ready-to-run jobs over a folder of lake and warehouse tables.

Each job takes a session and ``base_dir``, a folder holding one Parquet object
per table (``delay_causes``, ``flights``, ``airports``, ``airlines``,
``airline_snapshots``, ``api_responses``, ``carrier_dim``, ``airport_dim``,
``time_dim``, ``ot_delay_fact``), and returns a DataFrame. Jobs that write
(loads, exports, streams) write under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions.expressions import month_key as month_key_expr
from aerostar.operators import airport_master as airport_records
from aerostar.operators import approx, cleaning, flights, history, loading, marts, performance, quality, star
from aerostar.plans import delays as delay_plans
from aerostar.plans import feeds as feed_plans
from aerostar.plans import audit, forecast, repair
from aerostar.plans import marts as mart_plans
from aerostar.plans.feeds import feed_airport_pairs, feed_carrier_pairs, materialize
from aerostar.plans.warehouse import Warehouse
from aerostar.schemas import AIRPORT_FEED_TYPES, FLIGHT_SCHEMA, WAREHOUSE_TABLES
from aerostar.session import new_run_folder
from aerostar.sinks import lake as lake_sink
from aerostar.sources import feeds
from aerostar.sources import lake as lake_source
from aerostar.sources.lake import read_table, table_path


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_delays(_t(spark, base_dir, "delay_causes"))


# Cleaning and casts ---------------------------------------------------------


def delay_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 21 delay file columns in file order."""
    return cleaning.delay_project(_t(spark, base_dir, "delay_causes"))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rows with no NULL or NaN among the 21 file columns."""
    return cleaning.drop_incomplete(_t(spark, base_dir, "delay_causes"))


def filter_equals(spark: SparkSession, base_dir: str, column: str = "country", value: str | None = None) -> DataFrame:
    """Airport feed rows whose ``column`` equals ``value``.

    Without a value the most frequent non-NULL country is used, found with one
    aggregate over the feed.
    """
    airports = _t(spark, base_dir, "airports")
    if value is None:
        top = (
            airports.filter(airports[column].isNotNull())
            .groupBy(column).count()
            .orderBy("count", column, ascending=[False, True])
            .first()
        )
        value = top[column] if top else ""
    return cleaning.filter_equals(airports, column, value)


def filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport feed rows that have an IATA code ('' and 'None' count as codes)."""
    return cleaning.filter_not_null(_t(spark, base_dir, "airports"), "iata")


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay rows with ``carrier`` and ``airport`` renamed to their warehouse names."""
    return cleaning.rename_columns(_t(spark, base_dir, "delay_causes"), {"carrier": "carrier_code", "airport": "airport_code"})


def cast_all_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed airport feed with every column as a string."""
    return cleaning.cast_all_string(_t(spark, base_dir, "airports"))


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed airport feed converted to its typed target; one bad value rejects the batch."""
    return cleaning.conform_schema(_t(spark, base_dir, "airports"), AIRPORT_FEED_TYPES)


def month_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delay row's year, month and ``yyyymm`` key."""
    d = _t(spark, base_dir, "delay_causes")
    return d.select("year", "month", month_key_expr().alias("month_key"))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty unordered flight rows."""
    return cleaning.preview(_t(spark, base_dir, "flights"))


# Country marts ----------------------------------------------------------------


def airports_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport feed rows per exact country value (NULL and '' are groups of their own)."""
    return marts.airports_per_country(_t(spark, base_dir, "airports"))


def airlines_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airline feed rows per exact country value (NULL and '' are groups of their own)."""
    return marts.airlines_per_country(_t(spark, base_dir, "airlines"))


def country_counts_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries present in both feeds with their airline and airport row counts."""
    return marts.country_counts_join(_t(spark, base_dir, "airlines"), _t(spark, base_dir, "airports"))


def count_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airline and airport row counts for every country of either feed, with their unrounded ratio."""
    return marts.count_ratio_per_country(_t(spark, base_dir, "airlines"), _t(spark, base_dir, "airports"))


def avg_airlines_per_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airlines-per-airport mart: counts as INT and their unrounded ratio, for countries in both feeds."""
    return marts.avg_airlines_per_airport(_t(spark, base_dir, "airlines"), _t(spark, base_dir, "airports"))


def mart_casts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airlines-per-airport mart with its counts narrowed to INT (an overflow raises) and the ratio as DOUBLE."""
    return marts.mart_casts(marts.airlines_per_airport_counts(_t(spark, base_dir, "airlines"), _t(spark, base_dir, "airports")))


def sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airports-per-country mart ordered by count, largest first; ties by country with NULL last."""
    return marts.sort_desc(marts.airports_per_country(_t(spark, base_dir, "airports")), "count")


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest rows of each of the three country marts."""
    return marts.top_countries(_t(spark, base_dir, "airlines"), _t(spark, base_dir, "airports"))


def airline_airport_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every airline row paired with every airport row of the same country."""
    return marts.airline_airport_pairs(_t(spark, base_dir, "airlines"), _t(spark, base_dir, "airports"))


# Dimensions from the feeds ----------------------------------------------------


def feed_airport_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (airport_code, airport_name) pairs of feed airports that have an IATA code."""
    return feed_airport_pairs(_t(spark, base_dir, "airports"))


def feed_carrier_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (carrier_code, carrier_name) pairs of feed airlines that have an ICAO code."""
    return feed_carrier_pairs(_t(spark, base_dir, "airlines"))


# Star split -------------------------------------------------------------------


def carrier_dim_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (carrier, carrier_name) pairs of the cleaned delay rows."""
    return star.carrier_pairs(_clean(spark, base_dir))


def airport_dim_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (airport, airport_name) pairs of the cleaned delay rows."""
    return star.airport_pairs(_clean(spark, base_dir))


def time_dim_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reporting months of the cleaned delay rows with their yyyymm key."""
    return star.batch_months(_clean(spark, base_dir))


def delay_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact per cleaned delay row: month key, both codes and the fifteen measures."""
    return star.delay_fact(_clean(spark, base_dir))


def star_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned delay rows split into carrier, airport, time and fact frames, as one labelled frame."""
    return star.star_split(materialize(_clean(spark, base_dir)))


# Checks -----------------------------------------------------------------------


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay batch codes that are NULL or carry two or more names."""
    return quality.batch_key_violations(_clean(spark, base_dir))


def _latest_batch_dims(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = cleaning.clean_delays_keep(_t(spark, base_dir, "delay_causes"), ["loaded_at"])
    carriers = loading.latest_name_per_code(clean, "carrier", "carrier_name").select(
        F.col("carrier").alias("carrier_code"), "carrier_name"
    )
    airports = loading.latest_name_per_code(clean, "airport", "airport_name").select(
        F.col("airport").alias("airport_code"), "airport_name"
    )
    return carriers, airports


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names held by two or more codes once the batch's latest names are merged into the dimensions."""
    clean = cleaning.clean_delays_keep(_t(spark, base_dir, "delay_causes"), ["loaded_at"])
    return quality.merged_name_violations(clean, _t(spark, base_dir, "carrier_dim"), _t(spark, base_dir, "airport_dim"))


def check_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay batch months whose year or month lies outside the allowed range."""
    return quality.batch_range_violations(_clean(spark, base_dir))


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay batch fact keys that the current dimensions do not hold."""
    facts = star.fact_batch(_clean(spark, base_dir))
    return quality.batch_foreign_key_violations(
        facts, _t(spark, base_dir, "carrier_dim"), _t(spark, base_dir, "airport_dim"), _t(spark, base_dir, "time_dim")
    )


# Upserts and ids ----------------------------------------------------------------


def upsert_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The carrier dimension after merging the delay batch's latest name per code, published and read back."""
    carriers, _ = _latest_batch_dims(spark, base_dir)
    wh = Warehouse.over(spark, base_dir)
    return wh.upsert("carrier_dim", carriers)


def upsert_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airport dimension after merging the delay batch's latest name per code, published and read back."""
    _, airports = _latest_batch_dims(spark, base_dir)
    wh = Warehouse.over(spark, base_dir)
    return wh.upsert("airport_dim", airports)


def upsert_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time dimension after merging the delay batch's months, published and read back."""
    months = star.months_by_id(_clean(spark, base_dir))
    wh = Warehouse.over(spark, base_dir)
    return wh.upsert("time_dim", months)


def assign_fact_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay batch's facts numbered after the fact table's largest id."""
    facts = star.fact_batch(_clean(spark, base_dir))
    start = loading.max_id(_t(spark, base_dir, "ot_delay_fact"))
    return loading.assign_ids(facts, start)


def load_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after appending the delay batch with fresh ids, read back."""
    wh = Warehouse.over(spark, base_dir)
    wh.append_facts(star.fact_batch(_clean(spark, base_dir)))
    return wh.read("ot_delay_fact")


# History ----------------------------------------------------------------------


def carrier_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name each carrier code reported under, with its first and last month and row count."""
    return history.carrier_name_history(_t(spark, base_dir, "delay_causes"))


def delay_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay grains delivered in two or more monthly files, with first and last delivery."""
    return history.delay_restatements(_t(spark, base_dir, "delay_causes"))


def delay_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivered row of each delay grain."""
    return history.delay_latest_version(_t(spark, base_dir, "delay_causes"))


def feed_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airlines added, removed or renamed between consecutive fetches of the airline feed."""
    return history.feed_snapshot_changes(_t(spark, base_dir, "airlines"))


# Warehouse reports --------------------------------------------------------------


def carrier_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier: reporting span in the warehouse and the months inside it without facts."""
    return performance.carrier_reporting_gaps(_t(spark, base_dir, "ot_delay_fact"))


def carrier_yearly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier and year: arrivals and on-time, cancellation and diversion rates."""
    return performance.carrier_yearly_performance(_t(spark, base_dir, "ot_delay_fact"), _t(spark, base_dir, "carrier_dim"))


def delay_cause_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier and year: delay minutes and the share of each of the five causes."""
    return performance.delay_cause_shares(_t(spark, base_dir, "ot_delay_fact"))


def airport_delay_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports ranked within each year by delay minutes per arriving flight, worst first."""
    return performance.airport_delay_ranking(_t(spark, base_dir, "ot_delay_fact"), _t(spark, base_dir, "airport_dim"))


def monthly_delay_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network-wide monthly totals with the late share and its trailing twelve-month value."""
    return performance.monthly_delay_trend(_t(spark, base_dir, "ot_delay_fact"))


def delay_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals and delay minutes by year, by year and carrier, and by year, carrier and airport."""
    return performance.delay_rollup(_t(spark, base_dir, "ot_delay_fact"))


def top_delay_airports_per_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier and year, the three airports with the most arrival delay minutes."""
    return performance.top_delay_airports_per_carrier(_t(spark, base_dir, "ot_delay_fact"))


def approx_distinct_airports_per_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct airports per carrier, within a few percent."""
    return approx.approx_distinct_airports_per_carrier(_t(spark, base_dir, "delay_causes"))


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delay minutes per arriving flight per airport."""
    return approx.approx_delay_quantiles(_t(spark, base_dir, "ot_delay_fact"))


# Flights ----------------------------------------------------------------------


def route_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per directed route: flights, cancellations, mean air time and mean distance."""
    return flights.route_traffic(_t(spark, base_dir, "flights"))


def airport_daily_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and cancellations per origin airport and calendar day."""
    return flights.airport_daily_departures(_t(spark, base_dir, "flights"))


# Sources and sinks --------------------------------------------------------------


def parquet_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flights lake object, read as an optional input."""
    df = lake_source.parquet_scan(spark, table_path(base_dir, "flights"), optional=True)
    if df is None:

        return spark.createDataFrame([], FLIGHT_SCHEMA)
    return df


def parquet_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the airport feed to a lake path twice, the second time from the path's own rows, and read it back."""
    path = f"{new_run_folder(spark, 'lake')}/airports"
    lake_sink.parquet_overwrite(spark, _t(spark, base_dir, "airports"), path)
    return lake_sink.parquet_overwrite(spark, spark.read.parquet(path), path)


def lake_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the flights table as CSV with a header and read the export back with the flights schema."""
    path = f"{new_run_folder(spark, 'lake')}/flights_csv"
    lake_sink.lake_export(spark, _t(spark, base_dir, "flights"), path, "csv")
    return lake_sink.read_export(spark, path, FLIGHT_SCHEMA, "csv")


def flight_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the flight records to a flight table, created when absent, and read the table back."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    path = wh.path("flight_data")
    lake_sink.create_if_absent(spark, path, FLIGHT_SCHEMA)
    batch = _t(spark, base_dir, "flights").select(*[F.col(f.name).cast(f.dataType) for f in FLIGHT_SCHEMA.fields])
    lake_sink.append_path(batch, path)
    return spark.read.schema(FLIGHT_SCHEMA).parquet(path)


def bulk_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the cleaned delay batch, by column name, to an empty staging copy of the fact table."""
    wh = Warehouse(spark, _new_root(spark))
    batch = star.fact_batch(_clean(spark, base_dir))
    with wh.staging(["ot_delay_fact"]) as names:
        staged = names["ot_delay_fact"]
        wh.append_by_name(staged, "ot_delay_fact", batch)
        return materialize(wh.read_as(staged, "ot_delay_fact"))


def stage_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create staging copies of the four star tables, describe them, then drop them."""
    targets = ["carrier_dim", "airport_dim", "time_dim", "ot_delay_fact"]
    wh = Warehouse.over(spark, base_dir)
    with wh.staging(targets) as names:
        return materialize(wh.describe_staging(names))


def _new_root(spark: SparkSession) -> str:

    return new_run_folder(spark, "warehouse")


# Feeds ------------------------------------------------------------------------


def feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airline feed envelopes as one row per record with the columns Name, Code, ICAO and Country."""
    return feeds.feed_rows(_t(spark, base_dir, "api_responses"), ["Name", "Code", "ICAO", "Country"], "airlines")


def stringify_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport feed values spelled the way Python prints them."""
    return feeds.stringify_feed(_t(spark, base_dir, "api_responses"), "airports")


def snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airline snapshot lines parsed into columns, with unparseable lines reported."""
    return feeds.snapshot_scan(_t(spark, base_dir, "airline_snapshots"))


def feeds_to_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the stored airport and airline responses in a fresh lake folder and read the landed rows back."""
    path = f"{new_run_folder(spark, 'lake')}/feeds"
    return feed_plans.feeds_to_lake(spark, _t(spark, base_dir, "api_responses"), path)


def lake_to_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh carrier_dim and airport_dim from the landed feeds; returns the check violations."""
    wh = Warehouse.over(spark, base_dir)
    airports, airlines = feed_plans.read_optional_feeds(spark, table_path(base_dir, "airports"), table_path(base_dir, "airlines"))
    return feed_plans.lake_to_dimensions(wh, airports, airlines)


def lake_to_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the landed feeds as all-string warehouse tables; returns the rows appended."""
    wh = Warehouse(spark, _new_root(spark))
    airports, airlines = feed_plans.read_optional_feeds(spark, table_path(base_dir, "airports"), table_path(base_dir, "airlines"))
    return feed_plans.lake_to_staging(wh, airports, airlines)


def publish_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute and replace the three country marts, show the ten largest rows of each, and read them back."""
    wh = Warehouse(spark, _new_root(spark))
    return mart_plans.publish_marts(wh, _t(spark, base_dir, "airports"), _t(spark, base_dir, "airlines"), show=True)


# Delay loads ----------------------------------------------------------------------


def delays_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the delay file into a copy of the star, all or nothing; returns the check violations."""
    wh = Warehouse.over(spark, base_dir)
    return delay_plans.delays_to_warehouse(wh, _t(spark, base_dir, "delay_causes"))


def delays_merge_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the delay file into a copy of the star; returns the fact table after the merge."""
    wh = Warehouse.over(spark, base_dir)
    return delay_plans.delays_merge_load(wh, _t(spark, base_dir, "delay_causes"))


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every delivered delay file into a fresh lake folder and account for each of its rows."""
    return delay_plans.reconcile_deliveries(spark, _t(spark, base_dir, "delay_causes"), new_run_folder(spark, "deliveries"))


def delays_resume_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every delivered file's cleaned facts to a fresh lake fact folder, file by file."""
    root = new_run_folder(spark, "lake")
    return delay_plans.delays_resume_load(spark, _t(spark, base_dir, "delay_causes"), f"{root}/facts", f"{root}/facts_ledger")


# Further reports ------------------------------------------------------------------


def late_cause_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier and year, late arrivals by cause and each cause's share."""
    return performance.late_cause_counts(_t(spark, base_dir, "ot_delay_fact"))


def airport_feed_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse airports matched against the airport feed's IATA codes."""
    return quality.airport_feed_coverage(_t(spark, base_dir, "airport_dim"), _t(spark, base_dir, "airports"))


def json_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airport directory responses flattened to one row per listed airport, nested objects as dotted columns."""
    return feeds.json_flatten(_t(spark, base_dir, "api_responses"), "airport_directory", "airports")


def flatten_filter_save(spark: SparkSession, base_dir: str, column: str = "country_name", value: str | None = None) -> DataFrame:
    """Flatten the airport directory, land it, keep the airports of one country and save them.

    Without a value the most frequent non-NULL country of the flattened rows
    is used.
    """
    responses = _t(spark, base_dir, "api_responses")
    if value is None:
        flat = feeds.json_flatten(responses, "airport_directory", "airports")
        top = flat.filter(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), F.asc(column)).first()
        value = top[column] if top else ""
    root = new_run_folder(spark, "lake")
    return feed_plans.flatten_filter_save(spark, responses, root, "airport_directory", "airports", column, value)


def ensure_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the flight, star and mart tables that do not exist yet over the given tables, and describe all eight."""
    wh = Warehouse.over(spark, base_dir)
    return wh.ensure_tables(WAREHOUSE_TABLES)


def flight_block_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, minutes between the local departure and arrival clock times, and air time."""
    return flights.flight_block_times(_t(spark, base_dir, "flights"))


def carrier_on_time_by_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier, airport and year, the on-time rate against the carrier's network-wide rate."""
    return performance.carrier_on_time_by_airport(_t(spark, base_dir, "ot_delay_fact"))


def dimension_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier and airport names as dated versions; a change of spelling opens none."""
    return history.dimension_name_history(_t(spark, base_dir, "delay_causes"))


def airport_month_traffic_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport and month, arrivals in the flight records against arrivals reported in the warehouse facts."""
    return flights.airport_month_traffic_check(_t(spark, base_dir, "flights"), _t(spark, base_dir, "ot_delay_fact"))


def carrier_code_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay-file carrier codes matched to feed airlines through the feed's two-character code."""
    return quality.carrier_code_crosswalk(_t(spark, base_dir, "delay_causes"), _t(spark, base_dir, "airlines"))


# Repairs, audits and forecasts ------------------------------------------------------


def late_share_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The late share of each of the last twelve months' facts beside its forecast from the months before."""
    return forecast.late_share_forecast(spark, _t(spark, base_dir, "ot_delay_fact"), new_run_folder(spark, "forecast"))


def warehouse_fact_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table once only the last loaded fact of each month, carrier and airport is left; the others are archived."""
    return repair.repair_facts(Warehouse.over(spark, base_dir))


def warehouse_lake_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months, carriers and airports whose facts are missing, unsupported, outdated or repeated."""
    return audit.warehouse_lake_audit(_t(spark, base_dir, "delay_causes"), _t(spark, base_dir, "ot_delay_fact"))


def airport_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one current record per airport from the landed feed and the stored responses, and read it back."""
    wh = Warehouse.over(spark, base_dir)
    wh.replace("airport_master", airport_records.airport_master(_t(spark, base_dir, "airports"), _t(spark, base_dir, "api_responses")))
    return wh.read("airport_master")


def country_delay_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the delay figures per country and year, and read them back."""
    wh = Warehouse.over(spark, base_dir)
    wh.replace("country_delay_mart", marts.country_delay_mart(_t(spark, base_dir, "ot_delay_fact"), _t(spark, base_dir, "airports")))
    return wh.read("country_delay_mart")


def route_delay_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each carrier's flights on each route arrive late, by its record at the destination."""
    return flights.route_delay_risk(_t(spark, base_dir, "flights"), _t(spark, base_dir, "ot_delay_fact"))


def airline_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ICAO code, the snapshot versions in which each name, code and country first and last appeared."""
    return history.airline_snapshot_history(snapshot_scan(spark, base_dir))

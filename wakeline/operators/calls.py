"""Port calls: stays of vessels in port, and the voyages between ports.

A vessel may hold a large share of all reports, so no window orders a whole
vessel's instants. They are numbered within (vessel, hour), and one row per
hour or per stretch carries the order across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.spatial import with_cell7

PORT = ["port", "country"]


def port_sightings(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct (mmsi, base_date_time, port, country) of valid reports inside a port's zone."""
    cells = with_cell7(valid.select("mmsi", "base_date_time", "lat", "lon"), "cell")
    return cells.join(zones, "cell").select("mmsi", "base_date_time", *PORT).distinct()


def numbered_instants(valid: DataFrame) -> DataFrame:
    """Each vessel's distinct instants with their number in time order and the vessel's total."""
    hour = F.date_trunc("hour", "base_date_time").alias("hour")
    instants = valid.select("mmsi", hour, "base_date_time").distinct()
    hours = instants.groupBy("mmsi", "hour").agg(F.count(F.lit(1)).alias("n"))
    vessel = Window.partitionBy("mmsi")
    hours = hours.select(
        "mmsi", "hour", F.sum("n").over(vessel).alias("total"),
        (F.sum("n").over(vessel.orderBy("hour")) - F.col("n")).alias("before"),
    )
    within = F.row_number().over(Window.partitionBy("mmsi", "hour").orderBy("base_date_time"))
    return instants.withColumn("within", within).join(hours, ["mmsi", "hour"]).select(
        "mmsi", "hour", "base_date_time", (F.col("before") + F.col("within")).alias("number"), "total"
    )


def port_stays(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Longest runs of a vessel's consecutive instants at one port.

    An instant elsewhere ends a stay; silence and midnight don't. ``departed``
    tells whether the vessel was heard of afterwards.
    """
    at_port = port_sightings(valid, zones).join(numbered_instants(valid), ["mmsi", "base_date_time"])
    call = ["mmsi", *PORT]
    in_hour = Window.partitionBy(*call, "hour").orderBy("number")
    # within an hour, number minus rank is the same for neighbours
    stretches = at_port.withColumn("run", F.col("number") - F.row_number().over(in_hour)).groupBy(*call, "hour", "run").agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.first("total").alias("total"),
        F.min("base_date_time").alias("arrived_at"), F.max("base_date_time").alias("left_at"),
    )
    in_order = Window.partitionBy(*call).orderBy("first")
    begins = F.coalesce(F.lag("last").over(in_order) + 1 != F.col("first"), F.lit(True))
    stays = stretches.withColumn("begins", begins.cast("int")).withColumn("stay", F.sum("begins").over(in_order))
    return stays.groupBy(*call, "stay").agg(
        F.min("arrived_at").alias("arrived_at"), F.max("left_at").alias("left_at"),
        F.sum(F.col("last") - F.col("first") + 1).alias("n_instants"),
        (F.max("last") < F.first("total")).alias("departed"),
    ).select(*call, "arrived_at", "left_at", "n_instants", _hours("arrived_at", "left_at").alias("hours"), "departed")


def _hours(start: str, end: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 3.6e9


def port_voyages(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Voyages between ports: neighbouring port instants of a vessel that share no port."""
    seen = port_sightings(valid, zones).groupBy("mmsi", "base_date_time").agg(
        F.collect_set(F.struct(*PORT)).alias("ports")
    ).select("mmsi", F.date_trunc("hour", "base_date_time").alias("hour"), F.struct("base_date_time", "ports").alias("here"))
    before = F.lag("here").over(Window.partitionBy("mmsi", "hour").orderBy("here.base_date_time"))
    hours = seen.groupBy("mmsi", "hour").agg(F.max_by("here", "here.base_date_time").alias("latest"))
    hours = hours.select("mmsi", "hour", F.lag("latest").over(Window.partitionBy("mmsi").orderBy("hour")).alias("earlier"))
    legs = seen.withColumn("before", before).join(hours, ["mmsi", "hour"]).select(
        "mmsi", "here", F.coalesce("before", "earlier").alias("before")
    ).where(~F.arrays_overlap("before.ports", "here.ports"))
    voyages = legs.select(
        "mmsi", _hours("before.base_date_time", "here.base_date_time").alias("hours"),
        F.explode("before.ports").alias("start"), F.col("here.ports").alias("ends"),
    ).select("mmsi", "hours", "start", F.explode("ends").alias("end"))
    return voyages.groupBy(
        F.col("start.port").alias("from_port"), F.col("start.country").alias("from_country"),
        F.col("end.port").alias("to_port"), F.col("end.country").alias("to_country"),
    ).agg(
        F.count(F.lit(1)).alias("n_voyages"), F.count_distinct("mmsi").alias("n_vessels"), F.avg("hours").alias("mean_hours")
    )


def port_year_change(before: DataFrame, after: DataFrame, zones: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Distinct vessels at each port in two feeds of valid reports, and those in both."""
    seen = [
        port_sightings(feed, zones).select("mmsi", *PORT).distinct().withColumn("year", F.lit(year))
        for feed, year in zip((before, after), years)
    ]
    vessels = seen[0].unionByName(seen[1]).groupBy(*PORT, "mmsi").agg(
        *[F.max((F.col("year") == year).cast("int")).alias(f"in_{year}") for year in years]
    )
    first, last = (F.col(f"in_{year}") for year in years)
    return vessels.groupBy(*PORT).agg(
        *[F.sum(f"in_{year}").alias(f"vessels_{year}") for year in years], F.sum(first * last).alias("vessels_both")
    )


def port_occupancy(stays: DataFrame) -> DataFrame:
    """Vessels at each port per UTC day: how many in all, how many at once at most and since when, and their hours.

    A stay covers every moment from arrival to departure, both included. Arrivals and departures are
    added up within each hour and then across the hours of a day, so that no task orders all of a busy port's year.
    """
    day = F.explode(F.sequence(F.to_date("arrived_at"), F.to_date("left_at"))).alias("event_date")
    midnight, next_midnight = (F.date_add("event_date", n).cast("timestamp") for n in (0, 1))
    parts = stays.select(*PORT, "mmsi", "arrived_at", "left_at", day).select(
        *PORT, "event_date", "mmsi", F.greatest("arrived_at", midnight).alias("since"),
        F.when(F.col("left_at") < next_midnight, F.col("left_at")).alias("left_at"), next_midnight.alias("next"),
    )
    came = F.struct(F.col("since").alias("at"), F.lit(0).alias("leaves"))
    went = F.when(F.col("left_at").isNotNull(), F.struct(F.col("left_at").alias("at"), F.lit(1).alias("leaves")))
    hours = _hours("since", "until")
    events = (
        parts.withColumn("until", F.coalesce("left_at", "next"))
        .select(*PORT, "event_date", "mmsi", hours.alias("hours"), F.explode(F.array_compact(F.array(came, went))).alias("event"))
        .select(*PORT, "event_date", "mmsi", "hours", "event.*")
        .withColumn("hour", F.hour("at")).withColumn("change", 1 - 2 * F.col("leaves"))
    )
    port_day = [*PORT, "event_date"]
    net = events.groupBy(*port_day, "hour").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy(*port_day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    net = net.select(*port_day, "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    # All who come at a moment count before anyone who leaves then.
    so_far = F.sum("change").over(Window.partitionBy(*port_day, "hour").orderBy("at", "leaves").rangeBetween(Window.unboundedPreceding, 0))
    present = events.withColumn("so_far", so_far).where("leaves = 0").join(net, [*port_day, "hour"])
    fullest = F.min(F.struct((-F.col("before") - F.col("so_far")).alias("n"), "at"))
    return present.groupBy(*port_day).agg(
        F.count_distinct("mmsi").alias("n_vessels"), fullest.alias("peak"), F.sum("hours").alias("vessel_hours")
    ).select(
        *port_day, "n_vessels", (-F.col("peak.n")).alias("peak_vessels"), F.col("peak.at").alias("peak_at"), "vessel_hours"
    )

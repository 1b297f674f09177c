"""How many vehicles of each class a depot must own.

A vehicle that is back can leave again, so a depot needs as many as are under
way at the same time. Sorted by start, trip i takes a new vehicle only if all
that have come back are out again; else it takes over from the trip that ended
next. Which one that is follows from counts alone: trips all start on the hour of
a day, so the counts of a depot and class have one row for each day, and the trips
themselves are ranked without gathering them. Following the links back to each
vehicle's first trip gives its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.functions.clock import departure_start
from fleetplan.functions.joins import small
from fleetplan.functions.ranking import rank_within
from fleetplan.operators.routing import stop_timeline
from fleetplan.session import cut_lineage

OWNER = ["depot_code", "vehicle_type_id"]
TRIP = ["plan_id", "route_id"]


def trips(sequence: DataFrame, stops: DataFrame, classes: DataFrame, plans: DataFrame) -> DataFrame:
    """Each sequenced route as a round trip from the hub: its depot, class, start and busy minutes."""
    visits = sequence.where("not is_return").select(*TRIP, "order_id", (F.col("stop_seq") + 1).alias("seq"))
    visits = visits.join(stops.select(*TRIP, "order_id", "lat", "lon", "speed_kmh"), [*TRIP, "order_id"])
    hubs = small(plans.select("plan_id", F.col("hub_lat").alias("lat"), F.col("hub_lon").alias("lon")))
    ends = visits.groupBy(*TRIP).agg(F.max("seq").alias("last"), F.first("speed_kmh").alias("speed_kmh")).join(hubs, "plan_id")
    ends = ends.withColumn("seq", F.explode(F.array(F.lit(0), F.col("last") + 1))).withColumn("order_id", F.lit(None).cast("bigint"))
    path = visits.unionByName(ends.select(visits.columns)).withColumn("minutes_to_deadline", F.lit(None).cast("double"))
    busy = stop_timeline(path, order_col="seq").groupBy(*TRIP).agg(F.max("elapsed_min").alias("busy_min"))
    start = small(plans.select("plan_id", "depot_code", departure_start("departure").alias("starts_at")))
    return busy.join(classes.select(*TRIP, "vehicle_type_id"), TRIP).join(start, "plan_id").select(*TRIP, *OWNER, "starts_at", "busy_min")


def assign_vehicles(trips: DataFrame) -> DataFrame:
    """``trips`` with ``vehicle_no``, from 1 for each depot and class, and ``vehicles_needed``, the fewest that do."""
    timed = trips.withColumn("ends_at", F.timestamp_add("MICROSECOND", F.round(F.col("busy_min") * 60e6).cast("long"), F.col("starts_at")))
    timed = cut_lineage(rank_within(rank_within(timed, OWNER, ["starts_at", *TRIP], "i"), OWNER, ["ends_at", *TRIP], "ended"))
    # By day: trips started so far, and those back by then.
    days = cut_lineage(timed.groupBy(*OWNER, "starts_at").agg(F.count(F.lit(1)).alias("n")))
    calendar = days.groupBy(*OWNER).agg(F.array_sort(F.collect_list("starts_at")).alias("starts"))
    again = F.get(F.filter("starts", lambda s: s >= F.col("ends_at")), F.lit(0))
    back = timed.join(small(calendar), OWNER).select(*OWNER, again.alias("starts_at")).groupBy(*OWNER, "starts_at").agg(F.count(F.lit(1)).alias("back"))
    order = Window.partitionBy(*OWNER).orderBy("starts_at")
    days = days.join(back, [*OWNER, "starts_at"], "left").fillna(0, ["back"]).select(*OWNER, "starts_at", F.sum("n").over(order).alias("started"), F.sum("back").over(order).alias("back"))
    out = F.max(F.col("started") - F.col("back"))
    days = days.select(*OWNER, "starts_at", "back", F.coalesce(out.over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("owned"), out.over(Window.partitionBy(*OWNER)).alias("vehicles_needed"))
    placed = timed.join(small(cut_lineage(days)), [*OWNER, "starts_at"])
    after = F.col("i") - F.col("owned")  # the trip, by end, whose vehicle comes next
    placed = cut_lineage(placed.withColumn("after", F.when(after <= F.col("back"), after)).withColumn("vehicle_no", F.when(F.col("after").isNull(), F.col("i") - F.col("back"))))
    links = placed.select(*OWNER, "ended", F.col("after").cast("int").alias("after"), F.col("vehicle_no").cast("int").alias("vehicle_no"))
    while not links.where("vehicle_no is null").isEmpty():
        earlier = links.select(*OWNER, F.col("ended").alias("after"), F.col("after").alias("_after"), F.col("vehicle_no").alias("_no"))
        links = links.join(earlier, [*OWNER, "after"], "left")
        links = cut_lineage(links.select(*OWNER, "ended", F.when(F.col("vehicle_no").isNull(), F.col("_after")).alias("after"), F.coalesce("vehicle_no", "_no").alias("vehicle_no")))
    return placed.drop("vehicle_no", "after").join(links.drop("after"), [*OWNER, "ended"]).select(*trips.columns, "vehicle_no", F.col("vehicles_needed").cast("int").alias("vehicles_needed"))

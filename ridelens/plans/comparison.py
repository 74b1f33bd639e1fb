"""Comparisons of the two feeds beyond fleet-wide ratios: same routes at same hours, and vehicles in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.operators.sets import union_all
from ridelens.plans.cleaning import RIDESHARE_CLEAN_SQL, TAXI_CLEAN_SQL, Published, cleaned_trips
from ridelens.plans.sqltext import with_views


def route_comparison(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Per route: fares and durations of both feeds over the hours of the day in which both drive it.

    Means are taken per hour and weighted by the hour's taxi trips for both feeds, so that neither looks
    dearer only because it drives at other hours. Trips are reduced to one row per route and hour first.
    """
    route = ["PULocationID", "DOLocationID"]
    parts = []
    for feed in (feeds.TAXI, feeds.RIDESHARE):
        means = {"fare": "total_amount", "minutes": "trip_time"}
        if feed is feeds.RIDESHARE:
            means["wait"] = "waiting_time"
        trips = cleaned_trips(spark, data_dir, feed, cleaned=cleaned)
        parts.append(
            trips.groupBy(*route, F.hour("pickup_datetime").alias("hour")).agg(
                F.count(F.lit(1)).alias(f"{feed.name}_trips"), *[F.avg(c).alias(f"{feed.name}_{name}") for name, c in means.items()]
            )
        )
    weight = F.col("_weight")
    both = parts[0].join(parts[1], [*route, "hour"]).withColumn("_weight", F.col("taxi_trips"))
    weighted = ["taxi_fare", "rideshare_fare", "taxi_minutes", "rideshare_minutes", "rideshare_wait"]
    return both.groupBy(*route).agg(
        F.sum("taxi_trips").alias("taxi_trips"),
        F.sum("rideshare_trips").alias("rideshare_trips"),
        *[(F.sum(F.col(c) * weight) / F.sum(weight)).alias(c) for c in weighted],
    )


def vehicles_in_use(trips: DataFrame) -> DataFrame:
    """Per date: the most vehicles occupied at once, since when, and the hours occupied.

    A trip occupies a vehicle from pickup up to, but not including, dropoff; rows with the same trip_id are
    one trip. Trips are cut at midnight, so each date is counted by itself from one row per instant at
    which the number changes.
    """
    once = trips.select("trip_id", "pickup_datetime", "dropoff_datetime").where("dropoff_datetime > pickup_datetime").dropDuplicates(["trip_id"])
    last = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    days = once.withColumn("date", F.explode(F.sequence(F.to_date("pickup_datetime"), last)))
    midnight = F.col("date").cast("timestamp_ntz")
    begin = F.greatest("pickup_datetime", midnight)
    next_midnight = F.date_add("date", 1).cast("timestamp_ntz")
    end = F.least("dropoff_datetime", next_midnight)
    seconds = F.unix_micros(end.cast("timestamp")) - F.unix_micros(begin.cast("timestamp"))
    changes = F.array(F.struct(begin.alias("at"), F.lit(1).alias("more"), seconds.alias("micros")), F.struct(end.alias("at"), F.lit(-1).alias("more"), F.lit(0).cast("long").alias("micros")))
    instants = days.select("date", F.inline(changes)).groupBy("date", "at").agg(F.sum("more").alias("more"), F.sum("micros").alias("micros"))
    so_far = Window.partitionBy("date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = instants.withColumn("vehicles", F.sum("more").over(so_far))
    # The highest number comes first, and of equal ones the earliest.
    peak = F.max_by(F.struct("vehicles", "at"), F.struct("vehicles", -F.unix_micros(F.col("at").cast("timestamp"))))
    return counted.groupBy("date").agg(peak.alias("peak"), (F.sum("micros") / 3.6e9).alias("vehicle_hours")).select(
        "date", F.col("peak.vehicles").alias("peak_vehicles"), F.col("peak.at").alias("peak_start"), "vehicle_hours"
    )


def occupied_vehicles(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """How many vehicles of each feed carried passengers at once on each date."""
    return union_all(
        [
            vehicles_in_use(cleaned_trips(spark, data_dir, feed, cleaned=cleaned)).select(F.lit(feed.name).alias("feed"), "*")
            for feed in (feeds.TAXI, feeds.RIDESHARE)
        ]
    )


_VIEWS = {"taxi": TAXI_CLEAN_SQL, "rideshare": RIDESHARE_CLEAN_SQL}

ROUTE_COMPARISON_SQL = with_views(
    _VIEWS,
    """
SELECT PULocationID, DOLocationID, sum(t.n)::BIGINT AS taxi_trips, sum(r.n)::BIGINT AS rideshare_trips,
  sum(t.fare * t.n) / sum(t.n) AS taxi_fare, sum(r.fare * t.n) / sum(t.n) AS rideshare_fare,
  sum(t.minutes * t.n) / sum(t.n) AS taxi_minutes, sum(r.minutes * t.n) / sum(t.n) AS rideshare_minutes,
  sum(r.wait * t.n) / sum(t.n) AS rideshare_wait
FROM (SELECT PULocationID, DOLocationID, hour(pickup_datetime) AS h, count(*) AS n,
    avg(total_amount) AS fare, avg(trip_time) AS minutes FROM taxi GROUP BY ALL) t
JOIN (SELECT PULocationID, DOLocationID, hour(pickup_datetime) AS h, count(*) AS n,
    avg(total_amount) AS fare, avg(trip_time) AS minutes, avg(waiting_time) AS wait FROM rideshare GROUP BY ALL) r
  USING (PULocationID, DOLocationID, h)
GROUP BY PULocationID, DOLocationID
""",
)

#: Counts the trips under way at every trip's beginning and at midnight, which is enough to find the peak.
OCCUPIED_VEHICLES_SQL = with_views(
    _VIEWS
    | {
        "trips": """
  SELECT DISTINCT 'taxi' AS feed, trip_id, pickup_datetime AS a, dropoff_datetime AS b FROM taxi WHERE dropoff_datetime > pickup_datetime
  UNION ALL
  SELECT DISTINCT 'rideshare', trip_id, pickup_datetime, dropoff_datetime FROM rideshare WHERE dropoff_datetime > pickup_datetime""",
        "days": """
  SELECT feed, trip_id, d::DATE AS date, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM trips)""",
        "starts": "SELECT DISTINCT feed, date, a AS t FROM days",
        "busy": """
  SELECT s.feed, s.date, s.t, count(*) AS n FROM starts s JOIN days d ON d.feed = s.feed AND d.date = s.date AND d.a <= s.t AND d.b > s.t
  GROUP BY ALL""",
        "hours": "SELECT feed, date, sum(date_diff('second', a, b)) / 3600 AS h FROM days GROUP BY ALL",
    },
    """
SELECT feed, date, n AS peak_vehicles, t AS peak_start, h AS vehicle_hours FROM busy JOIN hours USING (feed, date)
QUALIFY row_number() OVER (PARTITION BY feed, date ORDER BY n DESC, t) = 1
""",
)

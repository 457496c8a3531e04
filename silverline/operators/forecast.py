"""Forecasts hourly pickups of every zone for a month from the months before it.

Trips are first counted per zone and hour. Everything after that works on these counts, whose
number depends on zones and hours, not on trips.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.time import hour_of


def zone_hours(clean: DataFrame) -> DataFrame:
    """Trips per pickup zone and wall-clock hour; hours without trips have no row."""
    return clean.groupBy("PULocationID", hour_of("tpep_pickup_datetime").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trips"))


def _at(moment: datetime) -> Column:
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _estimates(counts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Two estimates for each zone seen before ``start`` and each hour from ``start`` to ``end``.

    ``own`` is the zone's mean in that hour of the day. ``shared`` gives the zone its share of the
    whole city's mean in that hour of that weekday, which is steadier for zones with few trips.
    """
    past = counts.filter(F.col("pickup_hour") < _at(start)).withColumns(
        {"hour": F.hour("pickup_hour"), "weekday": F.weekday("pickup_hour"), "day": F.to_date("pickup_hour")}
    )
    whole = past.agg(F.count_distinct("day").alias("days"), F.sum("trips").alias("trips")).first()
    weekdays = past.groupBy("weekday").agg(F.count_distinct("day").alias("weekday_days"))
    city = past.groupBy("weekday", "hour").agg(F.sum("trips").alias("city_hour_trips"))
    own = past.groupBy("PULocationID", "hour").agg(F.sum("trips").alias("own_trips"))

    hours = F.sequence(_at(start), _at(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    slots = (
        past.groupBy("PULocationID")
        .agg(F.sum("trips").alias("zone_trips"))
        .withColumn("pickup_hour", F.explode(hours))
        .withColumns({"hour": F.hour("pickup_hour"), "weekday": F.weekday("pickup_hour")})
    )
    joined = slots.join(own, ["PULocationID", "hour"], "left").join(weekdays, "weekday", "left").join(city, ["weekday", "hour"], "left")
    mean = F.coalesce("own_trips", F.lit(0)) / F.lit(whole.days)
    city_mean = F.coalesce("city_hour_trips", F.lit(0)) / F.col("weekday_days")
    shared = F.col("zone_trips") / F.lit(whole.trips) * city_mean
    return joined.select("PULocationID", "pickup_hour", mean.alias("own"), F.coalesce(shared, mean).alias("shared"))


def _with_trips(estimates: DataFrame, counts: DataFrame) -> DataFrame:
    return estimates.join(counts, ["PULocationID", "pickup_hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))


def shared_weight(counts: DataFrame, start: datetime, end: datetime) -> float:
    """The weight of the shared estimate, from 0 to 1, that would have forecast ``start`` to ``end`` best.

    It minimises the squared error of ``own + weight * (shared - own)``. Without trips before
    ``start`` nothing can be learned and the weight is 0.
    """
    gap = F.col("shared") - F.col("own")
    tried = _with_trips(_estimates(counts, start, end), counts)
    fit = tried.agg(F.sum((F.col("trips") - F.col("own")) * gap).alias("gain"), F.sum(gap * gap).alias("spread")).first()
    return min(1.0, max(0.0, fit.gain / fit.spread)) if fit.spread else 0.0


def forecast_month(counts: DataFrame, year: int, month: int) -> DataFrame:
    """Trips and their forecast per zone and hour of a month, hours without trips included.

    ``counts`` comes from :func:`zone_hours`; store it first, as it is read several times. Only
    hours before the month shape the forecast: the month before it, forecast from the time before
    that, sets how much zones borrow from the city. Zones without earlier trips get no rows.
    """
    start = datetime(year, month, 1)
    end = datetime(year + month // 12, month % 12 + 1, 1)
    before = datetime(year - (month == 1), (month - 2) % 12 + 1, 1)
    weight = F.lit(shared_weight(counts, before, start))
    forecast = F.col("own") + weight * (F.col("shared") - F.col("own"))
    return _with_trips(_estimates(counts, start, end), counts).select("PULocationID", "pickup_hour", "trips", forecast.alias("forecast"))

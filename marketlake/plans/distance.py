"""Places of zip prefixes, distances between them, and how distance affects delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import expressions as X

EARTH_RADIUS_KM = 6371

# Lower bound in km of each band.
DISTANCE_BANDS = {0: "0-100", 100: "100-500", 500: "500-1000", 1000: "1000-2000", 2000: "2000+"}


def prefix_places(geolocation: DataFrame) -> DataFrame:
    """``zip, lat, lng``: the mean of the distinct surveyed points of each zip prefix.

    Points off the globe, such as those whose decimal point got lost, are ignored.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = geolocation.where(lat.between(-90, 90) & lng.between(-180, 180)).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), lat.alias("lat"), lng.alias("lng")).distinct()
    return points.groupBy("zip").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def great_circle_km(lat_a, lng_a, lat_b, lng_b) -> Column:
    """Distance of two points, in degrees, on a sphere of the earth's size; null if any is null."""
    lat_a, lng_a, lat_b, lng_b = (
        F.radians(F.col(c) if isinstance(c, str) else c) for c in (lat_a, lng_a, lat_b, lng_b))
    half_chord = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
                  + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2))
    # Rounding can lift opposite points a little above 1; ``least`` alone would turn null into 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def distance_band(km) -> Column:
    """The band of a distance, lower bound included; ``unknown`` for null."""
    km = F.col(km) if isinstance(km, str) else km
    band = F.lit("unknown")
    for lower, name in DISTANCE_BANDS.items():
        band = F.when(km >= lower, F.lit(name)).otherwise(band)
    return band


def shipments(delivered: DataFrame, items: DataFrame, customers: DataFrame,
              sellers: DataFrame) -> DataFrame:
    """One row for each seller of each delivered order row, with both zip prefixes.

    A buyer with several zip prefixes gives a row for each; orders or sellers without a match give none.
    """
    from_seller = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    buyers = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("buyer_zip")).distinct()
    origins = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
    orders = delivered.select(
        "order_id", "customer_id", "is_late",
        X.elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
    return orders.join(from_seller, "order_id").join(buyers, "customer_id").join(origins, "seller_id")


def delivery_time_by_distance(delivered: DataFrame, items: DataFrame, customers: DataFrame,
                              sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Shipments, mean distance and delivery time, and late percentage per band of distance.

    Shipments are counted per pair of zip prefixes before places are looked up, so a city that sells or
    buys very much is looked up once for each of its partners.
    """
    routes = shipments(delivered, items, customers, sellers).groupBy("buyer_zip", "seller_zip").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if("is_late").alias("late"),
        F.sum("days").alias("days"), F.count("days").alias("with_days"))
    places = prefix_places(geolocation)
    buyer = places.toDF("buyer_zip", "buyer_lat", "buyer_lng")
    seller = places.toDF("seller_zip", "seller_lat", "seller_lng")
    km = great_circle_km("buyer_lat", "buyer_lng", "seller_lat", "seller_lng")
    measured = routes.join(buyer, "buyer_zip", "left").join(seller, "seller_zip", "left").withColumn("km", km)
    return measured.groupBy(distance_band("km").alias("distance_band")).agg(
        F.sum("shipments").alias("shipments"),
        X.ratio(F.sum(F.col("km") * F.col("shipments")), F.sum("shipments")).alias("avg_distance_km"),
        X.ratio(F.sum("days"), F.sum("with_days")).alias("avg_delivery_days"),
        X.percentage(F.sum("late"), F.sum("shipments")).alias("late_pct"))

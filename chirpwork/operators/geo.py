"""Geotagged points: counts per written coordinate pair, map centre, hexagon density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.geo import DEFAULT_HEX_RADIUS_M, hex_cell
from chirpwork.functions.parsing import MISSING_MARKER, parse_decimal
from chirpwork.sources.sinks import reliable_checkpoint


def geo_point_counts(posts: DataFrame) -> DataFrame:
    """Posts per (place name, latitude text, longitude text) with numeric coordinates.

    Rows need non-NULL coordinate strings (`NA` is kept here).  The count is
    of non-NULL place names, so the NULL-name group counts 0.  Grouping is on
    the raw strings; the numbers are parsed after grouping.
    """
    kept = posts.filter(F.col("place_lat").isNotNull() & F.col("place_lon").isNotNull())
    grouped = kept.groupBy(
        "place_name",
        F.col("place_lat").alias("lat_text"),
        F.col("place_lon").alias("lon_text"),
    ).agg(F.count("place_name").alias("tweet_count"))
    return grouped.select(
        "place_name",
        "lat_text",
        "lon_text",
        parse_decimal("lat_text").alias("place_lat"),
        parse_decimal("lon_text").alias("place_lon"),
        "tweet_count",
    )


def valid_points(points: DataFrame) -> DataFrame:
    """Rows of the point counts whose two coordinates parsed as numbers (no range check)."""
    return points.filter(F.col("place_lat").isNotNull() & F.col("place_lon").isNotNull())


def geo_center(points: DataFrame) -> DataFrame:
    """Unweighted mean latitude and longitude of the valid points, and their number."""
    return valid_points(points).agg(
        F.avg("place_lat").alias("center_lat"),
        F.avg("place_lon").alias("center_lon"),
        F.count(F.lit(1)).alias("points"),
    )


def geo_hex_density(
    points: DataFrame, lat0: float | Column | None = None, radius_m: float = DEFAULT_HEX_RADIUS_M
) -> DataFrame:
    """Points per hexagonal cell; every in-range point counts once.

    `lat0` is the latitude where the projection is true to scale.  By default
    it is the map centre's latitude, the mean of the valid points; the points
    are then stored once, as they are read twice.
    """
    if lat0 is None:
        points = reliable_checkpoint(points)
        lat0 = geo_center(points).select("center_lat").scalar()
    in_range = valid_points(points).filter(
        F.col("place_lat").between(-90.0, 90.0) & F.col("place_lon").between(-180.0, 180.0)
    )
    cells = in_range.select(hex_cell("place_lat", "place_lon", lat0, radius_m).alias("c"))
    return cells.groupBy("c.hex_q", "c.hex_r").agg(F.count(F.lit(1)).alias("points"))


def invalid_coordinates_report(posts: DataFrame) -> DataFrame:
    """Rows with a present coordinate that is unusable, with the reason.

    `unparseable` when a present value is not a finite number or only one
    of the pair is present; else `out_of_range` outside [-90, 90] x [-180, 180].
    """
    lat_raw, lon_raw = F.col("place_lat"), F.col("place_lon")
    lat_present = lat_raw.isNotNull() & (lat_raw != F.lit(MISSING_MARKER))
    lon_present = lon_raw.isNotNull() & (lon_raw != F.lit(MISSING_MARKER))
    lat, lon = parse_decimal(lat_raw), parse_decimal(lon_raw)
    unparseable = (lat_present & lat.isNull()) | (lon_present & lon.isNull()) | (lat_present != lon_present)
    out_of_range = ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)
    reason = F.when(unparseable, F.lit("unparseable")).when(out_of_range, F.lit("out_of_range"))
    kept = posts.filter(lat_present | lon_present)
    return (
        kept.select("tweet_id", "place_name", "place_lat", "place_lon", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )

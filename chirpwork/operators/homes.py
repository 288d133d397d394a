"""Where authors are at home, by the places of their posts or by their profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import as_column
from chirpwork.functions.parsing import latitude, longitude
from chirpwork.operators.posts import dedupe_posts
from chirpwork.sources.sinks import stored


def place_key(c) -> Column:
    """A place name without outer spaces and in lower case; NULL when empty or `na`."""
    name = F.lower(F.trim(as_column(c)))
    return F.when(~name.isin("", "na"), name)


def author_home_places(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per author: the home place, whether `posts` or the `profile` tells it, and its coordinates.

    Home is the place that most of the author's posts are tagged with.  Authors
    without tagged posts get the location of their latest profile that names a
    place known from any post.  The coordinates are the means over all posts
    tagged with the place.  Authors without a home place have NULLs.

    The posts are first counted per author and place, and all else reads these counts.
    """
    lat, lon = latitude("place_lat"), longitude("place_lon")
    located = lat.isNotNull() & lon.isNotNull()
    counts = stored(
        dedupe_posts(posts)
        .groupBy("user_id_str", place_key("place_name").alias("place"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(located).alias("located"),
            F.sum(F.when(located, lat)).alias("lat"),
            F.sum(F.when(located, lon)).alias("lon"),
        )
    )
    places = counts.filter("place IS NOT NULL").groupBy("place").agg(
        F.try_divide(F.sum("lat"), F.sum("located")).alias("home_lat"),
        F.try_divide(F.sum("lon"), F.sum("located")).alias("home_lon"),
    )

    most = F.min(F.when(F.col("place").isNotNull(), F.struct((-F.col("posts")).alias("order"), "place")))
    authors = counts.filter("user_id_str IS NOT NULL").groupBy("user_id_str").agg(most.alias("most"))
    told = snapshots.select("user_id_str", "snapshot_at", place_key("location").alias("place")).filter("place IS NOT NULL")
    # One row per profile text and time first, so that a much used location stays small in the join.
    named = told.groupBy("user_id_str", "place").agg(F.max("snapshot_at").alias("snapshot_at"))
    known = named.join(places.select("place"), "place", "left_semi")
    latest = known.groupBy("user_id_str", "snapshot_at").agg(F.min("place").alias("place"))
    profiles = latest.groupBy("user_id_str").agg(F.max_by("place", "snapshot_at").alias("profile_place"))

    homes = authors.join(profiles, "user_id_str", "left").select(
        "user_id_str",
        F.coalesce("most.place", "profile_place").alias("place"),
        F.when(F.col("most").isNotNull(), "posts").when(F.col("profile_place").isNotNull(), "profile").alias("source"),
    )
    return homes.join(places, "place", "left").select(
        "user_id_str", F.col("place").alias("home_place"), "source", "home_lat", "home_lon"
    )

"""The health of the feeds: missed polls, stuck lists, broken files and properties that come and go."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    octet_length,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from spokewise.functions.geojson import LOADED_PROPERTIES, parse_properties
from spokewise.functions.object_keys import parse_feed_id, parse_poll_time
from spokewise.functions.times import SECOND, elapsed, period_number, add_duration
from spokewise.operators.flatten import READABLE_STATUSES, decode_files
from spokewise.operators.timeline import distinct_times_with_previous
from spokewise.rules import POLL_INTERVAL
from spokewise.schemas import POLL
from spokewise.workspace import materialize


def get_latest_polls(snapshots: DataFrame) -> DataFrame:
    """The deliveries of each feed's newest poll."""
    newest = snapshots.groupBy("feed_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return snapshots.join(newest, list(POLL), "left_semi")


def with_previous_poll_time(polls: DataFrame) -> DataFrame:
    """The distinct polls, each with the time of its feed's previous one in ``prev_ts``."""
    times = distinct_times_with_previous(
        polls.select("feed_id", col("snapshot_ts").alias("ts")), ["feed_id"]
    )
    return times.withColumnRenamed("ts", "snapshot_ts")


def poll_gaps(files: DataFrame, every: timedelta = POLL_INTERVAL) -> DataFrame:
    """Consecutive polls of a feed between which the schedule was due, from the files' keys alone."""
    polls = files.select(
        parse_feed_id("object_key").alias("feed_id"),
        parse_poll_time("object_key").alias("snapshot_ts"),
    )
    last_due_before = period_number(add_duration("snapshot_ts", -SECOND), every)
    gaps = with_previous_poll_time(polls).select(
        "feed_id",
        col("prev_ts").alias("last_poll"),
        col("snapshot_ts").alias("next_poll"),
        (last_due_before - period_number("prev_ts", every)).alias("missed"),
    )
    return gaps.filter(col("missed") > 0)


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Each poll against its feed's previous one; the comparisons are null for a feed's first poll.

    ``appeared`` and ``vanished`` count bikes that only one of the two lists, ``refreshed`` those in
    both that bring a report time not seen in the earlier one. ``frozen`` marks a stuck feed, which
    repeats a non-empty list unchanged. The polls are read once, and only their tags and a digest are shuffled.
    """
    features = col("features")
    digest = when(
        array_size(features) > 0,
        sha2(to_json(features, {"ignoreNullFields": "false"}), 256),
    )
    tags = (
        _distinct_bike_keys(features).alias("bikes"),
        _report_keys(features).alias("reports"),
    )
    summaries = snapshots.select(
        *POLL, struct(*tags, digest.alias("digest")).alias("poll")
    )
    polls = materialize(summaries.dropDuplicates(list(POLL)))
    earlier = polls.select(
        "feed_id", col("snapshot_ts").alias("prev_ts"), col("poll").alias("before")
    )
    pairs = polls.join(with_previous_poll_time(polls), list(POLL)).join(
        earlier, ["feed_id", "prev_ts"], "left"
    )
    new_reports = array_except("poll.reports", "before.reports")
    compared = pairs.select(
        *POLL,
        col("prev_ts").isNotNull().alias("follows"),
        col("poll.bikes").alias("now"),
        col("before.bikes").alias("then"),
        transform(new_reports, lambda tag: substring_index(tag, " ", 1)).alias(
            "with_news"
        ),
        coalesce(col("poll.digest") == col("before.digest"), lit(False)).alias("same"),
    )
    changes = {
        "appeared": array_size(array_except("now", "then")).cast("long"),
        "vanished": array_size(array_except("then", "now")).cast("long"),
        "refreshed": array_size(array_intersect("with_news", "then")).cast("long"),
        "frozen": col("same"),
    }
    return compared.select(
        *POLL,
        array_size("now").cast("long").alias("bikes"),
        *(when(col("follows"), value).alias(name) for name, value in changes.items()),
    )


def summarize_files(decoded: DataFrame) -> DataFrame:
    """Status, number of features and size of decoded files; what is no JSON object has no count."""
    features = coalesce(array_size("features"), lit(0)).cast("long")
    return decoded.withColumns(
        {
            "features": when(~col("status").isin("blank", "malformed"), features),
            "body_bytes": octet_length("body").cast("long"),
        }
    )


def feed_scorecard(files: DataFrame, every: timedelta = POLL_INTERVAL) -> DataFrame:
    """Per feed: its files, how many of them were unreadable, empty or late, and the observations that they gave.

    A file is late if it was stored more than ``every`` after its poll, when the next one was due.
    """
    status = col("status")
    delay_s = col("delay_s")
    timed = decode_files(files).withColumn(
        "delay_s", elapsed(parse_poll_time("object_key"), "stored_at")
    )
    return timed.groupBy(parse_feed_id("object_key").alias("feed_id")).agg(
        count("*").alias("files"),
        count_if(~status.isin(*READABLE_STATUSES)).alias("unreadable"),
        count_if(status == "no_features").alias("empty"),
        count_if(delay_s > every / SECOND).alias("late"),
        F.max(delay_s).alias("worst_delay_s"),
        F.sum(when(status == "ok", array_size("features")).otherwise(0)).alias(
            "observations"
        ),
    )


def feed_schema_drift(files: DataFrame) -> DataFrame:
    """Every property that a feed has sent: how often, in which files, and whether the loader keeps it."""
    features = files.select(
        "object_key", explode(parse_properties(col("body"))).alias("values")
    )
    properties = features.withColumn(
        "property", explode(array_distinct(map_keys("values")))
    )
    per_file = properties.groupBy("object_key", "property").agg(
        count("*").alias("features"),
        count_if(try_element_at("values", "property").isNull()).alias("null_values"),
    )
    return (
        per_file.groupBy(parse_feed_id("object_key").alias("feed_id"), "property")
        .agg(
            F.sum("features").alias("features"),
            F.sum("null_values").alias("null_values"),
            count("*").alias("files"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
        .withColumn("loaded", col("property").isin(*LOADED_PROPERTIES))
    )


def _coalesce_to_empty_array(features: Column) -> Column:
    return coalesce(features, array())


def _distinct_bike_keys(features: Column) -> Column:
    """A poll's distinct bikes, in hexadecimal so that a tag holds no space."""
    ids = array_compact(_coalesce_to_empty_array(features)["properties"]["bike_id"])
    return array_distinct(transform(ids, lambda bike_id: F.hex(bike_id)))


def _report_keys(features: Column) -> Column:
    """A poll's reports as ``<bike tag> <time text>``. Sets of texts are hashed; sets of structs are not."""
    tags = transform(
        _coalesce_to_empty_array(features)["properties"],
        lambda listed: concat(
            F.hex(listed["bike_id"]), lit(" "), listed["last_updated_dt"]
        ),
    )
    return array_compact(tags)

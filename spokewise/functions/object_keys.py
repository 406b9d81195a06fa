"""Build and parse raw zone object keys: ``FEED/raw/YYYY/MM/DD/HH/MM.json.gz``, using the poll time in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    format_string,
    lit,
    month,
    pmod,
    regexp_replace,
    rlike,
    substring_index,
    when,
    year,
)

from spokewise.functions.times import MINUTE, hour_of_day, period_number, utc_date

KEY_PATTERN = r"[^/]+/raw/(\d{4})/(\d\d)/(\d\d)/(\d\d)/(\d\d)\.json\.gz\z"


def build_object_key(feed_id: Column | str, snapshot_ts: Column | str) -> Column:
    """Build the object key under which a poll is stored."""
    date = utc_date(snapshot_ts)
    minute = pmod(period_number(snapshot_ts, MINUTE), lit(60))
    parts = (year(date), month(date), day(date), hour_of_day(snapshot_ts), minute)
    return format_string("%s/raw/%04d/%02d/%02d/%02d/%02d.json.gz", feed_id, *parts)


def parse_feed_id(key: Column | str) -> Column:
    """Extract the feed id, which is the key's first path segment."""
    return substring_index(key, "/", 1)


def parse_poll_time(key: Column | str) -> Column:
    """Extract the poll timestamp; null if the key does not match the pattern or its date or time is invalid."""
    anchored_pattern = f"^{KEY_PATTERN}"
    iso_timestamp = regexp_replace(key, anchored_pattern, "$1-$2-$3T$4:$5:00Z")
    return when(rlike(key, lit(anchored_pattern)), iso_timestamp.try_cast("timestamp"))

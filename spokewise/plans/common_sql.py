"""DuckDB SQL fragments shared by the reference queries."""

from datetime import datetime

from spokewise.plans.clock import HISTORY_END

OBSERVATION = "bike_id, ts, range_m, lon, lat, station_id"
VALID_POSITION = "abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)"


def timestamp_literal(value: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"TIMESTAMPTZ '{value.isoformat()}'"


def hour(ts: str = "ts") -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"to_timestamp(floor(epoch({ts}) / 3600) * 3600)"


def date(ts: str = "ts") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({ts} AT TIME ZONE 'UTC' AS DATE)"


def seconds(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, including the fractional part."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def metres(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return SQL for the great-circle distance in metres."""
    haversine = f"""(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"""
    return f"(2 * 6371000 * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine}))))"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp."""
    return rf"""CASE
        WHEN regexp_full_match(trim({text}), '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN try_cast(trim({text}) AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match(trim({text}), '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(trim({text}) AS TIMESTAMPTZ) END"""


AS_OF = timestamp_literal(HISTORY_END)

REPORTS = """
SELECT * FROM telemetry WHERE bike_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bike_id, ts ORDER BY record_id) = 1
"""

STEPS = f"""
SELECT *, {metres("prev_lon", "prev_lat", "lon", "lat")} AS step_m, {seconds("prev_ts", "ts")} AS step_s
FROM (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(lon) OVER w AS prev_lon, lag(lat) OVER w AS prev_lat,
           lag(range_m) OVER w AS prev_range, lag(station_id) OVER w AS prev_station
    FROM ({REPORTS}) WHERE {VALID_POSITION} WINDOW w AS (PARTITION BY bike_id ORDER BY ts))
"""

MOVES = f"""
SELECT bike_id, lag(station_id) OVER w AS origin, lag(ts) OVER w AS left_ts, station_id AS destination, ts
FROM ({REPORTS}) WHERE station_id <> '' WINDOW w AS (PARTITION BY bike_id ORDER BY ts)
QUALIFY origin <> destination
"""

SNAPSHOT_ROWS = f"""
SELECT feed_id, snapshot_ts, feature_pos, f.properties.bike_id AS bike_id,
       {parse_iso_timestamp("f.properties.last_updated_dt")} AS ts, f.properties.current_range_meters AS range_m,
       f.geometry.coordinates[1] AS lon, f.geometry.coordinates[2] AS lat, f.properties.station_id AS station_id
FROM (SELECT *, unnest(features) AS f, unnest(range(len(features))) AS feature_pos FROM snapshots)
"""

FILES = r"""
SELECT *, CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
               WHEN document IS NULL THEN 'malformed'
               WHEN regexp_matches(body, '\S\s*[\r\n]\s*\S') THEN 'multi_line'
               WHEN len(feature_list) > 0 THEN 'ok' ELSE 'no_features' END AS status
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document,
           json_extract(document, '$.features[*]') AS feature_list, split_part(object_key, '/', 1) AS feed_id,
           try_strptime(regexp_extract(object_key, '^[^/]+/raw/(\d{4}(/\d\d){4})\.json\.gz$', 1), '%Y/%m/%d/%H/%M')
               AT TIME ZONE 'UTC' AS snapshot_ts
    FROM raw_files)
"""
# DuckDB cannot decompress a column value, so archive queries need a table of files with the decompressed
# ``bytes`` and the decoded text as ``body``, both null for a corrupt file.
ARCHIVE_FILES = FILES.replace("raw_files", "archive_bodies")


def file_rows(status: str = "ok", files: str = FILES) -> str:
    """Return SQL that extracts observations from raw files with the given status."""

    def extract_field(path: str, json_types: str, sql_type: str) -> str:
        return f"CASE WHEN json_type(f, '{path}') IN ({json_types}) THEN try_cast(f ->> '{path}' AS {sql_type}) END"

    integer_types = "'BIGINT', 'UBIGINT'"
    id_types = f"'VARCHAR', {integer_types}"
    numeric_types = f"'DOUBLE', {integer_types}"
    return f"""
    SELECT object_key, stored_at, feed_id, snapshot_ts, CAST(pos AS INTEGER) AS feature_pos,
           {extract_field("$.properties.bike_id", id_types, "VARCHAR")} AS bike_id,
           {parse_iso_timestamp("(f ->> '$.properties.last_updated_dt')")} AS ts,
           {extract_field("$.properties.current_range_meters", integer_types, "BIGINT")} AS range_m,
           {extract_field("$.geometry.coordinates[0]", numeric_types, "DOUBLE")} AS lon,
           {extract_field("$.geometry.coordinates[1]", numeric_types, "DOUBLE")} AS lat,
           {extract_field("$.properties.station_id", id_types, "VARCHAR")} AS station_id
    FROM (SELECT object_key, stored_at, feed_id, snapshot_ts,
                 unnest(feature_list) AS f, unnest(range(len(feature_list))) AS pos
          FROM ({files}) WHERE status = '{status}')
    """


def drops(
    table: str = "telemetry", tie_break: str = "record_id", series: str = "bike_id"
) -> str:
    """Return SQL for the rows whose range dropped since the previous observation."""
    return f"""
    SELECT *, -d_m / 45000 * 100 AS decay_pct_h
    FROM (
        SELECT *, lag(range_m) OVER w AS prev_range, lag(ts) OVER w AS prev_ts, range_m - prev_range AS d_m,
               (floor(epoch(ts)) - floor(epoch(prev_ts))) / 3600 AS d_h
        FROM {table} WINDOW w AS (PARTITION BY {series} ORDER BY ts NULLS FIRST, {tie_break}))
    WHERE d_m < 0 AND d_h > 0
    """


def latest(table: str = "telemetry", series: str = "bike_id") -> str:
    """Return SQL for each bike's latest row in a table."""
    return f"""
    SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {series} ORDER BY ts DESC NULLS LAST, record_id DESC) = 1
    """


def churn(table: str = "telemetry", as_of: str = AS_OF) -> str:
    """Return SQL for station churn, joining each station's recent counts to its total row count."""
    return f"""
    SELECT station_id, distinct_bikes_24h, events_24h, current_bikes,
           distinct_bikes_24h / current_bikes AS churn_rate
    FROM (SELECT station_id, count(DISTINCT bike_id) AS distinct_bikes_24h, count(*) AS events_24h
          FROM {table} WHERE ts >= {as_of} - INTERVAL 24 HOURS GROUP BY ALL)
    LEFT JOIN (SELECT station_id, count(*) AS current_bikes FROM {table} GROUP BY ALL) USING (station_id)
    """


def with_cells(table: str = "telemetry") -> str:
    """Return SQL that adds the hex grid columns ``q``, ``r`` and ``cell`` by rounding cube coordinates."""
    return f"""
    SELECT *, q || '_' || r AS cell
    FROM (
        SELECT *, CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END AS BIGINT) AS q,
               CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -rq - rs ELSE rr END AS BIGINT) AS r
        FROM (
            SELECT *, round(fq) AS rq, round(fr) AS rr, round(-fq - fr) AS rs,
                   abs(rq - fq) AS dq, abs(rr - fr) AS dr, abs(rs + fq + fr) AS ds
            FROM (
                SELECT *, CASE WHEN abs(lon) <= 180 AND abs(lat) <= 90
                               THEN (lat - 53.3498e0) * 110574 / (1.5e0 * 200.786e0) END AS fr,
                       (lon + 6.2603e0) * 111320 * cos(radians(53.3498e0)) / (sqrt(3) * 200.786e0) - fr / 2 AS fq
                FROM {table})))
    """


def connected_components(nodes: str, edges: str) -> str:
    """Return SQL for each ``node``'s component (the smallest node reachable over ``a``-``b`` edges) and its size."""
    return f"""
    WITH RECURSIVE both_ways AS MATERIALIZED (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}),
    reach(node, other) AS (
        SELECT node, node FROM {nodes}
        UNION SELECT b, other FROM reach JOIN both_ways ON a = node WHERE other < b)
    SELECT node, min(other) AS component, count(*) OVER (PARTITION BY min(other)) AS size FROM reach GROUP BY node
    """


def serving_digest(history_sql: str, as_of: str) -> str:
    """Return SQL for all rows of the six serving tables and the row count of a history ordered by ``record_id``."""
    return f"""
    WITH history AS MATERIALIZED ({history_sql})
    SELECT 'telemetry' AS table_name, NULL::VARCHAR AS item, NULL::TIMESTAMPTZ AS ts, count(*)::DOUBLE AS value
    FROM history
    UNION ALL SELECT 'decay_summary', NULL, {hour()}, avg(decay_pct_h) FROM ({drops("history")}) GROUP BY 3
    UNION ALL SELECT 'h3_demand', cell, NULL, count(*) FROM ({with_cells("history")}) GROUP BY 2
    UNION ALL SELECT 'idle_alerts', bike_id, ts, range_m FROM history WHERE range_m < 2250
    UNION ALL SELECT 'station_crowding', station_id, NULL, count(*) FROM history GROUP BY 2
    UNION ALL SELECT 'ghost_bikes', bike_id, ts, range_m FROM ({latest("history")})
              WHERE ts < {as_of} - INTERVAL 6 HOURS
    UNION ALL SELECT 'station_churn', station_id, NULL, churn_rate FROM ({churn("history", as_of)})
    """

"""Generate a small synthetic dataset with many ties, boundary values, nulls and corrupt files."""

import base64
import gzip
import json
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from spokewise import schemas
from tests.builders import (
    LAT,
    LON,
    NOW,
    ago,
    at,
    collection,
    feature,
    north,
    seen,
    table,
)

BIKES = ["b1", "B1", " b1", "b2", "b3", "b4", "", "rothar-é", "🚲" * 40, None]
STATIONS = [
    "900",
    "900",
    "S1",
    "S1",
    "S2",
    "s2",
    "S3 ",
    "ｚ",
    "😀",
    "",
    None,
    None,
    None,
]
RANGES = [None, -1, 0, 2249, 2250, 45_000, 45_001, 65_535]
POSITIONS = [
    (None, None),
    (LON, None),
    (0.0, 0.0),
    (181.0, 91.0),
    (LAT, LON),
    (float("nan"), LAT),
    (180.0, 0.0),
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    ago(hours=24),
    ago(hours=24, microseconds=1),
    ago(hours=6),
    at("00:00"),
    NOW,
    ago(hours=-30),
]
STEPS_S = [
    0,
    0,
    0.25,
    1,
    20,
    59.75,
    120,
    240,
    240,
    240,
    900,
    901,
    3600,
    3 * 3600,
    6 * 3600,
    7 * 3600,
]
TIME_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.250Z",
    " %Y-%m-%dT%H:%M:%S+01:00 ",
    "%Y-%m-%d",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025",
    "0000-00-00 00:00:00",
    "2025-13-41 25:61:00",
    "08/08/2025 21:07",
]
FEEDS = ["north", "South", "east side", "_test", "a+b%20=c"]


def write_tables(spark: SparkSession, output_dir: str, seed: int | None) -> None:
    """Write the input tables as Parquet; they are empty if ``seed`` is None."""
    rng = random.Random(seed)
    table_specs = {
        "telemetry": (_generate_telemetry, schemas.TELEMETRY),
        "snapshots": (_generate_snapshots, schemas.SNAPSHOTS),
        "raw_files": (_generate_raw_files, schemas.RAW_FILES),
        "stations": (_generate_stations, schemas.STATIONS),
        "archive_files": (
            lambda _: _generate_archive(random.Random(seed))[0],
            schemas.ARCHIVE_FILES,
        ),
        "archive_history": (
            lambda _: _generate_archive(random.Random(seed))[1],
            schemas.ARCHIVE_HISTORY,
        ),
    }
    for name, (generate_rows, schema) in table_specs.items():
        table(spark, [] if seed is None else generate_rows(rng), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def _generate_telemetry(chance: random.Random) -> list[dict]:
    observations = []
    for bike_id in ["chatter", *BIKES, *(f"quiet-{n}" for n in range(25))]:
        n_reports = 900 if bike_id == "chatter" else 120 if bike_id in BIKES else 20
        intervals_s = STEPS_S[:9] if bike_id == "chatter" else STEPS_S
        ts = ago(hours=chance.randrange(20, 170))
        range_m = 9_000
        offset_m = 0.0
        station_id = None
        for _ in range(n_reports):
            ts += timedelta(seconds=chance.choice(intervals_s))
            if ts > NOW:
                break
            range_m += (
                chance.choice([4_499, 4_500, 9_000])
                if range_m < 900
                else -chance.choice([0, 50, 700])
            )
            offset_m = chance.choice(
                [offset_m, offset_m, 0, 120, 400, 1_300]
            ) + chance.uniform(-9, 9)
            station_id = (
                chance.choice(STATIONS) if chance.random() < 0.3 else station_id
            )
            row = seen(bike_id, ts, range_m, lat=north(offset_m), station_id=station_id)
            row.update(_generate_faulty_fields(chance))
            for _ in range(chance.choice([1, 1, 1, 2, 3])):
                delay = timedelta(
                    minutes=chance.choice(
                        [0, 2, 2, 2, 2, 2, 4, 120, 122, 24 * 60, 50 * 60]
                    )
                )
                observations.append(
                    {
                        **row,
                        "snapshot_ts": min(
                            ts.replace(second=0, microsecond=0) + delay, NOW
                        ),
                    }
                )
    chance.shuffle(observations)
    return [{"record_id": index - 100, **row} for index, row in enumerate(observations)]


def _generate_faulty_fields(chance: random.Random) -> dict:
    lon, lat = chance.choice(POSITIONS)
    overrides = [
        {},
        {"range_m": chance.choice(RANGES)},
        {"lon": lon, "lat": lat},
        {"ts": chance.choice(TIMESTAMPS)},
    ]
    return chance.choices(overrides, weights=[88, 5, 5, 2])[0]


def _generate_polls(
    chance: random.Random, start: datetime
) -> list[tuple[str, datetime, list | None]]:
    polls = []
    for feed_id in FEEDS:
        features = []
        for minute in sorted(chance.sample(range(120), 12)):
            poll_ts = start + timedelta(minutes=minute)
            new_features = [
                _generate_feature(chance, poll_ts)
                for _ in range(chance.randrange(1, 14))
            ]
            features = chance.choices(
                [new_features, features, [], None], weights=[14, 4, 1, 1]
            )[0]
            polls.append((feed_id, poll_ts, features))
    return polls


def _generate_feature(chance: random.Random, poll_ts: datetime) -> dict | None:
    event_ts = poll_ts.replace(minute=poll_ts.minute // 20 * 20) - timedelta(
        hours=chance.choice([0, 0, 0, 7, 60])
    )
    last_updated = (
        event_ts.strftime(chance.choice(TIME_FORMATS))
        if chance.random() < 0.9
        else chance.choice(INVALID_TIMESTAMPS)
    )
    range_m = chance.choice([*RANGES, *range(1_000, 40_000, 3_000)])
    base_feature = feature(
        chance.choice([*BIKES, "new", "quiet-1"]),
        last_updated,
        range_m,
        chance.choice(STATIONS),
    )
    coordinates = chance.choice(
        [
            [LON, north(chance.uniform(0, 900))],
            [LON, LAT, 12],
            [LON],
            [None, LAT],
            [],
            None,
        ]
    )
    variants = [
        {**base_feature, "geometry": {"coordinates": coordinates}},
        {**base_feature, "geometry": None},
        {},
        None,
    ]
    return chance.choices(variants, weights=[17, 1, 1, 1])[0]


def _generate_snapshots(chance: random.Random) -> list[tuple]:
    polls = _generate_polls(chance, NOW)
    polls += [
        (feed_id, poll_ts + timedelta(seconds=30), [feature("b2")])
        for feed_id, poll_ts, _ in polls[::17]
    ]
    return polls + chance.sample(polls, 8)


def _generate_raw_files(chance: random.Random) -> list[tuple]:
    mistyped_features = [
        feature(7, 20250808, "n/a", 900),
        feature(True, {}, 1.5, [1]),
        5,
        {"geometry": "point"},
    ]
    files = [
        ("north/notes.txt", NOW, "hello"),
        ("north/raw/2025/02/30/23/40.json.gz", NOW, collection(feature("b1"))),
    ]
    for feed_id, poll_ts, features in _generate_polls(chance, at("23:00")):
        all_features = (
            [*features, chance.choice(mistyped_features)] if features else features
        )
        valid_json = json.dumps(
            {"features": all_features, "note": "two\nlines"}, ensure_ascii=False
        )
        malformed_bodies = [
            valid_json[:-9],
            f"{valid_json} trailing",
            f"[{valid_json}]",
            "",
            " \n",
            "<html>\n</html>",
            '{"error": "busy"}',
        ]
        bodies = [
            valid_json,
            f"{valid_json}\n",
            json.dumps({"features": all_features}, indent=2),
            chance.choice(malformed_bodies),
        ]
        stored_at = poll_ts + timedelta(seconds=chance.choice([5, 5, 5, 1_800]))
        body = chance.choices(bodies, weights=[12, 2, 2, 4])[0]
        files.append(
            (f"{feed_id}/raw/{poll_ts:%Y/%m/%d/%H/%M}.json.gz", stored_at, body)
        )
    return files


def _generate_archive(chance: random.Random) -> tuple[list[tuple], list[dict]]:
    """Generate archive files, some corrupt, and a history with correct, missing, duplicate and mismatched rows."""
    polls = [
        (feed_id, at("17:00", day=7) + timedelta(minutes=2 * n))
        for feed_id in FEEDS
        for n in range(12)
    ]
    keys = [
        f"{feed_id}/raw/{poll_ts:%Y/%m/%d/%H/%M}.json.gz" for feed_id, poll_ts in polls
    ]
    keys[:3] = [
        "north/notes.gz",
        "raw/2025/08/07/17/58.json.gz",
        "north/raw/2025/02/30/23/40.json.gz",
    ]
    files, history, choice = [], [], chance.choice
    for object_key, (feed_id, poll_ts) in zip(keys, polls):
        event_times = [
            poll_ts - timedelta(minutes=chance.choice([0, 0, 30, 9 * 60]))
            for _ in range(chance.randrange(9))
        ]
        rows = [
            seen(choice(BIKES), ts, choice(RANGES), station_id=choice(STATIONS))
            for ts in event_times
        ]
        features = [
            feature(
                row["bike_id"], row["ts"].isoformat(), row["range_m"], row["station_id"]
            )
            for row in rows
        ]
        files.append(
            (
                object_key,
                poll_ts,
                base64.b64encode(
                    _generate_file_content(chance, collection(*features).encode())
                ).decode(),
            )
        )
        poll_metadata = {
            "object_key": object_key,
            "feed_id": feed_id,
            "snapshot_ts": poll_ts,
        }
        correct = [
            {**row, **poll_metadata, "feature_pos": position}
            for position, row in enumerate(rows)
        ]
        mismatched = [
            {
                **row,
                **chance.choice([{"range_m": 7}, {"ts": None}, {"ts": ago(days=9)}]),
            }
            for row in correct
        ]
        history += chance.choice(
            [
                correct,
                correct,
                correct,
                [],
                correct * 3,
                correct[1:] + correct[-1:],
                mismatched,
                mismatched[:1] + correct,
            ]
        )
    chance.shuffle(history)
    return files[:20] + files[26:], [
        {**row, "record_id": record_id} for record_id, row in enumerate(history)
    ]


def _generate_file_content(chance: random.Random, body: bytes) -> bytes:
    valid_gzip = gzip.compress(body)
    corrupt = [
        b"",
        body,
        valid_gzip[:-1],
        valid_gzip[:20],
        valid_gzip + b"\0",
        valid_gzip[:-8] + b"crc!" + valid_gzip[-4:],
    ]
    unparseable = [
        gzip.compress(payload) for payload in (valid_gzip, b"", b"\xff\xfe", body[:-5])
    ]
    multi_member = gzip.compress(body[:9]) + gzip.compress(body[9:])
    return chance.choices(
        [valid_gzip, multi_member, *corrupt, *unparseable], weights=[14, 3] + [1] * 10
    )[0]


def _generate_stations(chance: random.Random) -> list[tuple]:
    duplicate_stations = [
        ("900", 2, LON, LAT),
        ("900", 1, LON, north(700)),
        ("S1", 1, LON, north(380)),
        ("S1", None, None, None),
    ]
    invalid_stations = [("S2", 0, 0.0, 0.0), ("s2", -1, float("nan"), LAT)]
    return [
        *duplicate_stations,
        *invalid_stations,
        ("", 1, LON, north(380)),
        ("😀", chance.randrange(1, 4), -179.999, 0.0),
    ]

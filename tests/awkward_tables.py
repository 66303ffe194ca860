"""Generators for small input tables with many edge cases.

All data here, including the deliberately malformed JSON, is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from kerbstone.features.registry import FEATURE_NAMES
from tests.support import make_arrow_table, relative_time

NAN, INF = float("nan"), float("inf")
VEHICLES = ["V1", "v1", "V1 ", " V2", "차량", 'a,"b"', "two\nlines", "unknown", "\\N"]
DEVICES = [
    "aa_00_00_00_00_01",
    "AA_00_00_00_00_01",
    "bb_00_00_00_00_02",
    "cc_00_00_00_00_03",
]

# Hours before now at which a job's lookback window or TTL ends.
BOUNDARY_HOURS = [0, 1, 24, 48, 168, 192, 336, 720, 744, -5]
JITTER_SECONDS = [0, 0, 0, 1e-6, -1e-6, 3, 9.999999, 10, -10, -600, -610]


def _random_boundary_time(random: Random, hours=BOUNDARY_HOURS):
    return relative_time(
        hours=-random.choice(hours), seconds=random.choice(JITTER_SECONDS)
    )


def _random_vehicle_and_time(random: Random):
    """Return an ID and timestamp for a frequent vehicle or one seen near only one boundary."""
    if random.random() < 0.6:
        return random.choice(VEHICLES), _random_boundary_time(random)
    hours = random.choice(BOUNDARY_HOURS)
    return f"once{hours}-{random.randrange(12)}", _random_boundary_time(random, [hours])


def _random_timestamp_text(random: Random, time):
    if random.random() < 0.12:
        day, hms = "2026-03-15", "10:00:00"
        return random.choice(
            [
                None,
                "",
                5,
                day,
                f"{day} {hms}",
                f"{day}T24:00:00",
                f"2026-02-30T{hms}Z",
                f"{day}T{hms}z",
                f"{day}T{hms}+0900",
                f"{day}T{hms}Z\n",
                f"{day}T{hms}.",
            ]
        )
    zoned = time.astimezone(
        timezone(timedelta(minutes=random.choice([0, 540, -480, 345, -30])))
    )
    naive_iso = time.replace(tzinfo=None).isoformat()
    return random.choice([zoned.isoformat(), naive_iso, naive_iso + "Z"])


def _random_number(random: Random):
    if random.random() < 0.3:
        return random.choice(
            [None, "n/a", "", "42.5", "-3", True, [1], {}, "NaN", 2.5e3, -0.0]
        )
    return random.choice([random.randint(0, 4), random.randint(-8, 400) / 4])


def _random_partial_object(random: Random, fields: dict):
    """Return a dict with most of the fields, or occasionally a null, empty or mistyped value."""
    if random.random() < 0.12:
        return random.choice([None, {}, [], [fields], "text", 7])
    return {name: value for name, value in fields.items() if random.random() < 0.8}


def _serialize_with_noise(random: Random, payload) -> str | None:
    text = json.dumps(
        payload, indent=random.choice([None, 1]), ensure_ascii=random.random() < 0.5
    )
    if random.random() < 0.1:
        malformed = [
            None,
            "",
            text[:-1],
            text + "x",
            text + text,
            text + ",1",
            text + "]",
        ]
        return random.choice([*malformed, f" {text}\n", text.replace('"', "'")])
    return text


def _random_media_fields(random: Random) -> dict:
    metrics = ("objects_detected", "pedestrians", "lane_confidence")
    frames = {
        camera: _random_partial_object(
            random, {name: _random_number(random) for name in metrics}
        )
        for camera in ("rear", "front", "Ärger", "Z")
    }
    audio = {
        "noise_level": _random_number(random),
        "noise_level_db": _random_number(random),
        "siren_detected": random.choice([True, False, "true", 1, None]),
    }
    return {
        "camera_frames": _random_partial_object(random, frames),
        "audio": _random_partial_object(random, audio),
    }


def sensor_points(random: Random) -> list[tuple]:
    points = {}
    for _ in range(900):
        vehicle, time = _random_vehicle_and_time(random)
        for field in (
            "speed",
            "acceleration",
            "obstacle_distance",
            "lidar_points",
            "Speed",
        ):
            if random.random() < 0.75:
                typical = random.randint(0, 400) / 4
                value = random.choice(
                    [typical] * 9 + [None, NAN, INF, -INF, -1.5, 0.0, 10.0, 60.0]
                )
                measurement = random.choice(["vehicle-sensors"] * 9 + ["fan"])
                delay = timedelta(hours=random.choice([0, 0, 0, 1, 24, 30]))
                points[vehicle, time, measurement, field] = (value, time + delay)
    for vehicle, num_windows in (("busy", 5003), ("just busy enough", 5000)):
        for window in range(num_windows):
            time = relative_time(seconds=-10 * window - 5)
            points[vehicle, time, "vehicle-sensors", "speed"] = (
                float(window % 90),
                time,
            )
    points["", relative_time(hours=-1), "vehicle-sensors", "speed"] = (
        70.0,
        relative_time(),
    )
    rows = [(*key, *values) for key, values in points.items()]
    return rows + random.choices(rows[:3000], k=500)


def vehicle_messages(random: Random) -> list[tuple]:
    fields = [
        "speed",
        "speed_kmh",
        "acceleration",
        "acceleration_mps2",
        "obstacle_distance_m",
    ]
    rows = []
    for message_id in range(900):
        vehicle, time = _random_vehicle_and_time(random)
        sensors = {name: _random_number(random) for name in [*fields, "lidar_points"]}
        sensors["gps"] = _random_partial_object(
            random,
            {"latitude": _random_number(random), "longitude": _random_number(random)},
        )
        sensors["sensor_status"] = _random_partial_object(
            random,
            {
                name: random.choice(["failed", "Failed", "ok", 1, None])
                for name in "béaZ"
            },
        )
        envelope = {
            "event_id": random.choice([f"e{random.randrange(6)}"] * 6 + [7, None, ""]),
            "vehicle_id": random.choice([vehicle] * 12 + [12, None, "", "a/b"]),
            "scenario": random.choice(["rain", "", 3]),
            "timestamp": _random_timestamp_text(random, time),
            "sensor_data": _random_partial_object(random, sensors),
            "media_data": _random_partial_object(random, _random_media_fields(random)),
            "context": _random_partial_object(
                random, {"weather": random.choice(["눈", 4])}
            ),
        }
        key = random.choice(
            [vehicle, vehicle, None, "", " \t", "\x01V1\n", " V1", "😀", "～"]
        )
        received_at = relative_time(seconds=random.randrange(4))
        rows.append(
            (
                message_id,
                received_at,
                key,
                _serialize_with_noise(random, _random_partial_object(random, envelope)),
            )
        )
    return rows


def media_objects(random: Random) -> list[tuple]:
    def random_detections():
        classes = ["pedestrian", "Pedestrian", "siren", "car", None, 3]
        sampled_classes = random.choices(classes, k=random.randrange(5))
        detections = [
            _random_partial_object(random, {"class": name}) for name in sampled_classes
        ]
        return random.choice([detections] * 6 + [None, {"class": "siren"}, "siren"])

    objects = {}
    for _ in range(1100):
        vehicle, time = _random_vehicle_and_time(random)
        body = {
            "timestamp": _random_timestamp_text(random, time),
            "vehicle_id": "somebody else",
            "detected_objects": random_detections(),
            "events_detected": random_detections(),
            "lane_detection": _random_partial_object(
                random, {"confidence": _random_number(random)}
            ),
            "lane_confidence": _random_number(random),
            "noise_level": _random_number(random),
            **(_random_media_fields(random) if random.random() < 0.6 else {}),
        }
        name = f"{random.randrange(60)}{random.choice(['.json'] * 12 + ['.JSON', '.json\n'])}"
        uri = f"{random.choice(['images', 'audio'])}/{vehicle}/{name}"
        legacy_paths = [
            f"features/{uri}",
            f"features/media_metadata/{name}",
            f"features/{name}",
            f"raw/metadata/{name}",
            f"raw/{name}",
            f"raw/images/{name}",
        ]
        objects[random.choice([f"raw/{uri}"] * 24 + legacy_paths)] = (
            _serialize_with_noise(random, _random_partial_object(random, body))
        )
    return [
        (path, _random_boundary_time(random), body) for path, body in objects.items()
    ]


def feature_requests(random: Random) -> list[tuple]:
    def random_time_bound():
        text = _random_timestamp_text(random, _random_boundary_time(random))
        return random.choice([None, None, None, str(text), f" {text} ", "", " "])

    feature_refs = ["image_features:object_count", "audio_features:object_count"]
    names = [*FEATURE_NAMES, *feature_refs, "x", None]
    rows = []
    for request_id in range(700):
        vehicle = random.choice(
            [_random_vehicle_and_time(random)[0]] * 12 + ["busy", None, "", "\t", "?"]
        )
        interval = random.choice([None, None, 1, 7, 60, 1440, 0, 1441])
        requested_features = random.choice(
            [None, random.choices(names, k=random.randrange(5))]
        )
        rows.append(
            (
                request_id,
                _random_boundary_time(random),
                vehicle,
                random_time_bound(),
                random_time_bound(),
                interval,
                requested_features,
            )
        )
    return rows


def metric_samples(random: Random) -> list[tuple]:
    """Generate host metrics that move in and out of threshold breaches.

    Some hosts share a hostname.
    """
    hosts = [
        ("a", None),
        ("b", None),
        ("c", None),
        ("c", "web"),
        ("d", "web"),
        ("e", ""),
    ]
    disks = [
        ("/", "ext4"),
        (None, None),
        ("/running", "ext4"),
        ("/tmp", "tmpfs"),
        ("/", "xfs"),
    ]
    rows = []
    for index, host in enumerate(hosts):
        time, idle, load = (
            relative_time(hours=-14 if index == 0 else -5),
            [0.0, 0.0],
            0.5,
        )
        while time < relative_time(minutes=20):
            if random.random() < 0.07:
                load = random.choice([0.1, 0.1, 0.8, 0.85, 0.9, 0.97, 1.0, 1.0])
            values = {
                ("up", None, None, None, None): float(load < 1),
                ("node_memory_MemTotal_bytes", None, None, None, None): 1000.0
                * (index != 4),
                ("node_memory_MemAvailable_bytes", None, None, None, None): 1000
                - 1000 * load,
            }
            if random.random() < 0.1:
                values["up", "0", None, "/run", "tmpfs"] = random.choice([0.0, 2.0])
            for cpu, total in enumerate(idle):
                values["node_cpu_seconds_total", str(cpu), "idle", None, None] = total
            for disk in disks[: index + 1]:
                free_bytes = 0.0 if index == 2 else float(round(2e6 * (1 - load)))
                values["node_filesystem_size_bytes", None, None, *disk] = 2e6
                values["node_filesystem_avail_bytes", None, None, *disk] = free_bytes
            for (metric, *labels), value in values.items():
                job = random.choice(["ubuntu-node"] * 30 + ["other"])
                scraped_value = random.choice([value] * 40 + [NAN, INF])
                sample = (metric, job, *host, *labels, time, scraped_value)
                rows += [sample] * random.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])
            step = random.choice(
                [30] * 8 + [60] * 30 + [14.5, 45.5, 299, 300, 301, 700]
            )
            time += timedelta(seconds=step)
            idle = [
                (total if random.random() > 0.02 else 0) + step * (1 - load)
                for total in idle
            ]
    return rows


def station_readings(random: Random) -> list[tuple]:
    # Report window boundaries and midnights around the DST transition, in hours before now.
    boundary_hours = [849, 840, -13, 0, 9, 184, 161, 182, 360]
    readings = {}
    for _ in range(500):
        series_key = (
            random.choice(["서울", "a", "A", "a ", ""]),
            "air",
            random.choice("tuvwxyz"),
        )
        value = random.choice([random.randint(-80, 80) / 4] * 8 + [None, NAN, INF])
        readings[*series_key, _random_boundary_time(random, boundary_hours)] = value
    rows = [(*key, value) for key, value in readings.items()]
    return rows + random.choices(rows, k=100)


def device_records(random: Random) -> list[tuple]:
    names = [
        "temp",
        "Temp",
        "temp-",
        "temp---",
        "a_b",
        "a-b",
        "-",
        "",
        "-x",
        "é",
        "temp\n",
    ]
    values = [
        None,
        "",
        " ",
        "1",
        "-1",
        "01",
        "1 2",
        "1,2",
        "2]",
        "null",
        "1e400",
        '"😀"',
        '"～"',
        "'a'",
        "9lives",
        "٣",
        '{"a":1,"a":2}',
        '{"a":1}}',
        "[]",
        " [[1.50]] ",
        "[[1],[2]",
        '[[1,"2.5",null,true,"x",[3]],7,[],null,{"a":[1]},[-4e2]]',
        '"[[1]]"',
    ]
    rows = []
    for record_id in random.sample(range(5000), 900):
        prefix = random.choice(["t-1-2"] * 9 + ["t-x-2", "-1-2"])
        topic = f"{prefix}-{random.choice(DEVICES)}-{random.choice(names)}"
        time = relative_time(minutes=-random.randrange(0, 300, 7))
        rows.append((record_id, time, topic, None, random.choice(values)))
    return rows


def subscription_log(random: Random) -> list[tuple]:
    rows = []
    for event_id in random.sample(range(5000), 400):
        devices = random.choices(
            [*DEVICES, "", '"quoted"', " x"], k=random.randrange(4)
        )
        template = random.choice(
            ["{}", "[{}]"] * 2 + [" [{}]", "[{}", "[[{}]]", "[\n{}]", "[{}]\n"]
        )
        text = random.choice(
            [template.format(random.choice([",", " ,\t"]).join(devices))] * 9 + [None]
        )
        event_type = random.choice(
            ["subscribe"] * 6 + ["disconnect", "connect", "Subscribe"]
        )
        user = random.choice(["hot", f"u{random.randrange(40)}"])
        rows.append(
            (
                event_id,
                relative_time(minutes=-random.randrange(0, 300, 7)),
                user,
                event_type,
                text,
            )
        )
    return rows


def _random_name(random: Random):
    return random.choice(
        [None, "", " \t", "\u00a0", "a", "A", "\u00e9", "e\u0301", " padded "]
    )


def _random_team_id(random: Random):
    return random.choice([1, random.randrange(-6, 90), random.randrange(-6, 90), None])


def teams(random: Random) -> list[tuple]:
    return [
        (team_id, random.choice([_random_name(random), f"t{team_id}"]))
        for team_id in range(-5, 120, 2)
    ]


def team_members(random: Random) -> list[tuple]:
    ages = [None, 0, 1, -1, 91, 45, 45, 30, 60, 59, 31, 90, 2**31 - 1, -(2**31), 2**30]
    member_ids = random.sample(range(-50, 5000), 500)
    return [
        (member_id, _random_name(random), random.choice(ages), _random_team_id(random))
        for member_id in member_ids
    ]


def team_sponsors(random: Random) -> list[tuple]:
    return [
        (sponsor_id, _random_name(random), _random_team_id(random))
        for sponsor_id in random.sample(range(900), 90)
    ]


def documents(random: Random) -> list[tuple]:
    fragments = ["eat", "Tea", "ATE", "a_1", "1_a", "café", "Kelvin", "İs", "x"]
    fragments += ["aab", "abb", " ", " ", " ", " ", ",\n", "😀", "-", "٣"]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(30))) for _ in range(120)
    ]
    return list(enumerate([*texts, *texts[:5], None, "", "...", "one", "two words"]))


def conversations(random: Random) -> list[tuple]:
    return [(doc_id // 3, text) for doc_id, text in documents(random)]


def lineitem(random: Random) -> list[tuple]:
    integers = [None, 0, 1, 2, -3, -4, 2**31 - 1, -(2**31)]
    prices = [
        None,
        NAN,
        INF,
        0.1,
        1.005,
        -1.005,
        2.675,
        1e15,
        999999999999999.9,
        1e-9,
        123456.785,
    ]
    discounts = [None, NAN, 0.0, -0.0, 0.005, 0.145, 0.995, 1.0, 1.001, -0.001, 0.07]
    column_values = (integers, prices, discounts, ["A", "a", None], ["F", None])
    return [tuple(map(random.choice, column_values)) for _ in range(1500)]


TABLE_GENERATORS = (
    sensor_points,
    vehicle_messages,
    media_objects,
    feature_requests,
    metric_samples,
    station_readings,
    device_records,
    subscription_log,
    teams,
    team_members,
    team_sponsors,
    documents,
    conversations,
    lineitem,
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write each table as three Parquet files, shuffled so streams receive out-of-order rows."""
    for generator in TABLE_GENERATORS:
        random = Random(f"{seed}-{generator.__name__}")
        rows = generator(random)
        random.shuffle(rows)
        table_dir = output_dir / f"{generator.__name__}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(generator.__name__, rows[part::3]),
                table_dir / f"{part}.parquet",
            )

"""Small edge-case input tables with many nulls, duplicates, ties and boundary timestamps.

All data is synthetic, including the malformed payloads.
"""

import json
from datetime import timedelta, timezone
from random import Random

import pyarrow.parquet as pq

from cellmeter.functions.times import utc_datetime
from cellmeter.schemas import ANTENNA_TOTAL, APP_TOTAL, MAIL_TOTAL
from tests.support import INPUT_SCHEMAS, make_arrow_table

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [None, "", "\u00e9", "e\u0301", "\uff5e", "\U0001f4f1"]
DEVICES = ["hot"] * 7 + [
    "d1",
    "d2",
    "d3",
    "d4",
    "d5",
    "d6",
    "D1",
    "d2 ",
    *EDGE_CASE_STRINGS,
]
ANTENNAS = ["a1"] * 6 + ["a2", "a2", "a3", "a3", "A1", *EDGE_CASE_STRINGS]
APPS = [
    "CHAT",
    "CHAT",
    "VIDEO",
    "VIDEO",
    "chat",
    "CHAT ",
    'q"}',
    *EDGE_CASE_STRINGS[:3],
]
EMAILS = [
    "e1@example.com",
    "e1@example.com",
    "e2@example.com",
    "E2@example.com",
    *EDGE_CASE_STRINGS,
]
SIZES = [None, -50, 0, 10, 10, 10, 40, 50, 50, 100, 100, 400]
QUOTAS = [None, -1, 0, 50, 100, 100, 500, 2**34]
METRICS = [ANTENNA_TOTAL, APP_TOTAL, MAIL_TOTAL, MAIL_TOTAL, "other"]

ARCHIVE_HOURS = [
    *(utc_datetime(2024, 12, 23, 19) + timedelta(days=day) for day in range(14)),
    *(
        utc_datetime(2024, 12, 31, 19) + timedelta(hours=hour)
        for hour in (0, 1, 2, 4, 5)
    ),
    utc_datetime(2024, 12, 29, 23),
    utc_datetime(2024, 12, 30),
    utc_datetime(1969, 12, 31, 23),
]
TOPIC_HOURS = [
    utc_datetime(2025, 1, 6, 17) + timedelta(hours=hour) for hour in (0, 1, 3, 6, 7)
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{",
    b"[]",
    b"null",
    b"link down",
    b"\xff\xfe{}",
    b'{"id":"d1",',
    b"{}",
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp(hours):
        jitter = timedelta(milliseconds=choice([0, 0, 0, 1, 1000]))
        return choice(hours) + timedelta(seconds=150 * rng.randrange(24)) + jitter

    def random_size():
        return 2**33 if rng.random() < 0.003 else choice(SIZES)

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def make_archive_row():
        time = random_timestamp(ARCHIVE_HOURS) if rng.random() > 0.04 else None
        partition_values = (
            (time.year, time.month, time.day, time.hour) if time else (None,) * 4
        )
        if rng.random() < 0.003:
            partition_values = (*partition_values[:2], None, partition_values[3])
        return (
            random_size(),
            time,
            choice(APPS),
            choice(DEVICES),
            choice(ANTENNAS),
            *partition_values,
        )

    def make_payload(arrival_time):
        if rng.random() < 0.06:
            return choice(MALFORMED_PAYLOADS)
        event_time = arrival_time - timedelta(
            seconds=choice([0, 0, 0, 0, -15, 15, 150, 300, 3600])
        )
        if rng.random() < 0.03:
            event_time = random_timestamp(
                [utc_datetime(2024, 12, 31, 19), utc_datetime(1970, 1, 1)]
            )
        local_time = event_time.astimezone(timezone(timedelta(hours=5, minutes=30)))
        epoch_seconds = int(event_time.timestamp())
        timestamp_variants = [epoch_seconds] * 6 + [
            local_time.isoformat(),
            event_time.replace(tzinfo=None).isoformat(),
        ]
        fields = {
            choice(["timestamp"] * 15 + ["timestmap"]): choice(
                timestamp_variants * 3 + [str(epoch_seconds), 1.5]
            ),
            "id": choice(DEVICES),
            "antenna_id": choice(ANTENNAS),
            "app": choice(APPS * 3 + [7, True, {"code": 1}]),
            "bytes": choice([random_size()] * 20 + ["10", 1.5]),
            **choice(
                [{}] * 8
                + [{"radio": {"id": "r"}, "flags": [1]}, {"ID": "d1", "timestmap": 9}]
            ),
        }
        text = json.dumps(
            fields, separators=(",", ":"), ensure_ascii=choice([True, False])
        )
        return choice(
            [text] * 20 + [text + text, f" {text} x", '{"bytes":1,' + text[1:]]
        ).encode()

    records, offsets = [], [0, 999_990, 5]
    for arrival_time in sorted(random_timestamp(TOPIC_HOURS) for _ in range(500)):
        partition = rng.randrange(3)
        offsets[partition] += choice([1] * 15 + [2, 7])
        value = (
            choice(records)[4]
            if records and rng.random() < 0.08
            else make_payload(arrival_time)
        )
        records.append((partition, offsets[partition], arrival_time, None, value))

    def make_change_row(sequence_number):
        time = choice(ARCHIVE_HOURS + TOPIC_HOURS * 2) + timedelta(
            seconds=choice([0, 0, 150, 1800])
        )
        op = choice(["insert", "update", "update", "delete"])
        email = choice([f"c{sequence_number // 2}@example.com", None])
        user_fields = (None,) * 3 if op == "delete" else ("N", email, choice(QUOTAS))
        return sequence_number, time, op, choice(DEVICES + ["new"]), *user_fields

    def make_user_row():
        name = choice(EDGE_CASE_STRINGS + ["n" * 900])
        return (
            choice(DEVICES[5:-7] + EDGE_CASE_STRINGS),
            name,
            choice(EMAILS),
            choice(QUOTAS),
        )

    def make_metric_row():
        hours = [
            utc_datetime(2024, 12, 21, 23),
            utc_datetime(2024, 12, 22),
            utc_datetime(2024, 12, 31, 19),
        ]
        return choice(hours), choice(EMAILS + APPS[:3]), random_size(), choice(METRICS)

    cloned_device_messages = [
        (
            1,
            utc_datetime(2024, 12, 31, 20) + timedelta(seconds=300 * n),
            "CHAT",
            "clone",
            f"far{n % 2}",
        )
        for n in range(11)
    ]
    reconciled_metrics = [
        (utc_datetime(2024, 12, 22, 2), "x", 5, metric) for metric in METRICS[:3]
    ]
    rows_by_table = {
        "usage_topic": records,
        "usage_archive": add_duplicates([make_archive_row() for _ in range(1500)])
        + [(*message, 2024, 12, 31, 20) for message in cloned_device_messages],
        "user_metadata": add_duplicates([make_user_row() for _ in range(18)]),
        "user_changes": add_duplicates([make_change_row(n) for n in range(40)]),
        "bytes_hourly": add_duplicates([make_metric_row() for _ in range(120)])
        + [*reconciled_metrics, (utc_datetime(2024, 12, 22, 4), "x", 5, METRICS[0])],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    clock_skews = [
        timedelta(seconds=skew) for skew in (0, 0, 300, 301, 86400, -56 * 365 * 86400)
    ]
    arrivals = enumerate(random_timestamp(TOPIC_HOURS) for _ in range(80))
    rows_by_table["drift_topic"] = [
        (0, offset, time, None, make_payload(time + choice(clock_skews)))
        for offset, time in arrivals
    ]
    return rows_by_table


def write(data_dir, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)

"""Generate a small synthetic test dataset that covers the edge cases the schemas allow.

Values are sampled from short lists, so ties, boundary values and duplicate keys are common. The
data includes NaNs, infinities, negative zeros, fractional seconds, timestamps in New York's DST
gap, an invalid source month, a skewed zone with a third of the trips and a row with hundreds of
duplicates.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us")

TRIPS_SCHEMA = pa.schema(
    [
        ("VendorID", pa.int64()),
        ("tpep_pickup_datetime", TIMESTAMP_TYPE),
        ("tpep_dropoff_datetime", TIMESTAMP_TYPE),
        ("passenger_count", pa.int64()),
        ("trip_distance", pa.float64()),
        ("RatecodeID", pa.int64()),
        ("store_and_fwd_flag", pa.string()),
        ("PULocationID", pa.int64()),
        ("DOLocationID", pa.int64()),
        ("payment_type", pa.int64()),
        ("fare_amount", pa.float64()),
        ("extra", pa.float64()),
        ("tip_amount", pa.float64()),
        ("tolls_amount", pa.float64()),
        ("congestion_surcharge", pa.float64()),
        ("airport_fee", pa.float64()),
        ("total_amount", pa.float64()),
        ("source_month", pa.string()),
    ]
)
_CODE_COLUMNS = ("passenger_count", "RatecodeID", "payment_type")
_LABEL_FIELDS = [
    ("Borough", pa.string()),
    ("Zone", pa.string()),
    ("service_zone", pa.string()),
]

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trips_small": TRIPS_SCHEMA,
    "trips_legacy": pa.schema(
        [
            *(
                (
                    name.replace("airport", "Airport"),
                    pa.float64() if name in _CODE_COLUMNS else dtype,
                )
                for name, dtype in zip(TRIPS_SCHEMA.names[:-1], TRIPS_SCHEMA.types)
                if name != "congestion_surcharge"
            ),
            ("remark", pa.string()),
            ("source_month", pa.string()),
        ]
    ),
    "trip_reloads": TRIPS_SCHEMA.append(pa.field("fetched_at", TIMESTAMP_TYPE)),
    "zones": pa.schema([("LocationID", pa.int64()), *_LABEL_FIELDS]),
    "zone_reloads": pa.schema(
        [("LocationID", pa.string()), *_LABEL_FIELDS, ("fetched_at", TIMESTAMP_TYPE)]
    ),
    "zone_csv": pa.schema([("line_no", pa.int64()), ("line", pa.string())]),
    "orders": pa.schema([("o_orderkey", pa.int64()), ("o_orderdate", TIMESTAMP_TYPE)]),
    "lineitem": pa.schema(
        [
            ("l_orderkey", pa.int64()),
            ("l_quantity", pa.float64()),
            ("l_extendedprice", pa.float64()),
            ("l_shipdate", TIMESTAMP_TYPE),
        ]
    ),
}

ZONE_CSV_HEADER = '"LocationID","Borough","Zone","service_zone"\r'

ZONES = [
    (1, "North", "Quay", "Inner Ring"),
    (2, "North", "Quay", "Airfield"),
    (3, "North", "quay ", "Airfield"),
    (4, "South", 'Île "Süd", old\ntown', "airfield"),
    (5, None, None, None),
    (6, "N/A", "N/A", "N/A"),
    (7, "South", "\U0001f695 Rank", "Outer Ring"),
    (8, "South", "Ａ Rank", "Outer Ring"),
    (40, "East", "Unused", "Outer Ring"),
]

# In New York, DST starts at 02:00 on 8 March 2026 and ends on 2 November 2025.
_START_TIMES = [
    "2025-11-02 00:30",
    "2025-12-31 23:00",
    "2026-01-15 12:00",
    "2026-02-28 23:00",
    "2026-03-01 01:00",
    "2026-03-08 01:00",
    "2026-03-15 01:00",
    "2026-03-24 01:00",
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    trips = _generate_raw_rows(rng, 1500)
    trips += [dict(trips[0], fare_amount=12.5)] * 300
    trips += [dict(_random_trip(rng), source_month="2026-13") for _ in range(5)]
    trips += [
        _random_valid_trip(rng, "2026-02") | {"source_month": "2026-05"}
        for _ in range(30)
    ]
    rng.shuffle(trips)
    valid_trips = [_random_valid_trip(rng, "2026-01") for _ in range(200)]
    _write(
        data_dir,
        trips=trips,
        trips_small=valid_trips
        + valid_trips[:9]
        + [dict(valid_trips[0], passenger_count=None)] * 2,
        trips_legacy=_generate_legacy_rows(rng),
        trip_reloads=_generate_trip_reloads(rng, trips),
        zones=ZONES,
        zone_reloads=_generate_zone_reloads(rng),
        zone_csv=_generate_zone_csv_lines(),
        orders=[
            (key, rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]))
            for key in range(30)
        ],
        lineitem=[
            (
                rng.choice([1, rng.randrange(40)]),
                rng.choice([None, NAN, -1.0, 0.0, 2.0, 2.0]),
                rng.choice([None, NAN, -5.0, -0.0, 0.0, 9.0]),
                rng.choice([None, dt.datetime(2025, 1, 1), dt.datetime(2027, 1, 1)]),
            )
            for _ in range(900)
        ],
    )


def write_empty_tables(data_dir: Path) -> None:
    """Write every table with no rows, except for the header line in ``zone_csv``."""
    _write(
        data_dir,
        **{name: [] for name in SCHEMAS} | {"zone_csv": [(1, ZONE_CSV_HEADER)]},
    )


def _write(data_dir: Path, **tables: list) -> None:
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)


def _random_timestamp(rng: random.Random) -> dt.datetime:
    offset = dt.timedelta(
        minutes=rng.randrange(0, 200, 10),
        microseconds=rng.choice([0, 0, 0, 0, 1, 500_000]),
    )
    return dt.datetime.fromisoformat(rng.choice(_START_TIMES)) + offset


def _random_trip(rng: random.Random) -> dict:
    pickup = (
        _random_timestamp(rng)
        if rng.random() > 0.01
        else dt.datetime(2031, 7, 4, 5, 6, 7)
    )
    duration_seconds = rng.choice(
        [-600, -0.5, 0, 0.5, 1.5, 600, 600, 1200, 1800, 3600, 200_000]
    )
    fare = rng.choice(
        [0.0, -0.0, 0.01, 2.5, 10.0, 10.0, 10.0, 20.0, 40.0, 40.01, 250.0, -10.0]
    )
    return {
        "VendorID": rng.choice([1, 2, 2, None]),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + dt.timedelta(seconds=duration_seconds),
        "passenger_count": rng.choice([0, 1, 1, 4]),
        "trip_distance": rng.choice(
            [-2.0, -0.0, 0.0, 0.7, 1.0, 3.3, 3.3, 25.0, 9e4, INF]
        ),
        "RatecodeID": rng.choice([1, 1, 2, 99, None]),
        "store_and_fwd_flag": rng.choice(["N", "N", "Y", " y ", "Y\t", "", None]),
        "PULocationID": rng.choice([1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 77, -3]),
        "DOLocationID": rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 88]),
        "payment_type": rng.choice([1, 1, 1, 2, 4, None]),
        "fare_amount": fare,
        "extra": rng.choice([0.0, -0.0, 1.25, None, NAN]),
        "tip_amount": rng.choice([0.0, 0.004, 0.5, 1.5, 2.0, 2.005, 30.0, -1.0, None]),
        "tolls_amount": rng.choice([0.0, 7.15, None, NAN]),
        "congestion_surcharge": rng.choice([0.0, 0.0, 2.6, INF]),
        "airport_fee": rng.choice([0.0, 1.9, None, NAN]),
        "total_amount": rng.choice([fare, fare + 0.004, fare + 2.0, None, NAN, -INF]),
        "source_month": rng.choice([f"{pickup:%Y-%m}"] * 8 + ["2026-01", "2026-03"]),
    }


def _random_valid_trip(rng: random.Random, month: str) -> dict:
    pickup = dt.datetime.fromisoformat(f"{month}-03") + dt.timedelta(
        minutes=rng.randrange(9000)
    )
    return _random_trip(rng) | {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=rng.randrange(30)),
        "trip_distance": 2.0,
        "fare_amount": rng.choice([0.0, 8.0, 30.5]),
        "payment_type": rng.choice([None, *range(25)]),
        "source_month": month,
    }


def _generate_raw_rows(rng: random.Random, num_trips: int) -> list[dict]:
    """Generate trips, some with a duplicate, a refund, a revised tip or a copy with missing values."""
    rows = []
    for _ in range(num_trips):
        trip = _random_trip(rng)
        null_column = rng.choice(TRIPS_SCHEMA.names[:-1])
        variants = [
            {},
            {"source_month": rng.choice(["2025-12", "2026-02", "2026-03"])},
            {"fare_amount": -trip["fare_amount"], "source_month": "2026-02"},
            {"fare_amount": -trip["fare_amount"], "tip_amount": 0.0},
            {"tip_amount": 3.0},
            {"tip_amount": NAN, "payment_type": 4},
            {null_column: None},
            {null_column: None, "fare_amount": NAN},
            {"trip_distance": NAN},
        ]
        rows += [
            trip,
            *(trip | overrides for overrides in variants if rng.random() < 0.06),
        ]
    return rows


def _generate_legacy_rows(rng: random.Random) -> list[dict]:
    rows = []
    for trip in _generate_raw_rows(rng, 200):
        trip |= {
            "RatecodeID": rng.choice([1.0, 1.0, -1.9, None, NAN, 3e9, 1e30]),
            "payment_type": rng.choice([1.0, 2.0, 2147483647.5, None, -INF]),
            "Airport_fee": trip["airport_fee"],
            "remark": rng.choice([None, None, "", "x" * 10_000]),
            "source_month": rng.choice(["2025-08", "2025-09", "2025-11"]),
        }
        passenger_counts = rng.choice(
            [[1.0], [1.0, 1.0], [1.2, 1.7], [NAN], [None], [5e9]]
        )
        rows += [trip | {"passenger_count": count} for count in passenger_counts]
    return rows


def _generate_trip_reloads(rng: random.Random, trips: list[dict]) -> list[dict]:
    march_trips = [row for row in trips if row["source_month"] == "2026-03"]
    corrected_trips = [row | {"tip_amount": 9.0} for row in march_trips[:60]]
    overflow_trip = _random_valid_trip(rng, "2026-04") | {"RatecodeID": 2**40}
    snapshots = [
        (
            "2026-03",
            dt.datetime(2026, 5, 6, 1, 2, 3, 4),
            corrected_trips + march_trips[100:] + march_trips[100:130],
        ),
        ("2026-03", dt.datetime(2026, 3, 8, 2, 30), march_trips[:150]),
        (
            "2026-04",
            dt.datetime(2026, 5, 6, 1, 2, 3, 4),
            _generate_raw_rows(rng, 100) + trips[:20],
        ),
        ("2031-07", dt.datetime(2026, 5, 7), [overflow_trip]),
    ]
    rows = [
        row | {"source_month": month, "fetched_at": fetched_at}
        for month, fetched_at, snapshot_rows in snapshots
        for row in snapshot_rows
    ]
    rng.shuffle(rows)
    return rows


def _generate_zone_reloads(rng: random.Random) -> list[tuple]:
    fetch_times = [
        "2025-12-31 23:10",
        "2026-02-01",
        "2026-03-08 02:30",
        "2026-03-15 02:00",
        "2026-04-01",
    ]
    rows = []
    for fetched_at in map(dt.datetime.fromisoformat, fetch_times):
        for key, *labels in [*ZONES, (9, "West", "New", None)]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                raw_key = rng.choice(
                    [f"{key}"] * 9 + [f" {key} ", f"0{key}", f"{key}.0", f"{key}\n"]
                )
                borough = rng.choice([labels[0]] * 6 + ["West", None])
                rows.append((raw_key, borough, *labels[1:], fetched_at))
        rows += [
            (key, "West", "Broken", "", fetched_at)
            for key in (None, "x1", "٣", "1" * 10)
        ]
    return [*rows, ("x1", "West", "Nothing readable", None, dt.datetime(2026, 3, 1, 2))]


def _generate_zone_csv_lines() -> list[tuple[int, str]]:
    lines = [
        ZONE_CSV_HEADER,
        '1,"North","Quay","Inner Ring"\r',
        '1,"North","Quay","Inner Ring"\r',
        ' 07 ,"North "," Île, Süd",N/A\r',
        "\r",
        '7.0,"",,"Outer Ring","surplus"\r',
        '#9,"South"\r',
        ",,,\r",
        ZONE_CSV_HEADER,
        '1234567890,"null","NULL","NaN"\r',
    ]
    return list(enumerate(lines, start=5))[::-1]

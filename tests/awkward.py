"""A small synthetic dataset with many edge cases: ties, boundary values, skew and corrupt data."""

import json
import math
from decimal import Decimal
from random import Random

from tallylake.schemas import RECORD, SILVER
from tests.builders import DAY, HOUR, at, make_bronze_row, message, record, transaction

MERCHANTS = [
    "",
    "Bakery",
    "bakery",
    "Bakery ",
    "Café",
    "Café",
    'The "Bar", \U0001f34b',
]
MERCHANTS += [f"Shop {i}" for i in range(12)]
CATEGORIES = ["food", "food", "bills", "Food", "", " ", "a/b=c", "null", "x" * 3000]
COORDINATES = [(0.0, 0.0)] * 6 + [
    (0.0, 4.4),
    (0.0, 4.6),
    (10.0, 179.9),
    (10.0, -179.9),
    (90.0, 0.0),
]
COORDINATES += [(None, 1.0), (91.0, 0.0), (0.0, -999.0)]
INVALID_TIMESTAMPS = [
    "",
    "2024",
    "2024-12-23",
    "2024-02-30T10:00:00",
    "2024-12-23T24:00:00",
    None,
]
INVALID_TIMESTAMPS += [
    "2024-12-23 10:00:00",
    "2024-12-23T10:00:00\n",
    "2024-12-23T10:00:00.1234567",
]
EDGE_CASE_TIMESTAMPS = [
    "1969-12-31T23:59:59.5",
    "2024-12-23T22:30:00-03:00",
    "2024-12-24T01:30:00Z",
]
EDGE_CASE_AMOUNTS = [None, 0.0, -5.0, 0.004, 0.005, 1.005, 28.125, 3e19]

# Synthetic message payloads, deliberately corrupted for the tests.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[1]",
    b'{"transaction_id": "cut',
    b"\x8b\xff",
    b"{}",
]
MALFORMED_PAYLOADS += [
    b'{"transaction_id": "x"} tail',
    b'{"merchant": "\xff"}',
    b"{'amount': 1}",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    accounts = ["hot"] * 10 + ["", "Hot", *(f"a{i}" for i in range(16))]
    return {
        "silver_transactions": _generate_silver_rows(rng, accounts),
        "bronze_transactions": _bronze(rng, accounts, 300),
        "bronze_new_layout": [
            {**row, "channel": "app", "installments": 2}
            for row in _bronze(rng, accounts, 10)
        ],
        "topic_messages": _generate_messages(rng, accounts),
        "consumer_offsets": _generate_offset_commits(rng),
        "silver_changes": _changes(rng, accounts),
        "delete_requests": _generate_delete_requests(),
        "merchants": [
            {"merchant": name, "merchant_category": rng.choice(["food", "bills", None])}
            for name in [*MERCHANTS[:6], "Never paid"]
        ],
        "profile_history": _generate_profile_history(rng, accounts),
        "profile_snapshots": _generate_snapshots(rng, accounts),
        "job_runs": _runs(rng),
        "storage_objects": _generate_storage_objects(rng),
    }


def _random_time_offset(rng: Random) -> float:
    """Return an offset in seconds that falls on or near a 30-minute or 24-hour boundary."""
    if rng.random() < 0.2:
        return DAY
    return rng.randrange(-48, 144) * 1800 + rng.choice([0, 0, 0, 60, -1e-6, 1e-6])


def _random_transaction_fields(rng: Random, accounts: list[str]) -> dict:
    return {
        "account_id": rng.choice(accounts),
        "transaction_type": rng.choice(["debit", "transfer", "DEBIT", ""]),
        "merchant": rng.choice(MERCHANTS + ["Bakery"] * 9),
        "category": rng.choice(CATEGORIES),
        "device_id": rng.choice([None, "", "kiosk", f"d{rng.randrange(40)}"]),
        "is_fraud": rng.choice([False] * 6 + [True, None]),
    }


def _random_transaction(rng: Random, accounts: list[str], transaction_id: str) -> dict:
    time_offset, (lat, lon) = _random_time_offset(rng), rng.choice(
        [*COORDINATES, (math.nan, 0.0)]
    )
    cents = rng.choice([1999, rng.randrange(1, 9000)]) * rng.choice([1] * 12 + [997])
    arrival_ts = at(time_offset + rng.choice([0, 1, 2 * HOUR, 25 * HOUR, -HOUR]))
    fields = {
        **_random_transaction_fields(rng, accounts),
        "lat": lat,
        "lon": lon,
        "kafka_timestamp": arrival_ts,
    }
    return transaction(transaction_id, time_offset, Decimal(cents) / 100, **fields)


def _generate_silver_rows(rng: Random, accounts: list[str]) -> list[dict]:
    rows = [_random_transaction(rng, accounts, f"t{i}") for i in range(500)]
    rows += [transaction(f"flat{i}", i, "33.33", account_id="flat") for i in range(7)]
    rows.append(transaction("flat7", 7, 5000, account_id="flat"))
    rows.append(transaction("lone", -9 * DAY, "98765432.10", account_id="lone"))
    return rows


def _record(rng: Random, accounts: list[str]) -> dict:
    transaction_id = rng.choice(
        ["again", *(f"t{rng.randrange(450, 700)}" for _ in range(3))]
    )
    lat, lon = rng.choice(COORDINATES)
    payload = record(
        transaction_id, _random_time_offset(rng), rng.randrange(1, 900000) / 100
    )
    payload.update(
        _random_transaction_fields(rng, accounts), location={"lat": lat, "lon": lon}
    )
    corruptions = [
        {"timestamp": rng.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)},
        {"amount": rng.choice(EDGE_CASE_AMOUNTS)},
        {"location": rng.choice([{}, {"alt": 1.0}])},
        {rng.choice(RECORD.names): None},
    ]
    return {**payload, **rng.choice(corruptions + [{}] * 5)}


def _bronze(rng: Random, accounts: list[str], count: int) -> list[dict]:
    payloads = [_record(rng, accounts) for _ in range(count)]
    payloads += [dict.fromkeys(RECORD.names), record("nan", amount=math.nan)]
    payloads += [record("inf", amount=math.inf)]
    rows = [
        make_bronze_row(payload, rng.randrange(6, 34) * 12 * HOUR)
        for payload in payloads
    ]
    return rows + rows[:20] + rows[:1] * (count // 3)


def _generate_messages(rng: Random, accounts: list[str]) -> list[dict]:
    schema_drift = [
        {"amount": "12.5"},
        {"is_fraud": "true"},
        {"location": "n/a"},
        {"account_id": 77},
    ]
    schema_drift += [
        {"Amount": 1},
        {"tags": ["a"]},
        {"location": {"lat": "x", "lon": 1}},
        {"amount": 7},
    ]
    rows = []
    for partition, count in enumerate([200, 60, 30, 1]):
        offsets = rng.sample(range(count * 2), count - 1) + [9000]
        for offset in offsets:
            payload = {**_record(rng, accounts), **rng.choice(schema_drift + [{}] * 16)}
            json_text = json.dumps(
                payload, ensure_ascii=rng.random() < 0.5, indent=offset % 2
            )
            value = (
                rng.choice(MALFORMED_PAYLOADS)
                if rng.random() < 0.15
                else json_text.encode()
            )
            arrival_ts = at(18 * DAY + (offset * 30 // count + rng.randrange(3)) * HOUR)
            fields = {
                "partition": partition,
                "key": rng.choice([None, b"hot", b"77", b"\xff"]),
            }
            rows.append(message(2**33 + offset, value, timestamp=arrival_ts, **fields))
    return rows


def _generate_offset_commits(rng: Random) -> list[dict]:
    return [
        {
            "commit_id": commit_id,
            "group_id": rng.choice(["bronze-loader", "Bronze-loader", "", "audit"]),
            "partition": rng.choice([0, 0, 1, 2, 9]),
            "next_offset": 2**33
            + rng.choice([-50, 5000, 9000, 9001, *range(0, 60, 7)]),
            "committed_at": at(-commit_id),
        }
        for commit_id in range(30)
    ]


def _changes(rng: Random, accounts: list[str]) -> list[dict]:
    rows, latest_by_id = [], {}
    for change_id in range(150):
        transaction_id = rng.choice(
            ["t1", *(f"t{rng.randrange(490, 510)}" for _ in range(2))]
        )
        if transaction_id not in latest_by_id or rng.random() < 0.6:
            latest_by_id[transaction_id] = _random_transaction(
                rng, accounts, transaction_id
            )
        version = rng.randrange(1, 40)
        op = rng.choice(["upsert", "upsert", "delete"])
        values = (
            latest_by_id[transaction_id]
            if op == "upsert"
            else dict.fromkeys(SILVER.names)
        )
        committed_at = at(4 * DAY + version * 5 * HOUR + rng.randrange(-9, 9) * HOUR)
        metadata = {
            "change_id": change_id,
            "commit_version": version,
            "committed_at": committed_at,
        }
        rows.append({**values, **metadata, "op": op, "transaction_id": transaction_id})
    return rows + rows[:15]


def _generate_delete_requests() -> list[dict]:
    targets = [
        ("a1", None),
        ("a1", None),
        (None, "t3"),
        ("lone", "t4"),
        (None, None),
        ("?", "?"),
    ]
    return [
        {
            "request_id": i,
            "account_id": account_id,
            "transaction_id": transaction_id,
            "requested_at": at(0),
        }
        for i, (account_id, transaction_id) in enumerate(targets)
    ]


def _random_profile_fields(rng: Random) -> dict:
    return {
        "avg_amount": rng.choice([None, Decimal(10), Decimal(10)]),
        "median_amount": rng.choice([None, Decimal(8), Decimal(8)]),
        "top_category": rng.choice([None, "food", "food", "food"]),
    }


def _generate_profile_history(rng: Random, accounts: list[str]) -> list[dict]:
    rows = []
    for version_id in range(160):
        start = _random_time_offset(rng)
        hours = rng.choice([None, -1, 0, 0.5, 0.5, 2, 2, 9, 30])
        valid_to = None if hours is None else at(start + hours * HOUR)
        validity = {"valid_from": at(start), "valid_to": valid_to}
        keys = {"version_id": version_id, "account_id": rng.choice(accounts[:-2])}
        rows.append(
            {
                **keys,
                **validity,
                **_random_profile_fields(rng),
                "is_current": rng.random() < 0.2,
            }
        )
    return rows


def _generate_snapshots(rng: Random, accounts: list[str]) -> list[dict]:
    rows = [
        {
            "account_id": account_id,
            "snapshot_ts": at(hour * HOUR),
            **_random_profile_fields(rng),
        }
        for account_id in sorted(set(accounts))
        for hour in range(0 if account_id == "hot" else 60, 65)
        if rng.random() < 0.8
    ]
    return rows + rows[::3]


def _runs(rng: Random) -> list[dict]:
    rows = []
    for run_id in range(200):
        start = _random_time_offset(rng)
        finish_times = [
            None,
            *(at(start + seconds) for seconds in (-1, 0, 2.5, run_id)),
        ]
        rows.append(
            {
                "run_id": run_id,
                "layer": rng.choice(["bronze", "bronze", "bronze", "silver", "gold"]),
                "status": rng.choice(
                    ["succeeded", "succeeded", "failed", "skipped", "FAILED"]
                ),
                "started_at": at(start),
                "finished_at": rng.choice(finish_times),
                "input_rows": rng.choice([None, 0, 2**40]),
                "error_text": rng.choice([None, "", "\nsecond", " first \r\nsecond"]),
            }
        )
    return rows + rows[:30]


def _generate_storage_objects(rng: Random) -> list[dict]:
    prefixes = [
        "",
        "/",
        "b/t/",
        "b/t/",
        "b/t/day=1/",
        "b/_log/",
        "_b/t/",
        "b/t_x//",
        "b/t/_",
    ]
    return [
        {
            "object_path": f"{rng.choice(prefixes)}{i}{rng.choice(['.parquet', '.PARQUET'])}",
            "bucket": rng.choice(["bronze", "Bronze", "gold"]),
            "size_bytes": rng.choice([0, 0, 1, 2**25, 2**27, 2**33]),
            "modified_at": at(rng.randrange(40) * DAY - rng.randrange(2)),
        }
        for i in range(90)
    ]

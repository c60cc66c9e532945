"""Synthetic e-commerce test data with far more data quality issues than real data.

Keys are skewed so that a third of the rows share one ID, session or customer. Duplicates have
conflicting values, rows arrive out of sequence, timestamps cluster around window boundaries,
and the exports are deliberately corrupted.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from daybreak.schema import (
    CUSTOMERS,
    EVENTS,
    EXPORT_FILES,
    EXPORT_RECEIPTS,
    FEATURES,
    FUNNEL_STAGES,
    ORDERS,
    RUN_REQUESTS,
    SESSIONS,
    SNAPSHOT_ARCHIVE,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_RERUN,
    SNAPSHOT_SCHEMA,
    Table,
)
from tests.shops import Rows, make_snapshot_row

_SIGNUPS = [
    *(
        "2024-02-29",
        " 2023-01-01  ",
        "2025-12-24 08:00:00",
        "2024-05-01T23:30:00.25-09:30",
    ),
    *(
        "2024-05-01T00:00:00Z",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01\n",
        "",
        "soon",
        None,
    ),
]
_AMOUNTS = [
    *("19.99", "250", "-19.99", " 7.5 ", "+1.2345e2", ".5", "3.", "1e-7", "0.1", "0.2"),
    *("NaN", "Infinity", "1e999", "$5", "1,5", "1d", "0x10", "", None),
]
_EVENT_TYPES = [
    *FUNNEL_STAGES,
    *FUNNEL_STAGES[:2] * 2,
    *("search", "Page_View", "purchase ", "", None),
]
_TEXTS = [None, None, "", "é", 'a,"b"\nc', "x" * 300, "x" * 299 + "y"]
_REQUESTS = [
    *(
        "2025-10-01",
        " 2025-09-01 ",
        "2025-10-01 ",
        "2025-09-24",
        "2020-01-01",
        "2031-06-30",
    ),
    *("2025-02-30", "2025-9-1", "2025-09-08 00:00:00", "", None),
]
_FIELDS = [
    "",
    "x",
    " 1",
    "+7",
    "1.5",
    "1e999",
    "NaN",
    "9223372036854775808",
    '"3"',
    "1\r",
    "-.5e1",
]
_DOUBLES = [
    name for name in FEATURES if SNAPSHOT_SCHEMA[name].dataType.typeName() == "double"
]


def generate_messy_tables(seed: int) -> dict[Table, Rows]:
    """Generate all nine input tables."""
    rng = Random(seed)
    archive = _generate_archive(rng)
    export_files = _generate_export_files(rng)
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 11, 1),
            "run_date": run_date,
        }
        for request_id, run_date in enumerate(_REQUESTS)
    ]
    return {
        **_generate_shop_tables(rng),
        RUN_REQUESTS: requests,
        SNAPSHOT_ARCHIVE: archive,
        SNAPSHOT_RERUN: _generate_rerun(rng, archive),
        EXPORT_FILES: export_files,
        EXPORT_RECEIPTS: _generate_receipts(rng, export_files),
    }


def _generate_shop_tables(rng: Random) -> dict[Table, Rows]:
    def sample_id(cardinality: int, null_rate: float = 0.0) -> int | None:
        if rng.random() < null_rate:
            return None
        index = 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)
        return (index - 3) * 2**40 + 1

    def sample_time(null_rate: float = 0.05) -> datetime | None:
        if rng.random() < null_rate:
            return None
        if rng.random() < 0.3:
            boundary = datetime(2025, 10, 1) - timedelta(
                days=rng.choice([-7, 0, 1, 7, 30, 37, 60])
            )
            return boundary + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        days_ago = (
            rng.uniform(-25, 70) if rng.random() < 0.95 else rng.uniform(0, 25_000)
        )
        return datetime(2025, 10, 1) - timedelta(days=days_ago)

    def rows(count: int, **factories: object) -> Rows:
        return [
            {
                "seq": seq * 7,
                "loaded_at": sample_time(0),
                **{c: fn() for c, fn in factories.items()},
            }
            for seq in rng.sample(range(count), count)
        ]

    return {
        CUSTOMERS: rows(
            240,
            customer_id=lambda: sample_id(60),
            signup_date=lambda: rng.choice(_SIGNUPS),
            nickname=lambda: rng.choice(_TEXTS),
        ),
        SESSIONS: rows(
            400,
            session_id=lambda: sample_id(150),
            customer_id=lambda: sample_id(65, null_rate=0.05),
            start_time=sample_time,
            device=lambda: rng.choice(_TEXTS),
        ),
        EVENTS: rows(
            3_000,
            event_id=lambda: sample_id(1_500),
            session_id=lambda: sample_id(160, null_rate=0.05),
            event_time=sample_time,
            event_type=lambda: rng.choice(_EVENT_TYPES),
            product_id=lambda: sample_id(25, null_rate=0.15),
            referrer=lambda: rng.choice(_TEXTS),
        ),
        ORDERS: rows(
            500,
            order_id=lambda: sample_id(300),
            customer_id=lambda: sample_id(65, null_rate=0.05),
            order_time=sample_time,
            total_usd=lambda: rng.choice(_AMOUNTS),
            note=lambda: rng.choice(_TEXTS),
        ),
    }


def _generate_archive(rng: Random) -> Rows:
    rows = []
    for folder in ("2023-01-01", "2023-02-01", "2023-03-01", "2023-06-01"):
        for customer in [*rng.sample(range(50), 40), None, None, 3]:
            views = rng.randrange(5)
            row = make_snapshot_row(
                customer, folder, page_view_cnt_30d=views, add_to_cart_cnt_30d=1
            )
            row["view_to_cart_conv_30d"] = 1 / views if views else 0.0
            row["avg_session_duration_sec_30d"] = rng.uniform(0, 900)
            rows.append(_corrupt_row(rng, row) if rng.random() < 0.5 else row)
    null_features_row = make_snapshot_row(1, "2023-09-01", **dict.fromkeys(FEATURES))
    return [*rows, *rng.sample(rows, 8), null_features_row]


def _generate_rerun(rng: Random, archive: Rows) -> Rows:
    rows = [make_snapshot_row(1, "2024-01-01")]
    for row in archive:
        if row["folder_date"].month in (1, 3) and rng.random() < 0.95:
            duration_sec = row["avg_session_duration_sec_30d"]
            perturbed = duration_sec and duration_sec * (
                1 + rng.choice([0, 1e-12, 9e-6, 2e-5])
            )
            row = row | {"avg_session_duration_sec_30d": perturbed}
            rows.append(_corrupt_row(rng, row) if rng.random() < 0.4 else row)
    return rows


def _corrupt_row(rng: Random, row: dict) -> dict:
    col = rng.choice(SNAPSHOT_COLUMNS[1:])
    if col == "run_date":
        return row | {col: rng.choice([None, "2023-1-1", "2023-02-01"])}
    edge_cases = (
        [math.nan, math.inf, -math.inf, -0.0, 1e-9]
        if col in _DOUBLES
        else [-2, 29, 30, 31]
    )
    return row | {col: rng.choice([None, -1, 2, *edge_cases])}


def _generate_export_files(rng: Random) -> Rows:
    cols = list(SNAPSHOT_COLUMNS)
    headers = [
        *[cols] * 12,
        *(
            cols[::-1],
            cols[:-1],
            [*cols, ""],
            [*cols[:-1], cols[0]],
            [*cols, cols[0]],
            [],
        ),
        [col.upper() for col in cols],
    ]

    def generate_csv_line(folder: str) -> str:
        fields = [
            str(rng.randrange(8)),
            rng.choice([folder, folder, "", "?"]),
            *["2"] * 17,
        ]
        if rng.random() < 0.5:
            fields[rng.randrange(19)] = rng.choice(_FIELDS)
        return ",".join(rng.choice([*[fields] * 8, fields[:-1], [*fields, "1"], []]))

    objects = {
        "run_date=2023-09-09/only.csv": "",
        "run_date=loose": "é",
        "run_date=": "\r\n",
    }
    for i in range(80):
        folder = rng.choice(["2023-07-01", "2023-07-01", "2023-08-01", "2023-13-45"])
        path = f"run_date={folder}/{i}"
        bad_keys = [
            f"tmp/{path}.csv",
            f"{path}.txt",
            f"{path}/a.csv",
            f"{path}.csv\n",
            path.upper(),
        ]
        key = rng.choice([*[f"{path}.csv"] * 15, *bad_keys])
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [
            ",".join(rng.choice(headers)),
            *(generate_csv_line(folder) for _ in range(i % 9)),
        ]
        prefix = rng.choice(["", "", line_ending])
        suffix = rng.choice(["", line_ending, "\r"])
        objects[key] = prefix + line_ending.join(lines) + suffix
    return [{"object_key": key, "body": body} for key, body in objects.items()]


def _generate_receipts(rng: Random, export_files: Rows) -> Rows:
    keys = [row["object_key"] for row in export_files]
    return [
        {
            "receipt_id": receipt_id,
            "run_date": "2023-07-01",
            "claimed_rows": rng.randrange(-1, 8),
            "object_key": rng.choice([*keys, *keys[:1] * 10, *["gone.csv"] * 10]),
        }
        for receipt_id in range(300)
    ]

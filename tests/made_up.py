"""Small test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwell.schemas import (
    CATEGORICAL_INPUTS,
    METRICS_SCHEMA,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    SOURCE_SCHEMAS,
    TABLE_SCHEMAS,
)
from churnwell.session import create_local_df

NAN, INF = math.nan, math.inf
ONE_YEAR_AGO = (datetime.now() - timedelta(days=365)).timestamp()

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = ["", 'it\'s "x"\n\\', "\U0001f600", "～"]
CUSTOMER_IDS = [f"C{number:02d}" for number in range(40)] + [
    "c01",
    "C01 ",
    *EDGE_CASE_TEXTS,
]
PLANS = [
    "basic",
    "basic",
    "basic",
    "pro",
    "pro",
    "enterprise",
    "Pro",
    *EDGE_CASE_TEXTS,
    None,
]
BILLING_INTERVALS = ["monthly", "monthly", "annual", "", None]
STATUSES = ["active", "active", "cancelled", "past_due", "ACTIVE", None]
EVENT_TYPES = [
    "login",
    "feature_use",
    "support_ticket",
    "payment_failed",
    "Login",
    "feature.use",
    " ",
    "",
    "`",
    None,
]
REVENUE_VALUES = [19.0, 19.0, 49.5, 120.25, 999.0, 0.0, -5.0, NAN, INF, None]
SCORES = [
    0.0,
    0.05,
    0.15,
    0.3,
    0.35,
    0.5,
    0.5,
    0.7,
    0.95,
    1.0,
    -0.1,
    1.5,
    NAN,
    INF,
    None,
]
SNAPSHOT_TIMES = [datetime(2025, month, 9, 2, 30) for month in range(1, 6)]

# Timestamps that are equal, one microsecond apart, or exactly 30 days apart; one falls in a DST gap.
TIMES = [
    start + timedelta(days=days, microseconds=microseconds)
    for start in (
        SNAPSHOT_TIMES[0],
        SNAPSHOT_TIMES[2],
        datetime(2025, 4, 1),
        datetime(2025, 6, 1),
    )
    for days in (0, 7, 30, 45)
    for microseconds in (-1, 0, 1)
] + [datetime(1969, 12, 31, 23), None]
DAYS = [
    date(2019, 1, 1),
    date(2024, 2, 29),
    date(2025, 2, 1),
    date(2025, 3, 31),
    date(2026, 1, 1),
    None,
]

MALFORMED_JSON = [
    '{"a": ',
    '{"a": 1} more',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    "[{}]",
    "7",
    "{'a': 1}",
]


def make_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from rows and a StructType, DDL string or standard table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return create_local_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def make_snapshot_row(
    customer_id: str,
    timestamp: datetime,
    revenue: float | None,
    plan: str = "pro",
    score: float = 0.5,
) -> tuple:
    """Build a ``scored_snapshots`` row with the remaining model inputs set to null."""
    return (customer_id, timestamp, revenue, *[None] * 6, plan, None, None, score)


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], part: int = 0
) -> str:
    """Write one Parquet part file to each given standard table and return the data directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(
            table,
            data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            write_statistics=False,
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read the rows of a standard table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
    ]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all standard tables with nulls, NaN, ties, duplicates and skew (a third of rows on one customer)."""
    rng = Random(seed)
    choice = rng.choice

    skewed_ids = [*["C00"] * 24, *CUSTOMER_IDS, "stranger", None]

    def sample_rows(count: int, *pools: Sequence) -> list[tuple]:
        return [tuple(map(choice, pools)) for _ in range(count)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        result = rows + rng.sample(rows, len(rows) // 10)
        rng.shuffle(result)
        return result

    def sample_inputs(drift: float = 0.0) -> tuple:
        return (
            choice([*REVENUE_VALUES, rng.uniform(0, 200) + 100 * drift]),
            choice([rng.randrange(2000), rng.randrange(2000), -3, None]),
            choice([0.0, 0.0, 1 / 3, 1 / 1024, rng.random(), 1.5, NAN]),
            0.0 if rng.random() < 0.97 - drift else 1.0,
            choice([rng.uniform(0, 50), 1e12, -INF]) if drift else None,
            choice([rng.randrange(100), 10**10, None]),
            5,
            choice(PLANS + ["team"] * int(10 * drift)),
            choice(BILLING_INTERVALS),
            choice(STATUSES) if drift else None,
        )

    def sample_metrics() -> dict | None:
        metrics = {
            name: choice([0.78, 0.78, 0.7799999, 0.9, NAN, None])
            for name in METRICS_SCHEMA.names
        }
        return choice([metrics, metrics, metrics, None])

    customer_pools = (
        DAYS,
        PLANS,
        REVENUE_VALUES,
        ["na", " na", None],
        ["small", "big"],
        [0, 0, 1, 2, None],
    )
    subscription_pools = (
        ["S1", "S2", "S10", None],
        skewed_ids,
        DAYS,
        DAYS,
        BILLING_INTERVALS,
        [True, False, None],
        STATUSES,
    )
    event_ids = [*(f"E{number}" for number in range(600)), *["E0", None] * 200]
    sources = {
        "customers": [
            (customer_id, *map(choice, customer_pools))
            for customer_id in [*CUSTOMER_IDS, "C05", None, None]
        ],
        "subscriptions": sample_rows(150, *subscription_pools),
        "product_events": sample_rows(
            600, event_ids, skewed_ids, TIMES, EVENT_TYPES, REVENUE_VALUES
        ),
    }
    snapshots = [
        (customer_id, timestamp, *sample_inputs(i / 10), choice(SCORES))
        for i, timestamp in enumerate(SNAPSHOT_TIMES)
        for customer_id in rng.sample(CUSTOMER_IDS, 1 if i == 2 else 40)
    ]
    timestamps = [*SNAPSHOT_TIMES, *TIMES[-4:]]
    logs = sample_rows(
        700,
        ["R1", None],
        skewed_ids,
        SCORES,
        ["m", "m", "m", None],
        ["1", "2", None],
        TIMES,
    )
    return {
        "crm_customers": add_duplicates(sources["customers"]),
        "subscriptions": add_duplicates(sources["subscriptions"]),
        "product_events": add_duplicates(sources["product_events"]),
        "source_objects": _generate_csv_objects(sources, rng),
        "staged_lines": _generate_staged_lines(sources, rng),
        "offline_features": [
            (customer_id, *sample_inputs(0.1)[:5], choice(timestamps))
            for customer_id in [*CUSTOMER_IDS[::2], "gone"]
        ],
        "scored_snapshots": add_duplicates(snapshots),
        "prediction_logs": add_duplicates(logs),
        "observed_labels": add_duplicates(
            sample_rows(350, skewed_ids, [0, 0, 1, 1, -1, None], TIMES)
        ),
        "scoring_requests": add_duplicates(
            _generate_requests(
                [(choice(skewed_ids), *sample_inputs(0.2)) for _ in range(60)], rng
            )
        ),
        "model_terms": _generate_model_terms(rng),
        "training_runs": [
            (
                run_id,
                rng.randrange(25),
                choice("ab"),
                choice(['{"C": 1}', None]),
                sample_metrics(),
                None,
                choice(TIMES),
            )
            for run_id in range(60)
        ],
    }


def _as_text(value) -> str:
    return (
        ""
        if value is None
        else value.isoformat() if isinstance(value, date) else str(value)
    )


def _generate_csv_objects(
    sources: Mapping[str, list[tuple]], rng: Random
) -> list[tuple]:
    objects = []
    for source, rows in sources.items():
        for part, encoding in enumerate(["utf-8", "utf-16", None]):
            columns = [*SOURCE_SCHEMAS[source].names, "note"]
            header = rng.sample(columns, len(columns) - (part == 2))
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
            writer.writerow(header)
            for row in rows[part::3]:
                fields = [
                    dict(zip(columns, map(_as_text, [*row, "a,b"])))[column]
                    for column in header
                ]
                writer.writerow(
                    rng.choice([fields] * 6 + [fields[:-2], [*fields, "surplus"], []])
                )
            objects.append(
                (
                    f"{source}/{part}.csv",
                    source,
                    encoding,
                    buffer.getvalue().encode(encoding or "utf-8-sig"),
                )
            )
    unparsable = "event_timestamp,event_value\n2025-02-30 00:00:00, 1\n2025-01-01,1e3\n2025-01-01T24:00:00,0x1\n"
    return objects + [
        (
            "latin.csv",
            "customers",
            "iso-8859-1",
            "customer_id,plan_type\nL1,básico".encode("iso-8859-1"),
        ),
        ("not-utf-8.csv", "customers", None, b"customer_id\nfine\n\xe9\n"),
        (
            "half-a-character.csv",
            "subscriptions",
            "utf-16",
            "customer_id\nx".encode("utf-16")[:-1],
        ),
        ("no-such-encoding.csv", "other", "klingon", b"a\n1\n"),
        (
            "header-only.csv",
            "product_events",
            "utf-8",
            b"\n\nevent_id,event_value\r\n\r\n",
        ),
        ("nothing.csv", "product_events", "utf-8", b""),
        ("unparsable.csv", "product_events", "utf-8", unparsable.encode()),
        (
            "corners.csv",
            "other",
            "utf-8",
            b'a,a,\n"",x\ry,\\"\n""\n1,"two\r\nlines",2025-01-01\n,,2025-01-01 10:00:00',
        ),
    ]


def _generate_staged_lines(
    sources: Mapping[str, list[tuple]], rng: Random
) -> list[tuple]:
    def to_json_lines(source: str, rows: list[tuple]) -> list[str]:
        return [
            json.dumps(dict(zip(SOURCE_SCHEMAS[source].names, map(_as_text, row))))
            for row in rows
        ]

    customers = [
        (
            customer_id,
            DAYS[1],
            "pro",
            "n/a" if customer_id == "C01" else 9.5,
            "na",
            "",
            1,
        )
        for customer_id in CUSTOMER_IDS[:20]
    ]
    valid_lines = to_json_lines("customers", customers)
    events = to_json_lines("product_events", sources["product_events"])
    edge_case_lines = [
        ' {"event_id": 5, "customer_id": null, "event_value": 2.5, "event_timestamp": 3, "context": {"tags": []}} ',
        '{"EVENT_ID": "x", "event_value": true, "context": {"customer_id": "proxy", "tags": ["b", "\\u00e9"]}}',
        '{"context": "none", "event_type": ["login"]}',
        "{}",
    ]
    files = {
        "customers/loaded_at=20250601T000000Z/a.jsonl": valid_lines,
        "customers/loaded_at=20250602T000000Z/a.jsonl": valid_lines[:4:-1]
        + ["", " \t"],
        "customers/loaded_at=20250602T000000Z/b.jsonl": valid_lines[:5],
        "customers/loaded_at=20250602T000000Z/blank.jsonl": ["  "],
        "customers/loaded_at=20250602T000000Z/c.JSONL": MALFORMED_JSON,
        "customers/loaded_at=20250602T000000Z/c.jsonl.tmp": valid_lines,
        "customers/loaded_at=20250603T000000Z/a.jsonl": valid_lines
        + valid_lines[:1] * 2,
        "customers/loaded_at=20250604T000000Z/a.jsonl": to_json_lines(
            "customers", sources["customers"]
        ),
        "customers/loaded_at=20250604T000000Z/b.jsonl": [
            '{"monthly_recurring_revenue": -1}',
            "{}",
        ],
        "customers/loaded_at=20250605T000000Z/a.jsonl": MALFORMED_JSON,
        "subscriptions/loaded_at=20250601T000000Z/a.jsonl": to_json_lines(
            "subscriptions", sources["subscriptions"]
        ),
        "product_events/loaded_at=20250309T023000Z/a.jsonl": events
        + ["", *edge_case_lines[1:]],
        "product_events/loaded_at=20250308T000000Z/a.jsonl": edge_case_lines,
        "product_events/loaded_at=20250609T000000Z/deeper/a.jsonl": events[:3],
        "stray.jsonl": events[:2] * 2,
    }
    for i, malformed_line in enumerate(MALFORMED_JSON):
        files[f"product_events/loaded_at=2025060{i + 1}T000000Z/a.jsonl"] = [
            events[0],
            malformed_line,
        ]
    lines = [
        (path, line_no, text)
        for path, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return rng.sample(lines, len(lines))


def _generate_requests(rows: list[tuple], rng: Random) -> list[tuple]:
    def to_record(row: tuple) -> dict:
        values = (
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in row
        )
        return dict(zip(("customer_id", *MODEL_INPUTS), values))

    records = [to_record(row) for row in rows]
    complete = {
        **dict.fromkeys(NUMERIC_INPUTS, 1),
        **dict.fromkeys(CATEGORICAL_INPUTS, "x"),
    }
    mistyped = {
        "customer_id": 7,
        "total_events": "12",
        "active_days": [1],
        "plan_type": 3,
        "Days_Since_Signup": 1,
    }
    batches = [records[start : start + 3] for start in range(0, len(records), 3)]
    batches += [[complete, mistyped, {}], [], [{}, 1], [None], [[{}]], {}, None]
    bodies = [
        json.dumps({"records": batch}, indent=rng.choice([None, 1]))
        for batch in batches
    ]
    bodies += [
        json.dumps({"Records": records[:1]}),
        '{"records": "[{}]"}',
        "",
        None,
        *MALFORMED_JSON,
    ]
    return [(f"Q{i}", rng.choice(TIMES[:-1]), body) for i, body in enumerate(bodies)]


def _generate_model_terms(rng: Random) -> list[tuple]:
    scales = (400.0, 900.0, 0.0, 1.0, 1e12, 1e10, 5.0)
    term_specs = [
        ("intercept", None, 1.0, 0.0, 1.0),
        *((name, None, 0.5, 1.0, scale) for name, scale in zip(NUMERIC_INPUTS, scales)),
        *(
            ("plan_type", category, float(category == "basic"), 0.25, 2.0)
            for category in ("basic", "pro", "", None)
        ),
        ("subscription_status", "cancelled", 0.0, 0.0, 1.0),
    ]
    terms = [
        (version, *spec, rng.uniform(-1, 1)) for version in "78" for spec in term_specs
    ]
    return [
        (term_id, "churn_logistic_regression", *term)
        for term_id, term in enumerate(terms)
    ]

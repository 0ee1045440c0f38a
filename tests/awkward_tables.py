"""Small tables dominated by edge-case values, with a skewed key that holds a third of the rows.

All data is synthetic, including the deliberately malformed dates, CSV lines and JSON.
"""

import random
from datetime import datetime, timedelta

from holdfast.schemas import CUSTOMERS, ENTITIES

NAN = float("nan")

CUSTOMER_IDS = [f"C{number:03}" for number in range(90)] + [
    "",
    " C001",
    "c001",
    "Cé",
    "Cé",
    None,
]
LOCATIONS = ["Ash", "ash", "Ash ", "Zell", "Élan", "￮", "𠮷野", "a,b", "it's", "", None]
INVALID_DATES = [
    None,
    "",
    "unknown",
    "2025-02-29 10:00:00",
    "2025-06-01 24:00:00",
    "2025-06-01 23:59:60",
    "2025-06-01T10:00:00",
    "2025-6-1 10:00:00",
    "2025-06-01",
    " 2025-06-01 10:00:00",
    "2025-06-01 10:00:00\n",
    "2025-06-01 10:00:00.",
    "2025-06-01 10:00:00.1234567",
    "2025-06-01 10:00:00Z",
    "2025-06-01 10:00:00.5+01",
    "２025-06-01 10:00:00",
]
EDGE_DATES = [
    "2024-02-29 00:00:00",
    "2025-03-09 02:30:00",
    "2025-12-31 12:00:00",
    "2025-12-31 00:00:00.000001",
    "2026-01-01 00:00:00",
    "2026-01-01 00:00:00.5",
    "2026-01-03 00:00:00",
]
INFO_JSON_VALUES = [
    "{}",
    "",
    "null",
    '"error"',
    '{"error": "disk full"}',
    '{"error": "disk\\u0020full"}',
    '{"error": "Disk full "}',
    '{"error": "a \\"quoted\\" \\\\ \\n 𠮷"}',
    '{"error": ""}',
    '{"error": 7}',
    '{"error": null}',
    '{"error": ["disk full"]}',
    '{"Error": "disk full"}',
    '{"inner": {"error": "disk full"}}',
    '[{"error": "disk full"}]',
    '{"error": "disk full"',
    '{"error": "disk full"} trailing',
    '{"error": "disk full"}}',
    '{"error": "disk full"}, "more": 1',
    '{"error": "disk full", "cut": [1, ',
    "{'error': 'disk full'}",
    ' {"best_model": "random_forest", "best_auc_score": 0.7593397980491433, "best_accuracy": 1} ',
    '{"best_model": "logistic_regression", "best_auc_score": 7.5e-1, "best_accuracy": "0.7"}',
    '{"best_model": 3, "best_auc_score": "0.8", "best_accuracy": 0.5}',
    '{"best_model": "random_forest", "best_auc_score": 0.8',
]
CSV_VALUES = {
    "bigint": (
        ["7", "-3", "041", '"12"', "", '""', "-0", "9" * 18],
        ["41.0", "+7", " 7", "1e3", "x", "-", "9" * 19],
    ),
    "double": (
        ["1.5", "-20", "0.125", '"3.25"', ""],
        ["1.", ".5", "1e3", "NaN", "1,5"],
    ),
    "string": (
        ["C001", " C001 ", '"a,b"', '"say ""hi"""', '""""', "", "𠮷"],
        ['a"b', '"open', '"a"b', ' "a"'],
    ),
    "timestamp_ntz": (
        EDGE_DATES + ['"2025-06-01 10:00:00"', ""],
        ["2025-02-29 10:00:00", "2025-06-01", "soon"],
    ),
}


def build_edge_case_tables():
    rng = random.Random(7)
    customers = _generate_customers(rng)
    return {
        "customer_extract": customers,
        "transaction_extract": _generate_transactions(rng),
        "support_extract": _generate_tickets(rng),
        "customer_snapshots": _generate_snapshots(rng, customers),
        "extract_lines": _generate_csv_lines(rng),
        "score_history": _scores(rng),
        "feature_requests": _build_requests(),
        "feature_catalog": _build_feature_catalog(),
        "flows": [
            {"flow_id": flow_id, "flow_name": rng.choice(["north", "north", None])}
            for flow_id in range(1, 16)
        ],
        "stage_metrics": _entries(rng),
        "data_versions": _generate_versions(rng),
        "raw_files": _generate_raw_files(rng),
    }


def build_training_tables():
    """Return the edge-case tables plus 600 customers whose churn correlates with inactivity and short tenure."""
    rng = random.Random(11)
    tables = build_edge_case_tables()
    for i in range(600):
        customer_id, is_active, tenure = (
            f"L{i:04}",
            rng.randrange(2),
            rng.randrange(100),
        )
        tables["customer_extract"].append(
            _generate_customer(rng, customer_id)
            | {
                "row_no": 10_000 + i,
                "is_active_member": is_active,
                "tenure_months": tenure,
                "churn": int(2 * is_active + tenure / 50 + rng.gauss(0, 1) < 1.4),
            }
        )
        tables["transaction_extract"] += [
            row | {"customer_id": customer_id}
            for row in rng.sample(tables["transaction_extract"][:500], 2)
        ]
    return tables


def _skewed_choice(rng, choices):
    return choices[1] if rng.random() < 1 / 3 else rng.choice(choices)


def _random_timestamp(rng, days=400):
    return datetime(2026, 1, 3) - timedelta(
        days=rng.randrange(days), hours=rng.choice([0, 0, 7])
    )


def _random_date_string(rng):
    return rng.choice(
        [
            rng.choice(INVALID_DATES),
            rng.choice(EDGE_DATES),
            *[str(_random_timestamp(rng))] * 4,
        ]
    )


def _generate_customer(rng, customer_id):
    return {
        "customer_id": customer_id,
        "age": rng.choice(
            [
                None,
                0,
                17,
                18,
                80,
                81,
                100,
                101,
                rng.randrange(19, 80),
                rng.randrange(19, 80),
            ]
        ),
        "income": rng.choice(
            [None, 0, 10**12, *[rng.randrange(90_000) for _ in range(6)]]
        ),
        "account_type": rng.choice(["Basic", "basic", "Premium", "", None]),
        "tenure_months": rng.choice([None, -1, 0, 11, 12, 200]),
        "location": rng.choice(LOCATIONS),
        "has_credit_card": rng.choice([0, 1, None]),
        "num_products": rng.choice([None, -1, 0, 1, 4]),
        "is_active_member": 1,
        "churn": rng.choice([0, 0, 0, 0, 1, 1, 1, 2, None]),
    }


def _add_row_numbers(rng, rows):
    row_numbers = rng.sample(range(1, 5 * len(rows)), len(rows))
    return [row | {"row_no": row_no} for row, row_no in zip(rows, row_numbers)]


def _generate_customers(rng):
    rows = [
        _generate_customer(rng, _skewed_choice(rng, CUSTOMER_IDS)) for _ in range(200)
    ] + [_generate_customer(rng, None), {"customer_id": "blank"}]
    return _add_row_numbers(
        rng,
        rows
        + rows[-12:]
        + [_generate_customer(rng, "new") | {"account_type": "Youth"}],
    )


def _generate_snapshots(rng, customers):
    rows = []
    existing_customers = [row for row in customers if row["customer_id"] != "new"]
    for snapshot_id in (
        "20251227_020000",
        "20251228_020000",
        "20251229_020000",
        "20251230_020000",
        "20251231_020000",
    ):
        updated_rows = [
            row
            | rng.choice(
                [{}] * 6 + [{"age": None}, _generate_customer(rng, row["customer_id"])]
            )
            for row in existing_customers
        ]
        snapshot_rows = [
            row | {"snapshot_id": snapshot_id}
            for row in updated_rows
            if rng.random() < 0.8
        ]
        rows += (
            _add_row_numbers(rng, snapshot_rows)
            if snapshot_id.startswith("20251228")
            else snapshot_rows
        )
    return rows + [
        {
            "snapshot_id": "20251229_020000",
            "row_no": 0,
            "customer_id": "debtor",
            "income": -5,
        }
    ]


def _generate_transactions(rng):
    rows = [
        {
            "transaction_id": rng.choice([transaction_id] * 9 + [None]),
            "customer_id": _skewed_choice(
                rng, CUSTOMER_IDS[:60] + CUSTOMER_IDS[85:] + ["stranger"]
            ),
            "transaction_date": _random_date_string(rng),
            "amount": rng.choice(
                [
                    None,
                    NAN,
                    0.0,
                    -12.5,
                    71616.07,
                    *[rng.randrange(50_000) / 100 for _ in range(5)],
                ]
            ),
            "transaction_type": rng.choice(["Buy", "buy", "Überweisung", "", None]),
            "merchant_category": rng.choice(["Buy", "food", "food ", "雑貨", "", None]),
            "received_at": _random_timestamp(rng, rng.choice([8, 400])),
        }
        for transaction_id in range(500)
    ]
    sparse_row = {"customer_id": "C070", "received_at": datetime(2025, 2, 1)}
    return rows + rows[:15] + [sparse_row]


def _generate_tickets(rng):
    rows = [
        {
            "ticket_id": ticket_id,
            "customer_id": _skewed_choice(rng, CUSTOMER_IDS[40:] + ["caller"]),
            "ticket_date": _random_date_string(rng),
            "resolution_time_hours": rng.choice([None, NAN, -2.0, 0.0, 1.5, 48.25]),
            "satisfaction_score": rng.choice([None, 0, 1, 5, 10]),
            "received_at": _random_timestamp(rng),
        }
        for ticket_id in range(120)
    ]
    return rows + rows[:5]


def _generate_csv_line(rng, entity):
    field_values = [
        CSV_VALUES[field.dataType.simpleString()] for field in entity.file_schema
    ]
    line = ",".join(
        rng.choice(invalid if rng.random() < 0.06 else valid)
        for valid, invalid in field_values
    )
    return rng.choice(
        [line] * 12 + [line + ",", line.rpartition(",")[0], "", " ", entity.header]
    )


def _generate_csv_lines(rng):
    rows = [
        {
            "delivery_id": 99,
            "entity": "Customers",
            "line_no": 1,
            "line": CUSTOMERS.header,
        }
    ]
    for delivery_id in range(1, 17):
        for entity_index, entity in enumerate(ENTITIES):
            columns = entity.file_schema.names
            header_variants = [
                None,
                "",
                entity.header + ",",
                entity.header + ",age",
                entity.header.upper(),
                ",".join(reversed(columns)),
                ",".join(columns[:-1]),
                ",".join(f'"{name}"' for name in columns),
                '"' + entity.header,
            ]
            use_variant = (delivery_id <= 9 and entity_index == 0) or (
                delivery_id - 9,
                entity_index,
            ) in ((1, 1), (2, 2), (-8, 2))
            header = (
                header_variants[delivery_id % len(header_variants)]
                if use_variant
                else entity.header
            )
            num_lines = {12: 0, 13: 200}.get(delivery_id, 15)
            lines = [
                header,
                *[_generate_csv_line(rng, entity) for _ in range(num_lines)],
            ]
            if (delivery_id, entity_index) != (14, 1):
                file_key = {"delivery_id": delivery_id, "entity": entity.name}
                rows += [
                    file_key | {"line_no": line_no, "line": line}
                    for line_no, line in enumerate(lines, 1)
                    if line is not None
                ]
    rng.shuffle(rows)
    return rows


def _scores(rng):
    edge_probabilities = [None, NAN, -0.1, 1.1, 0.0, 0.3, 0.5, 0.7, 1.0]
    rows = [
        {
            "run_id": run_id,
            "model_name": model_name,
            "customer_id": _skewed_choice(rng, CUSTOMER_IDS + ["gone"]),
            "churn_probability": rng.choice(
                [rng.choice(edge_probabilities), rng.random(), 0.25]
            ),
        }
        for run_id in ("20250701_030000", "20251001_030000", "20251230_030000")
        for model_name in ("logistic_regression", "random_forest")
        for _ in range(150)
    ]
    duplicate_model_rows = [
        row | {"model_name": "twin"}
        for row in rows
        if row["model_name"] == "random_forest"
    ]
    small_run_rows = [
        {
            "run_id": f"20240101_{i:06}",
            "model_name": "tiny",
            "customer_id": customer_id,
            "churn_probability": 0.2,
        }
        for i, customer_id in enumerate(CUSTOMER_IDS[:8])
        for _ in range(1 + 2 * i)
    ]
    return rows + duplicate_model_rows + small_run_rows


def _build_requests():
    id_lists = [
        None,
        [],
        [None],
        ["nobody"],
        ["C001", "C001", "c001", None],
        CUSTOMER_IDS,
        [""],
    ]
    return [
        {"request_id": request_id, "customer_ids": ids}
        for request_id, ids in enumerate(id_lists)
    ]


def _build_feature_catalog():
    entry = {
        "description": "Some text",
        "feature_type": "numerical",
        "created_at": datetime(2025, 5, 1),
    }
    versions = {"age": "1.10", "Income": "1.9", "churn": "1.9", "retired": "1.9"}
    return [
        entry | {"feature_name": name, "registry_version": version}
        for name, version in versions.items()
    ]


def _entries(rng):
    stages = [
        "data_preparation_training",
        "data_preparation_training",
        "data_ingestion",
        "inference",
        "Inference",
    ]
    return [
        {
            "entry_id": entry_id,
            "flow_id": _skewed_choice(
                rng, [1, 2, 3, 4, 5, 6, 7, 8, 40] * 9 + [9, 10, 11]
            ),
            "logged_at": _random_timestamp(rng, 30),
            "stage": rng.choice(stages),
            "duration_seconds": rng.choice([0.0, rng.random(), 400 * rng.random()]),
            "status": rng.choice(["success"] * 7 + ["failed", "Success"]),
            "additional_info": rng.choice(INFO_JSON_VALUES + INFO_JSON_VALUES[-4:] * 3),
        }
        for entry_id in rng.sample(range(-50, 10**6), 700)
    ]


def _build_paths():
    names = [
        "a.csv",
        "b.csv",
        "é.csv",
        ".csv",
        "z.CSV",
        "z.csv.tmp",
        "z.csv\n",
        "old/z.csv",
    ]
    directories = [
        *[f"data/raw/{entity.name}" for entity in ENTITIES],
        "data/raw/other",
        "x/data/raw/support",
    ]
    return [f"{directory}/{name}" for directory in directories for name in names]


def _generate_versions(rng):
    def generate_file_entry():
        return {
            "type": "customers",
            "path": rng.choice(_build_paths()[:12] + [None]),
            "size": rng.choice([1, 2**33, None]),
        }

    return [
        {
            "version_no": version_no,
            "flow_id": _skewed_choice(rng, [1, 2, 3, 4, 5, 6, 41] * 5 + [12, 13]),
            "version_id": f"v{rng.randrange(40)}",
            "created_at": _random_timestamp(rng, 25),
            "description": rng.choice(["Nightly", ""]),
            "files": [
                rng.choice([generate_file_entry()] * 9 + [None])
                for _ in range(rng.randrange(6))
            ],
        }
        for version_no in rng.sample(range(1000), 130)
    ]


def _generate_raw_files(rng):
    return [
        {
            "flow_id": flow_id,
            "path": path,
            "size": rng.choice([0, 1, 2**33]),
            "created_at": _random_timestamp(rng, 2),
        }
        for flow_id in (1, 2, 3, 4, 9, 14, 42)
        for path in _build_paths()
        if rng.random() < (0.1 if flow_id > 4 else 0.7)
    ]

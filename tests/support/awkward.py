"""Generate a small synthetic dataset dominated by edge cases.

Values are sampled from short lists so that ties, duplicates, collisions and boundary values are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from orderlens.schemas import MODEL_INPUTS, STATISTICS
from tests.support.builders import make_delivered_file, make_raw_line, write_table

NAN = float("nan")
# Sixty days before this timestamp falls in New York's daylight saving time gap.
LATEST_TIMESTAMP = datetime(2024, 5, 9, 2, 30)


def generate_raw_line(
    rng: random.Random, days_back: tuple[int, ...] = (0, 1, 30, 31, 60, 90)
) -> dict:
    choice = rng.choice
    timestamp = (
        LATEST_TIMESTAMP
        - timedelta(days=choice(days_back))
        + timedelta(seconds=choice([0, 0, 5, 20, 40]))
    )
    base_row = make_raw_line(
        choice(["1", "12"]),
        stockcode=choice(["23", "3"]),
        invoicedate=timestamp,
        customerid=choice([1, 1, 2]),
    )
    edge_case_values = {
        "invoiceno": [None, "", "C9", "c9", " C9", "1 ", "é"],
        "stockcode": [None, " 23", "\t3"],
        "description": [
            None,
            "",
            "x",
            " Straße \t ﬁn ",
            "no break",
            "at 10:15",
            "a||b",
            "\U0001f600",
            "￮",
        ],
        "quantity": [None, 0, -2, 3, 2_000_000_000],
        "invoicedate": [None],
        "unitprice": [
            None,
            *map(
                Decimal,
                ["0", "-1", "0.004", "0.125", "0.000001", "99999999.99995", "600"],
            ),
        ],
        "customerid": [None, -7, 2**62],
        "country": [None, "UK ", "u  k"],
    }
    return base_row | {
        name: choice(values)
        for name, values in edge_case_values.items()
        if rng.random() < 0.12
    }


def _generate_warehouse_lines(rng: random.Random) -> list[dict]:
    choice = rng.choice
    days_back = [
        0,
        15,
        30,
        31,
        33,
        37,
        45,
        59,
        60,
        61,
        75,
        90,
        91,
        97,
        105,
        120,
        121,
        150,
        200,
    ]
    seconds = [0, 0, 3 * 3600, 23 * 3600]
    return [
        make_raw_line(
            choice(["", "a", "A", "é", "￮", "\U0001f600", *"12345"]),
            row_hash=f"stored-{index}",
            stockcode=choice(["", *"pqrs"]),
            invoicedate=(
                LATEST_TIMESTAMP
                - timedelta(choice(days_back), choice(seconds), choice([0, 0, 1]))
                if index
                else LATEST_TIMESTAMP
            ),
            customerid=choice([1, rng.randrange(-2, 40)]),
            quantity=choice([1, -3, 2_000_000_000]),
            revenue=Decimal(choice(["0", "0.01", "0.02", "5", "-3.33", "19.99"])),
        )
        for index in range(400)
    ]


def _generate_cell_rows(rng: random.Random) -> list[dict]:
    numbers = [None, "", " ", "12", "+3", "-0", "12.0", "12.5", "12.", ".5", "1e3"]
    numbers += ["\t4", "4\n", " 7 ", "１２", "1,5", "NaN"]
    numbers += [
        "0" * 60 + "5",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "9" * 50,
    ]
    numbers += [
        "0.0000005",
        "-0.0000005",
        "0.0000004" + "9" * 60,
        "999999999999.9999995",
        "1." + "0" * 50,
    ]
    timestamps = [
        None,
        "",
        "2024-03-10",
        "2024-03-10 02:30",
        " 2024-03-10T02:30:59 ",
        "2023-02-29",
        "2024-01-01 24:00",
    ]
    timestamps += [
        "2024-01-01 23:59:60",
        "2024-1-1",
        "2024",
        "2024-01-01 10:00:00.5",
        "2024-01-01T10:00Z",
        "0000-01-01",
    ]
    timestamps += ["1582-10-10", "9999-12-31 23:59:59", "2024-01-01\n", "epoch"]
    return [
        {"row_id": row_id, "invoiceno": " c1 ", "invoicedate": rng.choice(timestamps)}
        | {
            name: rng.choice(numbers)
            for name in ("quantity", "unitprice", "customerid")
        }
        for row_id in range(300)
    ]


def _generate_delivered_files(rng: random.Random) -> list[dict]:
    choice = rng.choice
    file_names = [
        "Shop.xlsx",
        "SHOP.xlsx",
        "shop.xlsx",
        "shop.XLSX",
        "a.b.csv",
        "plain",
        ".hidden",
        "_Ünï:*?.",
        "x" * 300,
    ]
    feeds = ["Main Desk", " main desk! ", "\tMAIN_DESK ", "!!"]
    timestamps = ["2024-12-01", "2024-12-01", "2024-12-02"]
    contents = [None, b"", b"A", b"A", b"\xff"]
    return [
        make_delivered_file(
            file_id,
            choice(file_names),
            choice(contents),
            choice(timestamps),
            choice(feeds),
        )
        for file_id in range(-3, 90)
    ]


def _events(rng: random.Random) -> list[dict]:
    choice = rng.choice
    timestamps = [None, LATEST_TIMESTAMP, LATEST_TIMESTAMP - timedelta(days=60)]
    events = [
        {
            "event_id": event_id,
            "load_id": rng.randrange(40),
            "feed_name": choice(["a", "A", "a ", f"rare-{event_id}"]),
            "status": choice(["running", "success", "success", "failed", "SUCCESS"]),
            "historical_hash": choice([None, str(event_id)]),
            "error_message": choice([None, "disk full"]),
            **{
                name: choice(timestamps)
                for name in ("event_at", "watermark_value", "boundary_date")
            },
            **{
                name: choice([None, event_id])
                for name in ("rows_in_stg", "rows_loaded_to_dwh", "rows_skipped_in_dwh")
            },
        }
        for event_id in rng.sample(range(120), 120)
    ]
    return events + events[:20]


def _generate_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    customers_per_run = {1: 40, 2: 40, 4: 1, 7: 8, 9: 30}
    run_customer_pairs = [
        (run_id, customer_id)
        for run_id, size in customers_per_run.items()
        for customer_id in rng.sample(range(45), size)
    ]
    probabilities = [
        0.0,
        -0.0,
        0.15,
        0.35,
        0.4,
        0.41,
        0.5,
        0.55,
        0.7,
        1.0,
        1.5,
        -0.1,
        NAN,
    ]
    scored_at = [
        None,
        *(
            LATEST_TIMESTAMP - timedelta(days=days_back)
            for days_back in (29, 30, 60, 90, 201)
        ),
    ]

    def generate_features() -> dict:
        values = {name: choice([None, 0, 1, 1, 2, 3, 10]) for name in MODEL_INPUTS}
        return values | {
            name: choice([None, Decimal("0.10"), Decimal("120.40")])
            for name in MODEL_INPUTS[:2]
        }

    return {
        "training_runs": [
            {
                "model_id": model_id,
                "model_name": "trees",
                "model_path": f"m{model_id}",
                "threshold": threshold,
                "roc_auc": auc,
            }
            for model_id, threshold, auc in [
                (9, NAN, NAN),
                (1, 0.5, 0.9),
                (3, 0.35, 0.7),
                (4, 1.5, 0.6999),
                (6, None, None),
            ]
        ],
        "model_baselines": [
            {
                "baseline_id": baseline_id,
                "model_id": choice([1, 3, 12]),
                "feature_name": choice([*MODEL_INPUTS, "AVG_ORDER_30"]),
            }
            | {
                f"{name}_value": choice(
                    [None, NAN, float("inf"), 0.0, -1e-9, 2.0, 3.0, 100.0]
                )
                for name in STATISTICS
            }
            for baseline_id in range(30)
        ],
        "scoring_runs": [
            {"run_id": run_id, "model_id": model_id}
            for run_id, model_id in [(1, 1), (2, 3), (4, 1), (5, 8), (7, 4)]
        ],
        "customer_scores": [
            {
                "customerid": customer_id,
                "run_id": run_id,
                "model_id": choice([1, 1, 3, 4, 6, 8, 9]),
            }
            | {"probability": choice(probabilities), "scored_at": choice(scored_at)}
            for run_id, customer_id in run_customer_pairs
        ],
        "archived_features": [
            {
                "customerid": customer_id,
                "run_id": run_id,
                "target": choice([0, 0, 1, 1, 2, None]),
            }
            | generate_features()
            for run_id, customer_id in run_customer_pairs[3:]
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    days_by_batch = {
        1: (60, 61, 90, 200),
        2: (59, 60, 200),
        5: (30, 31, 60),
        6: (0, 1, 30, 90),
    }
    tables = {
        "raw_orders": [
            generate_raw_line(rng, days) | {"batch_no": batch}
            for batch, days in days_by_batch.items()
            for _ in range(120)
        ],
        "revised_orders": [
            generate_raw_line(rng) | {"revision_no": rng.choice([2, 3, 8])}
            for _ in range(9)
        ],
        "orders_clean": _generate_warehouse_lines(rng),
        "sheet_rows": _generate_cell_rows(rng),
        "source_files": _generate_delivered_files(rng),
        "load_run_events": _events(rng),
        **_generate_model_tables(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)

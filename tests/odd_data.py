"""Generate random low-cardinality source tables with duplicate IDs, timestamp ties and nulls in any column.

All names, contact details, remarks and corrupted lines are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from packhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    EVENTS,
    INVENTORY,
    ORDERS,
    Entity,
)
from tests.support import Source, at, to_csv_lines, csv_line, day

# Includes one load before the initial versions take effect, two on the same day, and one exactly at a consumer's watermark.
LOAD_TIMES = [
    at(text)
    for text in (
        "06-20 08:00",
        "07-06 02:00",
        "07-15 00:00",
        "07-18 02:00",
        "07-18 14:35",
    )
]

_EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
_CUSTOMER_IDS = [*range(1, 25), *_EXTREME_IDS]
_EMPLOYEE_IDS = [*range(1, 30), *_EXTREME_IDS]
_ORDER_IDS = [*range(1, 70), *_EXTREME_IDS]
_DAYS = [
    date(2023, 12, 30),
    *map(day, ("03-09", "03-10", "03-11", "05-02", "06-30", "07-06", "07-18")),
]

# Covers midnight boundaries, a daylight saving gap, the Unix epoch, and large clock skew.
_BASE_TIMESTAMPS = [
    at("03-10 00:00"),
    at("03-10 02:00"),
    at("03-11 00:00"),
    at("05-03 09:00"),
    at("07-01 00:00"),
]
_BASE_TIMESTAMPS += [
    at("07-06 02:00"),
    at("07-18 00:00"),
    datetime(1970, 1, 1),
    datetime(2025, 11, 2, 1),
]
_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -0.5, 0.000001, 1800, 3600.25, -7200)
]
_TIMESTAMPS = [base + offset for base in _BASE_TIMESTAMPS for offset in _OFFSETS]

_COLUMN_VALUES = {
    CUSTOMERS: [
        _CUSTOMER_IDS,
        ["Ann", ' "Ann" ', "Änn", "商店", "\U0001f4e6", "～", "", "  "],
        [
            *(f"p{i}@mail.example" for i in range(150)),
            " P1@Mail.example ",
            "É@x.example",
            "é@x.example",
            "",
        ],
        [*(f"555-{i}" for i in range(150)), "(555) 1", "n/a", "٥٥٥", ""],
        ["Northtown", "northtown", "Southtown", ""],
        ["AP", "AP", "ap", "AP ", "ZN"],
        ["consumer", "Consumer", "premium", ""],
        _DAYS,
    ],
    EMPLOYEES: [
        _EMPLOYEE_IDS,
        ["Bo", "Zed", ""],
        ["picker", "picker", "Picker", "packer", ""],
        [at("03-10 01:59"), at("03-10 02:00"), at("03-10 08:00")],
        [at("03-10 02:00"), at("03-10 08:59"), at("03-10 10:01"), at("03-10 16:00")],
        ["HUB-1", "HUB-1", "HUB-2", ""],
        _DAYS,
        ["active", "inactive"],
    ],
    INVENTORY: [
        [*range(1, 40), *_EXTREME_IDS],
        [*(f"SKU-{i}" for i in range(6)), ""],
        ["kettle", "jar"],
        ["home", "home ", ""],
        [-3, 0, 5, 10, 30, 30, 2**31 - 1],
        [-(2**31), -3, 0, 0, 5, 11],
        [0, 10, 10, 2**31 - 1],
        _DAYS,
        ["WH-1", "WH-2", "WH-10", "wh-1", ""],
    ],
    ORDERS: [
        _ORDER_IDS,
        [*_CUSTOMER_IDS, 1, 1, 1, 1, 999],
        [*_DAYS, *_DAYS[:3]],
        [*_DAYS[2:], day("07-01"), date(2099, 12, 31)],
        [
            Decimal(text)
            for text in (
                "-0.01",
                "0.00",
                "0.01",
                "19.99",
                "19.99",
                "250.00",
                "99999999.99",
            )
        ],
        [0, 1, 1, 1, 2, 7, 2**62],
        ["web", "WEB", "app", ""],
        [0, 1, 9],
        ["created", "shipped", "cancelled", ""],
    ],
    EVENTS: [
        [*range(1, 300), *_EXTREME_IDS],
        [*_ORDER_IDS, *[1] * 20, 999],
        [*_EMPLOYEE_IDS, *[1] * 12, 999],
        [*["pick", "pack", "qc", "ship"] * 5, "pick", "PICK", "qc ", "hold"],
        _TIMESTAMPS,
        [
            "ok",
            "",
            "FAIL - seal broken",
            "no failure found",
            "f a i l",
            "ＦＡＩＬ",
            "x" * 5000 + " Failed",
        ],
    ],
}

_ROW_COUNTS = {CUSTOMERS: 50, EMPLOYEES: 70, INVENTORY: 60, ORDERS: 160, EVENTS: 900}


def _record(entity: Entity, rng: Random) -> dict:
    sampled_values = (
        None if rng.random() < 0.06 else rng.choice(values)
        for values in _COLUMN_VALUES[entity]
    )
    return dict(zip(entity.columns, sampled_values, strict=True))


def generate_edge_case_records(
    entity: Entity, n_records: int, rng: Random
) -> list[dict]:
    """Return ``n_records`` random records plus some exact duplicates, shuffled."""
    records = [_record(entity, rng) for _ in range(n_records)]
    records += rng.choices(records, k=n_records // 5)
    rng.shuffle(records)
    return records


def generate_edge_case_changes(
    entity: Entity, n_records: int, rng: Random
) -> list[dict]:
    """Generate change records whose change IDs don't follow load order. Each entity skips one load."""
    load_times = rng.sample(LOAD_TIMES, len(LOAD_TIMES) - 1)
    records = generate_edge_case_records(entity, n_records, rng)
    return [
        {"change_id": index - 5, "loaded_at": rng.choice(load_times)} | record
        for index, record in enumerate(records)
    ]


def _corrupt_line(line: str, rng: Random) -> str:
    fields = line.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(
        ["tbd", "9" * 30, "2024-02-30", "12x", "a,b"]
    )
    return rng.choice([",".join(fields), ",".join(fields), ",".join(fields[:3]), " "])


def generate_edge_case_files(rng: Random) -> dict[str, list[str]]:
    """Generate CSV files for each entity and load type: two well-formed, one with corrupted lines and one header-only."""

    def generate_lines(entity: Entity, n_records: int) -> list[str]:
        return [
            csv_line(
                {
                    name: v.replace(microsecond=0) if isinstance(v, datetime) else v
                    for name, v in record.items()
                }
            )
            for record in generate_edge_case_records(entity, n_records, rng)
        ]

    files = {
        "docks_master_0000.csv": ["dock_id", "1"],
        "Orders_master_0000.csv": to_csv_lines(ORDERS, "junk"),
    }
    for entity in ENTITIES:
        for load_type in ("master", "inc"):
            prefix = f"{entity.name}_{load_type}"
            row_count = _ROW_COUNTS[entity] // 3
            corrupted = [
                _corrupt_line(line, rng) for line in generate_lines(entity, 10)
            ]
            files[f"{prefix}_0000.csv"] = to_csv_lines(
                entity, *generate_lines(entity, row_count), ""
            )
            files[f"{prefix} 1+1%.csv"] = [
                rng.choice(["", "OTHER,NAMES"]),
                "",
                *generate_lines(entity, row_count),
            ]
            files[f"{prefix}_0002.csv"] = to_csv_lines(
                entity,
                *generate_lines(entity, 5),
                *to_csv_lines(entity),
                *corrupted * 2,
            )
            files[f"{prefix}_0003.csv"] = to_csv_lines(entity)
    return files


def write_edge_case_source(path: Path, seed: int = 0) -> Source:
    rng, source = Random(seed), Source(path)
    for entity in ENTITIES:
        source.add_raw(
            entity, generate_edge_case_records(entity, _ROW_COUNTS[entity], rng)
        )
        source.add_changes(
            entity, generate_edge_case_changes(entity, _ROW_COUNTS[entity], rng)
        )
    source.add_files(generate_edge_case_files(rng))
    return source

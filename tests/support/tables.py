"""Builders for small test input tables. All data is synthetic, including the malformed lines."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.sources.tables import SCHEMAS
from tests.support.sequential import Example

NAN, INF = math.nan, math.inf
INVALID_NUMBERS = (None, NAN, INF, -INF)
#: The edge-case tables start just before the Unix epoch to cover both negative and positive timestamps.
START = datetime(1969, 12, 27, tzinfo=UTC)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

CSV_LINES = (
    *(
        "1,2,3",
        " 1.5 ,-2.,+.5 ",
        "1e3,2E-2,-0.0",
        "007,1e-999,1.7976931348623157e308",
        "0." + "1" * 5000 + ",2,3",
    ),
    *(
        None,
        "",
        "   ",
        "\t",
        "v1,v2,w",
        " V1 , v2,W ",
        "v1,v2,w,",
        "v1,v2,w\n",
        "v1;v2;w",
        "1,2",
        "1,2,3,4",
        ",,",
    ),
    *(
        "1,2,",
        "1,2,3\n",
        "1,\t2,3",
        "1,2,1e999",
        "NaN,1,2",
        "Infinity,1,2",
        "0x10,1,2",
        "1d,2f,3",
        ".,1,2",
    ),
    *(
        "1e,2,3",
        "1.2.3,1,2",
        "--1,2,3",
        "−1,2,3",
        '"1","2","3"',
        "1 2,3,4",
        "١,2,3",
        "1_0,2,3",
        "x" * 20_000,
    ),
)
_FEATURES_JSON = json.dumps(list(range(12)))
_VALID_JSON = f'{{"features": {_FEATURES_JSON}, "label": 1.5}}'
JSON_LINES = (
    *(
        _VALID_JSON,
        f" \t{_VALID_JSON}\r\n",
        f'{{"note":"ü 再","label":-0,"more":{{"a":1,"a":2}},"features":{_FEATURES_JSON}}}',
    ),
    *(
        None,
        "",
        "  ",
        "\t",
        "null",
        "[]",
        "12",
        f"[{_VALID_JSON}]",
        _VALID_JSON[:-1],
        _VALID_JSON + " x",
        _VALID_JSON * 2,
    ),
    *(
        _VALID_JSON.replace('"', "'"),
        _VALID_JSON.replace("}", ",}"),
        _VALID_JSON + "]",
        "﻿" + _VALID_JSON,
        "{}",
    ),
    *(_VALID_JSON.replace("features", name) for name in ("Features", "f\\u0065atures")),
    *(
        _VALID_JSON.replace("11]", end)
        for end in ("null]", '"11"]', "true]", "1e999]", "[11]]", "11, 12]", "NaN]")
    ),
    *(
        _VALID_JSON.replace("1.5", label)
        for label in ("null", '"1.5"', '"NaN"', "true", "-1e999", "Infinity", "01")
    ),
    *(
        _VALID_JSON.replace("1.5", label)
        for label in ("1.", "+1", "1" + "0" * 40, "1" + "0" * 5000, "2E+2", "[1]")
    ),
    *(
        _VALID_JSON.replace("1.5", label)
        for label in ('"x", "label": 2', '2, "label": null', '2, "features": []')
    ),
    *(
        _VALID_JSON.replace("1.5", label)
        for label in ('1, "note": "a\tb"', '1, "note": "\\x"', '1, "note": NaN')
    ),
    "[" * 20_000,
)
RUN_SETTINGS = (
    *(
        ("batch", 1e-6, None, None, None),
        (" MiniBatch ", 5e-7, 0.0, 2, 7),
        ("minibatch", 5e-7, None, 2, 2**31 - 1),
    ),
    *(
        ("SGD", 1e-7, None, 1, 3),
        ("sgd", 1e-7, None, 1, 3),
        ("sgd", 2e-7, 0.5, 2, 5_000),
        ("sgd", 0.01, None, 2, 4),
    ),
    *(
        ("momentum", 5e-8, 0.5, 2, 1),
        ("momentum", 1e-7, None, None, 12),
        ("batch", 1.0, None, 200, 1),
    ),
    *(
        ("normalized", 0.004, None, 1, 5),
        ("Normalized", 1e15, None, 2, 50),
        (None, 1e-7, None, 1, 1),
    ),
    *(
        ("\tsgd", 1e-7, None, 1, 1),
        ("adagrad", 1e-7, None, 1, 1),
        ("sgd", 1e-7, None, 0, 1),
    ),
    ("batch", 1e-7, 0.5, 1, -1),
    *(("sgd", rate, None, 1, 1) for rate in (*INVALID_NUMBERS, 0.0, -1e-7)),
    *(("batch", 1e-7, momentum, 1, 1) for momentum in (NAN, 1.0, -0.1)),
)


def are_finite(*numbers) -> bool:
    return all(number is not None and math.isfinite(number) for number in numbers)


def is_finite_vector(vector, length: int) -> bool:
    return vector is not None and len(vector) == length and are_finite(*vector)


class Tables:
    """Read the Parquet tables in a data directory without Spark."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    @cached_property
    def observations(self) -> list[Example]:
        """Observations deduplicated by row ID, including invalid ones."""
        rows_by_id = {row["row_id"]: row for row in self["observations"]}
        return [
            Example(row_id, [row["v1"], row["v2"]], row["w"], row)
            for row_id, row in rows_by_id.items()
        ]

    @cached_property
    def flat(self) -> list[Example]:
        return [e for e in self.observations if are_finite(*e.x, e.y)]

    @cached_property
    def vectors(self) -> list[Example]:
        return self._usable("examples", 12)

    @cached_property
    def wide(self) -> list[Example]:
        return self._usable("wide_examples", 512)

    def _usable(self, name: str, width: int) -> list[Example]:
        examples = (
            Example(row["row_id"], row["features"], row["label"]) for row in self[name]
        )
        return [e for e in examples if is_finite_vector(e.x, width) and are_finite(e.y)]


def write_file(path: Path, name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(
    folder: Path, tables: dict[str, list[tuple]], files: int = 1
) -> Tables:
    for name in SCHEMAS:
        for part in range(files):
            write_file(
                folder / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::files],
            )
    return Tables(folder)


def add_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, -3)]


def empty() -> dict[str, list[tuple]]:
    """Build a dataset in which every table except ``run_settings`` is empty."""
    return {"run_settings": add_row_ids(RUN_SETTINGS)}


def minimal() -> dict[str, list[tuple]]:
    """Build tables with one valid row each, duplicated where allowed, plus some invalid rows."""
    valid_row = (-7, 5, 120.0, 80.0, 310.0, START, START + HOUR)
    invalid_rows = [
        (20, 5, 100.0, 90.0, None, None, START),
        (3, None, NAN, 1.0, 2.0, START, START),
    ]
    return {
        "observations": [valid_row, valid_row, *invalid_rows],
        "label_updates": [(1, -7, None, START + 2 * HOUR)],
        "examples": [
            (13, [float(i) for i in range(12)], 4.0),
            (14, [1.0] * 12, None),
            (15, None, 1.0),
        ],
        "wide_examples": [(1, [float(i % 3) for i in range(512)], 9.0), (2, [], 1.0)],
        "lineitem": [(1, 10.0, 20_000.0), (2, None, 5.0)],
    }


def awkward() -> dict[str, list[tuple]]:
    """Build tables with extreme IDs, a missing block, block and source skew, duplicates, ties and invalid numbers."""
    rng = random.Random(7)
    observations = _make_observations(rng)
    tables = {
        "observations": observations
        + rng.sample(observations, 60)
        + [observations[5]] * 400,
        "label_updates": _make_label_updates(rng, observations),
        "start_weights": _make_start_weights(rng, observations),
        "examples": _make_examples(rng, 12, 700, spread=60.0),
        "wide_examples": _make_examples(rng, 512, 40, spread=15.0),
        "vector_pairs": _make_vector_pairs(),
        "flat_lines": add_row_ids(("upload.csv", text) for text in CSV_LINES * 2),
        "vector_lines": add_row_ids(("upload.jsonl", text) for text in JSON_LINES * 2),
        "run_settings": add_row_ids(RUN_SETTINGS),
        "lineitem": _make_order_lines(rng) * 2,
        "embeddings": [(1, [0.5, None, NAN], 3), (2, None, None), (3, [], 0)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _ids(rng: random.Random, count: int) -> list[int]:
    ids = {-(2**63), 2**63 - 1, 0, -1}
    while len(ids) < count:
        prefix = (
            rng.randrange(-500, 500)
            if rng.random() < 0.7
            else rng.randrange(-(10**17), 10**17)
        )
        ids.add(10 * prefix + rng.choice([0, 0, 1, 2, 3, 3, 3, 3, 3, 5, 6, 7, 8, 9]))
    return rng.sample(sorted(ids), count)


def _maybe_corrupt(
    rng: random.Random, value: float, share: float = 0.03
) -> float | None:
    return rng.choice(INVALID_NUMBERS) if rng.random() < share else value


def _make_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for i, row_id in enumerate(_ids(rng, 1_600)):
        source = rng.choice(
            [
                2**40,
                2**40,
                2**40,
                rng.randrange(-5, 5),
                rng.randrange(100),
                None,
                1_000,
                1_001,
            ]
        )
        v1 = rng.uniform(50, 400)
        v2 = v1 if source == 1_000 else 0.8 * v1 + rng.gauss(0, 30)
        label = (
            77.7
            if source == 1_001
            else (1.2 + (source or 0) % 7 / 10) * v1 + 0.9 * v2 + rng.gauss(0, 20)
        )
        clean_values = [0.0, -0.0, label] if i % 97 == 96 else [v1, v2, label]
        observed_at = (
            START
            + rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 20, 21]) * 24 * HOUR
            + rng.randrange(48) * HOUR / 2
        )
        delay = rng.choice(
            [
                0 * HOUR,
                0 * HOUR,
                HOUR,
                HOUR + MICROSECOND,
                -30 * HOUR,
                50 * HOUR,
                200 * HOUR,
            ]
        )
        values = (
            clean_values
            if i < 10
            else [_maybe_corrupt(rng, value) for value in clean_values]
        )
        rows.append(
            (
                row_id,
                source,
                *values,
                None if i % 41 == 40 else observed_at,
                observed_at + delay,
            )
        )
    return rows


def _make_label_updates(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    delays = [
        -HOUR - MICROSECOND,
        -HOUR,
        0 * HOUR,
        5 * HOUR,
        72 * HOUR,
        72 * HOUR + MICROSECOND,
        400 * HOUR,
    ]
    updates = []
    for update_id in _ids(rng, 400):
        row_id, *_, arrived_at = rng.choice(
            [observations[3], rng.choice(observations), rng.choice(observations)]
        )
        has_match = rng.random() < 0.95
        label = _maybe_corrupt(rng, rng.uniform(100, 900), share=0.15)
        updates.append(
            (
                update_id,
                row_id if has_match else 44,
                label,
                arrived_at + rng.choice(delays),
            )
        )
    return updates + updates[:30]


def _make_start_weights(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    def make_vector(max_value: float) -> list | None:
        valid = [rng.uniform(0, max_value), rng.uniform(0, max_value)]
        return rng.choice(
            [valid] * 8
            + [None, [], valid[:1], valid * 2, [valid[0], rng.choice(INVALID_NUMBERS)]]
        )

    timestamps = [row[5] for row in observations[:60] if row[5]]
    return [
        (
            state_id,
            rng.choice([2**40, rng.randrange(-5, 150)]),
            rng.choice(timestamps),
            make_vector(2.0),
            make_vector(0.01),
        )
        for state_id in _ids(rng, 300)
    ]


def _make_examples(
    rng: random.Random, width: int, count: int, spread: float
) -> list[tuple]:
    """Generate rank-deficient examples: the second feature is constant, the third zero, the fourth twice the first."""
    true_weights = [rng.uniform(-1, 1) for _ in range(width)]
    rows = []
    for row_id in _ids(rng, count):
        x = [rng.gauss(spread / 3, spread) for _ in range(width)]
        x[1:4] = 33.3, 0.0, 2 * x[0]
        label = sum(a * b for a, b in zip(x, true_weights)) + rng.gauss(20, 30)
        invalid = [
            None,
            [],
            x[:-1],
            [*x, None],
            [*x[:-1], rng.choice(INVALID_NUMBERS)],
            [-INF, *x[1:]],
        ]
        rows.append(
            (
                row_id,
                rng.choice(invalid) if rng.random() < 0.1 else x,
                _maybe_corrupt(rng, label, 0.08),
            )
        )
    return rows + [(1_000_005 + 10 * i, *rows[i][1:]) for i in range(5)]


def _make_order_lines(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.randrange(40),
            _maybe_corrupt(rng, rng.uniform(1, 50)),
            rng.uniform(1e3, 9e4),
        )
        for _ in range(150)
    ]


def _make_vector_pairs() -> list[tuple]:
    vectors = [
        None,
        [],
        [1.5],
        [1.0, 2.0],
        [None, 3.0],
        [NAN, -0.0],
        [INF, 1e308],
        [-INF, 1e-320],
        [0.1] * 3_000,
    ]
    factors = [2.5, 0.0, *INVALID_NUMBERS, -1e300]
    return add_row_ids(
        (*pair, factor)
        for pair, factor in zip(product(vectors, repeat=2), cycle(factors))
    )

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from slopewise.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from slopewise.llm.templates import LITERAL, NAME, NUMBER, UNIT, Canonicalizer
from slopewise.plans.execution import create_small_df
from tests.llm.corpora import (
    awkward,
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_tuples,
)

# These questions are synthetic test data.
RIDE_TEMPLATE = "{} rides {} {} to the market while {} walks {} {} to the lake. How much farther does {} travel than {} in total?"
BENCHMARK_ITEMS = [
    (1, RIDE_TEMPLATE.format("Tom", 12, "km", "Anna", 3.5, "km", "Tom", "Anna")),
    (
        2,
        "Which gas do green plants take in from the air when the sun is shining on their leaves?",
    ),
    (3, "name the longest river on earth"),
    (4, "Yes or no?"),
    (5, "1 1 2 3 5 8 13 21 34 55"),
    (6, "Wie groß ist die Fläche eines Kreises, dessen Durchmesser bekannt ist?"),
    (7, None),
    (8, ""),
    (None, "an item that has lost its number but none of its many words"),
]

#: Maps each case name to (passage, expected ``item_id``, expected ``reparameterized`` flag).
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], 1, False),
    "other values": (
        RIDE_TEMPLATE.format(
            "Zoë", "1,200", "miles", "Ravi", "seven", "miles", "Zoë", "Ravi"
        ),
        1,
        True,
    ),
    "swapped names": (
        RIDE_TEMPLATE.format("Anna", 12, "km", "Tom", 3.5, "km", "Anna", "Tom"),
        1,
        True,
    ),
    "names do not recur": (
        RIDE_TEMPLATE.format("Zoë", 5, "miles", "Ravi", 7, "miles", "Kim", "Lee"),
        None,
        None,
    ),
    "two names become one": (
        RIDE_TEMPLATE.format("Zoë", 5, "miles", "Zoë", 7, "miles", "Zoë", "Zoë"),
        None,
        None,
    ),
    "units do not recur": (
        RIDE_TEMPLATE.format("Zoë", 5, "miles", "Ravi", 7, "hours", "Zoë", "Ravi"),
        None,
        None,
    ),
    "verbatim but for the end": (
        RIDE_TEMPLATE.format("Tom", 12, "km", "Anna", 3.5, "km", "Kim", "Lee"),
        1,
        False,
    ),
    "lower case": (BENCHMARK_ITEMS[0][1].lower(), 1, False),
    "upper case": (BENCHMARK_ITEMS[5][1].upper(), 6, False),
    "other spacing and quotes": (
        "“" + BENCHMARK_ITEMS[1][1].replace(" ", " \n") + "”",
        2,
        False,
    ),
    "most of an item": (
        "green plants take in from the air when the sun is shining",
        2,
        False,
    ),
    "a phrase of an item": ("from the air when the sun is shining", None, None),
    "short item": ("Name the longest river on Earth!", 3, False),
    "too short an item": (BENCHMARK_ITEMS[3][1], None, None),
    "the same numbers": (BENCHMARK_ITEMS[4][1], 5, False),
    "any numbers": ("9 9 7 6 5 4 3 2 1 0", None, None),
}


@pytest.fixture(scope="module")
def items(spark):
    with_duplicates = create_small_df(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:2], "item_id long, text string"
    )
    return with_duplicates.selectExpr("*", "1 as doc_id", "2 as owner")


@pytest.fixture(scope="module")
def flags(spark, items):
    rng = random.Random(8)
    documents = [
        (doc_id, f"{generate_prose(rng, 300)} {case[0]} {generate_prose(rng, 5)}")
        for doc_id, case in enumerate(CASES.values())
    ]
    return dict(
        zip(
            CASES,
            sorted(
                flag_contamination(
                    create_documents_df(spark, documents), items
                ).collect()
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_injected_passages_get_expected_flags(flags, case):
    row, (_, item_id, reparameterized) = flags[case], CASES[case]
    assert (row.item_id, row.reparameterized) == (item_id, reparameterized)
    assert row.contaminated == row.n_items == (item_id is not None)


def test_detects_reparameterized_items_with_few_literal_tokens(spark):
    # These questions are synthetic test data.
    mean_template = "take the mean of {} and then subtract it from {}"
    crate_template = "a crate of {} apples is shared out among the children of the village in heaps of {}"
    questions = [
        "Convert 5 km, 300 m and 20 cm to meters",
        mean_template.format(list(range(30)), list(range(40, 52))),
        "Multiply 12 * 13 * 14 * 15",
        "Who is Ada May King?",
        crate_template.format(50, "2 2 2 2 2 2 2 2"),
    ]
    passages = {
        "Convert 7 km, 450 m and 35 cm to meters": 0,
        "Convert 7 km, 450 m or 35 cm to meters": None,
        "Size 7 km 450 m 8 kg 35 cm 9 meters": None,
        mean_template.format(list(range(100, 130)), list(range(200, 212))): 1,
        str(list(range(100, 200))): None,
        "Multiply 62 * 73 * 84 * 95": 2,
        "Table 62 73 84 95": None,
        "Where is New York City?": None,
        crate_template.format(60, "3 3 3 3 3 3 3 4"): 4,
    }
    items = create_small_df(
        spark, list(enumerate(questions)), "item_id long, text string"
    )
    docs = create_documents_df(
        spark,
        [
            (doc_id, f"so we ask: {passage} and go on")
            for doc_id, passage in enumerate(passages)
        ],
    )
    rows = sorted(flag_contamination(docs, items).collect())
    assert [row.item_id for row in rows] == list(passages.values())
    assert all(
        row.reparameterized and (row.coverage == 1) == (row.item_id != 4)
        for row in rows
        if row.contaminated
    )


def test_canonicalizer_classifies_tokens():
    tokens = Canonicalizer().tokens(
        pa.array(["", "Ann paid $1,250.50 for two 5kg bags—東京"])
    )
    assert tokens.bounds.tolist() == [0, 0, 11]
    assert tokens.kinds.tolist() == [
        NAME,
        LITERAL,
        UNIT,
        NUMBER,
        LITERAL,
        NUMBER,
        NUMBER,
        UNIT,
        *[LITERAL] * 3,
    ]


def test_drops_contaminated_documents_and_keeps_edge_cases(spark, items):
    partial_matches = [
        (30, "Which gas do green plants take in"),
        (31, "from the air when the sun is"),
    ]
    two_item_text = f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[-1][1]}"
    docs = create_documents_df(
        spark,
        [
            *awkward(),
            *partial_matches,
            (9, two_item_text),
            (9, two_item_text),
            (None, BENCHMARK_ITEMS[0][1]),
        ],
    )
    clean = drop_contaminated(docs, items)
    assert clean.dtypes == docs.dtypes
    assert collect_tuples(clean, "doc_id", "text") == sort_rows(
        awkward() + partial_matches
    )
    matches = collect_tuples(
        find_benchmark_matches(docs, items), "doc_id", "item_id", "coverage"
    )
    assert matches == sort_rows([(9, 2, 1.0), (9, None, 1.0), (None, 1, 1.0)])


def test_empty_tables(spark, items):
    assert flag_contamination(create_documents_df(spark, []), items).collect() == []
    flagged = flag_contamination(create_documents_df(spark, awkward()), items.limit(0))
    assert collect_tuples(flagged, "doc_id", "contaminated") == sort_rows(
        (doc_id, False) for doc_id, _ in awkward()
    )

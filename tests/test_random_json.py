"""Fuzz the JSON expressions against Python's parser with synthetic and deliberately corrupted documents.

Strings are built from JSON punctuation, since those characters can break regex-based parsing.
"""

import json
import random

import pytest

from shopmill.functions.json_text import is_json_object
from shopmill.plans.documents import load, queries
from tests.support import plain_json as plain
from tests.support.compare import assert_rows
from tests.support.tables import write_tables

FIELD_NAMES = [
    "_id",
    "ip",
    "option",
    "cart_products",
    "amount",
    "price",
    "$oid",
    "$date",
    "",
    "{",
    'a"',
]
TEXT_FRAGMENTS = [*'"\\{}[]:, =a1', "true", '":"', "2024-01-05T10:00:00Z"]


def random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))


def random_object(rng, depth):
    names = rng.sample(FIELD_NAMES, rng.randrange(5))
    return {name: random_value(rng, depth - 1) for name in names}


def random_value(rng, depth):
    match rng.randrange(5 if depth > 0 else 2):
        case 0:
            return random_text(rng)
        case 1:
            return rng.choice([None, True, 7, -(10**25), 2.5, ""])
        case 2:
            return random_object(rng, depth)
        case 3:
            return json.dumps(random_object(rng, depth))
    return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]


def random_line(rng):
    separators = rng.choice([(",", ":"), (" , ", " : ")])
    text = json.dumps(random_object(rng, 4), separators=separators)
    offset = rng.randrange(len(text) + 1)
    corrupted = text[:offset] + random_text(rng) + text[offset + rng.randrange(2) :]
    return rng.choice([text, corrupted, text + random_text(rng)])


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory):
    rng = random.Random(5)
    lines = [(line_id, "dump", random_line(rng)) for line_id in range(20_000)]
    return write_tables(tmp_path_factory.mktemp("random"), event_documents=lines)


def test_json_object_detection_matches_python(spark, random_dir):
    documents = queries.read_dump(spark, random_dir).filter(is_json_object("line_text"))
    assert_rows(documents.select("line_id"), zip(plain.dumped_documents(random_dir)))


def test_typed_events_match_python(spark, random_dir):
    table = load.RawEventTable(
        load.classify_lines(queries.read_dump(spark, random_dir))
    )
    assert_rows(table.events, plain.typed_events(random_dir))


def test_empty_value_counts_match_python(spark, random_dir):
    expected = [
        (line_id, blank_count, blank_count + plain.count_values(document, []))
        for line_id, document in plain.dumped_documents(random_dir).items()
        for blank_count in [plain.count_values(document, "")]
    ]
    assert_rows(
        queries.blanks_to_empty_arrays(spark, random_dir).drop("document"), expected
    )

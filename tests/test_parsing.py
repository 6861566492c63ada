"""Edge cases of order line parsing."""

import pytest

from freightlanes.sources.ingest import ingest_order_lines
from freightlanes.schema import ORDER_LINES

GOOD = "la1\tlb1\t2\tfragile,cold\t50,70,20,10"

# Made-up lines for the test, some deliberately corrupted.
CASES = [
    (GOOD, True),
    ("", False),
    ("la1\tlb1\t2\tx", False),                             # four fields
    ("la1\tlb1\t2\t\t1,2,3,4\textra", False),              # six fields
    ("la1\tlb1\t-2\t\t1,2,3,4", False),                    # negative
    ("la1\tlb1\t2.5\t\t1,2,3,4", False),                   # decimal
    ("l a1\tlb1\t2\t\t1,2,3,4", False),                    # space in a code
    ("låa\tlb1\t2\t\t1,2,3,4", False),                     # accent
    ("la1\tlb1\t2\t\t", False),                            # empty packages
    ("la1\tlb1\t2\t\t1,2,3", False),                       # short package
    ("la1\tlb1\t2\t\t1,,3,4", False),                      # empty number
    ("la1\tlb1\t2\t\t1,2,3,4;", False),                    # trailing ;
    ("la1\tlb1\t2\t\t1,2,3,4\r", False),                   # carriage return
    ("la1\tlb1\t2\t\t1,2,3,99999999999999999999", False),  # over 64 bits
    ("la1\tlb1\t99999999999999999999\t\t1,2,3,4", False),  # duration over 64 bits
    ("la1\tlb1\t2\t\t1,2,3,4,5", True),                    # extra number ignored
    ("la1\tlb1\t2\t\t1,2,3,9223372036854775807", True),    # largest 64-bit value
    ("la1\tla1\t0\t\t0,0,0,0", True),
]


@pytest.fixture
def parsed(spark):
    import datetime

    t = datetime.datetime(2026, 3, 1)
    lines = spark.createDataFrame([("f", i, line, t) for i, (line, _) in enumerate(CASES)], ORDER_LINES)
    return ingest_order_lines(lines)


def test_good_and_bad_lines(parsed):
    accepted, quarantine = parsed
    good = {r.line_no for r in accepted.collect()}
    assert good == {i for i, (_, ok) in enumerate(CASES) if ok}
    bad = quarantine.collect()
    assert {r.line_no for r in bad} == {i for i, (_, ok) in enumerate(CASES) if not ok}
    assert {r.reason for r in bad} == {"malformed"}
    assert all(r.line == CASES[r.line_no][0] for r in bad)


def test_typed_values(parsed):
    accepted, _ = parsed
    rows = {r.line_no: r for r in accepted.collect()}
    first = rows[0]
    assert (first.origin, first.destination, first.duration) == ("la1", "lb1", 2)
    assert first.requirements == ["fragile", "cold"]
    assert [tuple(p) for p in first.packages] == [(50, 70, 20, 10)]
    extra = rows[15]
    assert extra.requirements == [] and [tuple(p) for p in extra.packages] == [(1, 2, 3, 4)]
    assert rows[16].packages[0].weight == 9223372036854775807

from helpers import feed

from keyflux.operators.ingest import parse_lines, parse_records, parse_rejects

# (line, id, key, reason); "\t" is a tab. Lines are made up for the test.
CASES = [
    ("[1, USA]", 1, "USA", None),
    ("1,USA", 1, "USA", None),
    ("[, 2, Germany]", 2, "Germany", None),
    ("[3, United States]", 3, "UnitedStates", None),
    ("[4, USA, x]", 4, "USA", None),
    ("[+5, usa]", 5, "usa", None),
    ("[-6, U[S]A]", -6, "USA", None),
    ("[007, USA]", 7, "USA", None),
    ("[8,,x]", 8, "", None),
    ("[9,\tUSA]", 9, "\tUSA", None),
    ("[2147483647, USA]", 2147483647, "USA", None),
    ("", None, None, "no_fields"),
    ("[]", None, None, "no_fields"),
    (",", None, None, "no_fields"),
    ("[1]", None, None, "no_key"),
    ("[1, ]", None, None, "no_key"),
    ("[1,,]", None, None, "no_key"),
    ("[,,1,USA]", None, None, "bad_id"),
    ("[x, USA]", None, None, "bad_id"),
    ("[1.0, USA]", None, None, "bad_id"),
    ("[\t1, USA]", None, None, "bad_id"),
    ("[2147483648, USA]", None, None, "id_overflow"),
    ("[-2147483648, A-B]", -2147483648, "A-B", None),
    ("[, 5]", None, None, "no_key"),
]


def test_parser_cases(spark):
    lines = feed(spark, [(i, c[0], 0, 1) for i, c in enumerate(CASES)])
    got = {r["line_id"]: r for r in parse_lines(lines).collect()}
    for i, (line, want_id, want_key, want_reason) in enumerate(CASES):
        row = got[i]
        assert row["reason"] == want_reason, line
        if want_reason is None:
            assert row["id"] == want_id, line
            assert row["key"] == want_key, line


def test_records_and_rejects_partition_the_input(spark):
    lines = feed(spark, [(i, c[0], 0, None) for i, c in enumerate(CASES)])
    records = parse_records(lines)
    rejects = parse_rejects(lines)
    assert records.count() + rejects.count() == len(CASES)
    assert {r["line_id"] for r in records.collect()}.isdisjoint({r["line_id"] for r in rejects.collect()})
    assert dict(records.dtypes)["id"] == "int"


def test_equivalent_spellings(spark):
    lines = feed(spark, [(1, "[1, USA]", 0, 1), (2, "1,USA", 0, 1), (3, "[, 1, U[S]A]", 0, 1)])
    assert {(r["id"], r["key"]) for r in parse_records(lines).collect()} == {(1, "USA")}


def test_fail_mode_stops_on_bad_line(spark):
    import pytest

    lines = feed(spark, [(1, "[1, USA]", 0, 1), (2, "[x, USA]", 0, 1)])
    with pytest.raises(Exception):
        parse_records(lines, on_error="fail").collect()

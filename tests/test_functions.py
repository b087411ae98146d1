"""Column functions on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions import decimal_text_to_long, iso_utc_instant, parse_emission_time, ratio_text
from kestrel.operators.features import feature_key


def test_ratio_text_rounds_half_away_from_zero(spark):
    pairs = [(1, 8, "0.13"), (201, 200, "1.01"), (1, 3, "0.33"), (2, 3, "0.67"), (0, 5, "0.00"),
             (5, 0, "0.00"), (3, 1, "3.00"), (-1, 8, "-0.13"), (-1, 1000, "-0.00"),
             (123456789012345, 7, "17636684144620.71"), (199, 200, "1.00"), (1, 200, "0.01")]
    df = spark.createDataFrame([(n, d) for n, d, _ in pairs], "n long, d long")
    got = [r[0] for r in df.select(ratio_text(F.col("n"), F.col("d"))).collect()]
    assert got == [e for _, _, e in pairs]


def test_ratio_text_matches_exact_fraction_rounding(spark):
    from fractions import Fraction
    import math

    pairs = [(n, d) for d in range(1, 41) for n in range(0, 120)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_text(F.col("n"), F.col("d"))).collect()]
    for (n, d), text in zip(pairs, got):
        hundredths = math.floor(Fraction(n, d) * 100 + Fraction(1, 2))
        assert text == f"{hundredths // 100}.{hundredths % 100:02d}", (n, d, text)


def test_dwell_text_to_long(spark):
    cases = [("12", 12), ("12.9", 12), ("-12.9", -12), ("x", 0), ("", 0), (None, 0),
             ("true", 0), ("1000.0", 1000), ("1.5E3", 1500), ("99999999999999999999999", 0),
             (" 12", 0)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(decimal_text_to_long(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_event_time_accepts_only_iso_utc(spark):
    cases = [
        ("2026-05-04T10:00:00Z", dt.datetime(2026, 5, 4, 10, 0, 0)),
        ("2026-05-04T10:00:00.5Z", dt.datetime(2026, 5, 4, 10, 0, 0, 500000)),
        ("2026-05-04T10:00:00.123456789Z", dt.datetime(2026, 5, 4, 10, 0, 0, 123000)),
        ("2026-05-04T10:00:00.999999Z", dt.datetime(2026, 5, 4, 10, 0, 0, 999000)),
        ("2026-05-04T10:00:00+00:00", None),
        ("2026-05-04T10:00:00", None),
        ("2026-05-04", None),
        ("1778927318790", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2026-02-30T10:00:00Z", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(iso_utc_instant(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_emission_time_reads_both_forms(spark):
    cases = [
        ("2026-05-04T11:00:31.123456Z", dt.datetime(2026, 5, 4, 11, 0, 31, 123456)),
        ("2026-05-04 11:00:31.123", dt.datetime(2026, 5, 4, 11, 0, 31, 123000)),
        ("2026-05-04 11:00:31", dt.datetime(2026, 5, 4, 11, 0, 31)),
        ("2026-05-04T11:00:31.123456789Z", dt.datetime(2026, 5, 4, 11, 0, 31, 123456)),
        ("2026-05-04T11:00:31+02:00", None),
        ("yesterday", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_emission_time(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_feature_keys_do_not_collide(spark):
    triples = [("user", "a_b", "c"), ("user", "a", "b_c"), ("user", "a|b", "c"), ("user", "a", "b|c"),
               ("user", "x", None), ("user", "x", "null"), ("content", "a_b", "c")]
    df = spark.createDataFrame(triples, "t string, e string, f string")
    keys = [r[0] for r in df.select(feature_key(F.col("t"), F.col("e"), F.col("f"))).collect()]
    assert len(set(keys)) == len(keys)


def test_only_one_strict_json_object_counts(spark):
    from kestrel.functions import json_fields as jf

    good = ['{"a": 1}', ' {"a": "x"} ', "{}"]
    bad = ['{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':1}", '{"a":NaN}', "[]", None, "", "{bad"]
    frame = spark.createDataFrame([(x,) for x in good + bad], "payload string")
    parsed = jf.parse_json_fields(F.col("payload"), ["a"])
    got = [r[0] for r in frame.select(F.coalesce(jf.is_json_object(F.col("payload"), parsed), F.lit(False))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_numbers_are_cut_and_times_end_with_their_zone(spark):
    from kestrel.functions import json_fields as jf

    frame = spark.createDataFrame([("12.9999999999", "2026-05-04T00:00:00Z\n")], "n string, t string")
    assert tuple(frame.select(jf.decimal_text_to_long(F.col("n")), jf.iso_utc_instant(F.col("t"))).first()) == (12, None)

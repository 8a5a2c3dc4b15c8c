import datetime as dt

from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc


def test_hours_between_uses_whole_seconds(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z", "2024-01-01T01:30:00Z"),
                                ("2024-01-01T02:00:00Z", "2024-01-01T01:00:00Z"),
                                ("2024-01-01T00:00:00Z", None)], "a string, b string")
    out = df.select(fc.hours_between(F.col("a").cast("timestamp"), F.col("b").cast("timestamp")).alias("h")).collect()
    assert [r.h for r in out] == [1.5, -1.0, None]


def test_sla_outcome_order_of_rules(spark):
    as_of = fc.as_of_literal("2026-08-04T12:00:00Z")
    rows = [
        ("CANCELLED", "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z", None),
        ("RESOLVED", "2024-01-02T00:00:00Z", "2024-01-02T00:00:00Z", True),
        ("RESOLVED", "2024-01-03T00:00:00Z", "2024-01-02T00:00:00Z", False),
        ("OPEN", None, "2024-01-02T00:00:00Z", False),
        ("OPEN", None, "2027-01-02T00:00:00Z", None),
        ("OPEN", None, None, None),
    ]
    df = spark.createDataFrame(rows, "s string, done string, due string, want boolean")
    out = df.select(fc.sla_outcome("s", F.col("done").cast("timestamp"), F.col("due").cast("timestamp"), as_of)
                    .alias("got"), "want").collect()
    assert [r.got for r in out] == [r.want for r in out]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    import hashlib
    df = spark.createDataFrame([("A-1", None)], "a string, b string")
    got = df.select(fc.surrogate_key("a", "b").alias("k")).first().k
    assert got == hashlib.md5(b"A-1||__null__").hexdigest()


def test_typed_values_need_the_declared_shape(spark):
    cases = [
        ("12", C.INTEGER, True), ("1.5", C.INTEGER, False), ("1_000", C.INTEGER, False),
        ("12.50", C.MONEY, True), ("12,50", C.MONEY, False), ("NaN", C.MONEY, False), ("€12.00", C.MONEY, False),
        ("2025-03-04", C.DATE, True), ("2025/03/04", C.DATE, False), ("2024", C.DATE, False),
        ("2025-03-04T10:00:00Z", C.TIMESTAMP, True), ("2025-03-04T10:00:00+00:00", C.TIMESTAMP, True),
        ("2025-03-04T10:00:00.250Z", C.TIMESTAMP, True), ("2025-03-04T10:00:00", C.TIMESTAMP, False),
    ]
    df = spark.createDataFrame([(v, t) for v, t, _ in cases], "v string, t string")
    got = [df.where(F.col("t") == t).where(F.col("v") == v).select(fc.is_valid_value("v", t).alias("ok")).first().ok
           for v, t, _ in cases]
    assert got == [ok for _, _, ok in cases]


def test_clean_text_strips_unicode_space_and_blanks(spark):
    df = spark.createDataFrame([("  low\t",), ("   ",), (None,)], "v string")
    out = [r.c for r in df.select(fc.clean_text("v", upper=True).alias("c")).collect()]
    assert out == ["LOW", None, None]


def test_parse_timestamp_is_utc(spark):
    df = spark.createDataFrame([("2025-03-04T10:00:00+02:00",)], "v string")
    got = df.select(fc.parse("v", C.TIMESTAMP).alias("t")).first().t
    assert got == dt.datetime(2025, 3, 4, 8, 0, 0)

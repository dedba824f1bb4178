"""Column expressions against plain Python on many generated values."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from vidpulse.functions import after_last, parse_int_strict, strip_ws


def _half_up(n: int, d: int, scale: int, times: int = 1) -> float | None:
    if d is None or d <= 0:
        return 0.0
    if n is None:
        return None
    return float(_exact(n * times, d, scale))


def _exact(num: int, den: int, scale: int) -> Decimal:
    sign = -1 if num < 0 else 1
    q, r = divmod(abs(num) * 10 ** scale, den)
    if 2 * r >= den:
        q += 1
    return Decimal(sign * q).scaleb(-scale)


def test_strip_and_last_token_match_python(spark):
    samples = [" a ", "\ta\t", "\n a b \r\n", " x ", "", "   ", "a=b=UU1", "https://x/?list=UU2 ",
               "no-equals", "="]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select("s", strip_ws(F.col("s")).alias("t"), after_last(strip_ws(F.col("s"))).alias("k")).collect()
    for row in got:
        assert row["t"] == row["s"].strip(), row
        assert row["k"] == row["s"].strip().rsplit("=", 1)[-1], row


def test_strict_integer_parsing(spark):
    samples = {"12": 12, "+7": 7, "-3": -3, "": None, "12.3K": None, "1,234": None, "N/A": None,
               " 5": None, "9223372036854775807": 9223372036854775807, "9223372036854775808": None}
    df = spark.createDataFrame([(k,) for k in samples], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_int_strict(F.col("s")).alias("v")).collect()}
    assert got == samples


def test_whole_days_and_iso_parsing_match_python(spark):
    from datetime import datetime, timedelta, timezone

    from vidpulse.functions import iso_utc, parse_iso_ts, whole_days_between

    rng = random.Random(5)
    base = datetime(2025, 12, 1, tzinfo=timezone.utc)
    starts = [base - timedelta(seconds=rng.randint(-10 ** 7, 10 ** 9)) for _ in range(300)]
    starts += [base - timedelta(hours=2), base + timedelta(hours=36), base - timedelta(days=1),
               base - timedelta(days=1, microseconds=-1)]
    texts = [s.isoformat() for s in starts] + [s.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat()
                                               for s in starts[:50]]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = df.select("t", parse_iso_ts(F.col("t")).alias("ts"))
    rows = parsed.select("t", "ts", whole_days_between(F.col("ts"), F.lit(base)).alias("days"),
                         iso_utc(F.col("ts")).alias("back")).collect()
    for r in rows:
        want = datetime.fromisoformat(r["t"])
        assert r["ts"].replace(tzinfo=timezone.utc) == want
        seconds = (base - want).total_seconds()
        assert r["days"] == int(seconds / 86400), r
        assert datetime.fromisoformat(r["back"].replace("Z", "+00:00")) == want
    bad = spark.createDataFrame([("",), ("garbage",), (None,)], "t string").select(parse_iso_ts(F.col("t")))
    assert [r[0] for r in bad.collect()] == [None, None, None]

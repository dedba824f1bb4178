"""The keyed merge against a plain dictionary merge on generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vidpulse.operators.merge import keyed_merge, new, old

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType()),
                     StructField("keep", StringType())])
keys = st.text(alphabet="abcde", min_size=1, max_size=2)
values = st.one_of(st.none(), st.integers(-5, 5))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(current=st.dictionaries(keys, values, max_size=8), changes=st.dictionaries(keys, values, max_size=8),
       upsert=st.booleans())
def test_merge_matches_dictionary_semantics(spark, current, changes, upsert):
    cur = spark.createDataFrame([(k, v, f"old-{k}") for k, v in current.items()], SCHEMA)
    chg = spark.createDataFrame([(k, v) for k, v in changes.items()], "k string, v long")
    on_match = {"v": new("v"), "keep": F.concat(old("keep"), F.lit("*"))}
    on_insert = {"v": new("v"), "keep": F.lit("inserted")} if upsert else None
    merged = keyed_merge(cur, chg, "k", SCHEMA, on_match, on_insert)
    want = {k: (v, f"old-{k}") for k, v in current.items()}
    for k, v in changes.items():
        if k in want:
            want[k] = (v, want[k][1] + "*")
        elif upsert:
            want[k] = (v, "inserted")
    got = {r["k"]: (r["v"], r["keep"]) for r in merged.collect()}
    assert got == want
    assert merged.count() == len(want)

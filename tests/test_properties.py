"""Properties: counters merge exactly over any split; results ignore partitioning."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import features as feat
from kestrel.plans import features as feature_plans
from kestrel.schemas import EVENTS

BASE = dt.datetime(2026, 5, 4)

event = st.tuples(
    st.sampled_from(["u1", "u2", "U1", " u1"]),
    st.sampled_from(["click", "view", "like", "Click"]),
    st.integers(min_value=-5000, max_value=120000),
    st.integers(min_value=0, max_value=3 * 3600 - 1),
    st.integers(min_value=0, max_value=4),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(event, min_size=1, max_size=40))
def test_merged_counters_equal_whole_for_any_split(spark, rows):
    data = [(i, BASE, u, "c", t, d, BASE + dt.timedelta(seconds=s), part)
            for i, (u, t, d, s, part) in enumerate(rows)]
    df = spark.createDataFrame(data, T.StructType(EVENTS.fields + [T.StructField("part", T.IntegerType())]))
    whole = feat.user_window_counters(df).select("user_id", "window_start", "events", "clicks", "dwell_sum")
    partials = feat.user_window_counters(df, extra_keys=("part",)).drop("part", "window_end")
    merged = feat.merge_user_counters(partials).select("user_id", "window_start", "events", "clicks",
                                                       "dwell_sum")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_results_do_not_depend_on_partition_counts(spark, data_dir):
    tables_dir = os.path.join(data_dir, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = feature_plans.all_features(spark, tables_dir)
            results.append(sorted(map(tuple, df.select(
                "entity_type", "entity_id", "feature_name", "feature_value",
                F.col("window_start").cast("string")).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]

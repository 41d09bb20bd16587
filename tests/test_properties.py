"""Property tests: generated inputs, compared with plain Python renderings of the same rules."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.functions import numbers
from gaugeline.plans import queries as q
from tests import bruteforce
from tests.helpers import spark_rows

# Characters that matter to a leading-number reader, plus some that do not.
ALPHABET = "0123456789+-.eExXaAfFinINtyuo \t\n\x0b\x0c\r\x00,#\xa0\xff"


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=300, max_size=300))
def test_leading_number_matches_plain_reader(spark, texts):
    raws = [t.encode("latin-1") for t in texts]
    df = spark.createDataFrame([(i, bytearray(r)) for i, r in enumerate(raws)], "i int, raw binary")
    v = numbers.leading_number(numbers.octet_text(F.col("raw")))
    got = {r["i"]: r["v"] for r in df.select("i", v.alias("v")).collect()}
    for i, raw in enumerate(raws):
        want, _ = bruteforce.text_number(raw)
        g = got[i]
        if math.isnan(want) or math.isinf(want):
            assert math.isnan(g) or math.isinf(g), raw
        else:
            assert g == want, raw


def test_partitioning_changes_nothing(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = spark_rows(q.gauge_points(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = spark_rows(q.gauge_points(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen

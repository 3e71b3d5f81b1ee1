"""The path rules agree with their plain definitions on generated, awkward paths."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from axlerate.functions.paths import event_type_from_path, file_name, vehicle_from_path

# Made-up path pieces: schemes, folders and names with the characters uploads carry.
PIECE = st.lists(st.sampled_from(list("ab_/ +é'\"-.0v9eh") + ["veh-", "__", "//"]), max_size=16).map("".join)
PREFIX = st.sampled_from(["", "s3a://b/", "hdfs://nn:8020/x/", "file:///d/", "/mnt/u/", "veh-7/"])


def name_of(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def event_type_of(path: str) -> str:
    name = name_of(path)
    return name.rsplit("_", 1)[0] if "_" in name else ""


def vehicle_of(path: str):
    return next((seg for seg in path.split("/") if seg.startswith("veh-")), None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(PREFIX, PIECE, PIECE), min_size=50, max_size=80))
def test_rules_match_their_definitions(spark, parts):
    paths = [p + a + b for p, a, b in parts]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(
        "p", file_name("p").alias("n"), event_type_from_path("p").alias("e"), vehicle_from_path("p").alias("v")
    ).collect()
    for r in got:
        assert r.n == name_of(r.p), r.p
        assert r.e == event_type_of(r.p), r.p
        assert r.v == vehicle_of(r.p), r.p

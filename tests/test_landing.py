"""Landed envelopes: tables of several files, late copies and strict decoding."""

from epiflow.operators.features import ordinal_codes
from epiflow.sources.messages import decode, read_envelopes


def test_only_one_strict_json_object_decodes(spark):
    # Made up payloads, most of them broken on purpose.
    good = ['{"EventType":"a"}', ' {"EventType":"a"} ', "{}"]
    bad = ['{"EventType":"a\nb"}', '{"EventType":"a\tb"}', '{"EventType":"a"} x', '{"EventType":"a"}{"EventType":"b"}',
           '{"EventType":"a"},{"EventType":"b"}', "{'EventType':'a'}", '["a"]', '"a"', "1", "null", "", '{"EventType":"a"']
    env = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(good + bad)], "offset bigint, value binary")
    got = decode(env, keep=["offset"]).orderBy("offset").collect()
    assert [r.decodable for r in got] == [True] * len(good) + [False] * len(bad)
    assert [bytes(r.bad_value).decode() for r in got[len(good):]] == bad


def test_a_column_of_nulls_is_coded_zero(spark):
    rows = spark.createDataFrame([(None, "b"), (None, None), (None, "a")], "x string, y string")
    assert sorted(tuple(r) for r in ordinal_codes(rows, ["x", "y"]).collect()) == [(0, 0), (0, 1), (0, 2)]

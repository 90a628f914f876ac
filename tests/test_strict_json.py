"""JSON objects are read strictly."""

import pytest

from beaconlake.functions.jsontext import is_object, parse_object


def test_only_whole_objects_are_accepted(spark):
    good = ['{}', '{"x":[{"a":1}],"evt":"}]"}', '{"x":[{"a":1} ]}', ' {"evt":"pv"} ', '{"evt":1,"x":[1]}', '{"evt":null}']
    bad = ['{"evt":"pv"} junk', '{"evt":"pv"}{"evt":"cli"}', "{'evt':'pv'}", '{"evt":NaN}', "[]", '"pv"', "", "{oops",
           '{"a":1},{"b":2}', "7", None, '{"evt":"pv"}]', '{"evt":"pv"}] junk', '{"evt":"pv"} ] [', '{"x":[{"a":1}]}]']
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    got = df.select("value", is_object(parse_object("value", ["evt"])).alias("ok")).collect()
    assert [r.value for r in got if r.ok] == good


# Made-up records: a quoted time, a bad time, and a truncated object.
LINES = ['{"time_local":"1772554667000","status":200}', '{"time_local":1,"request":"GET /"}',
         '{"time_local":"12x","status":"404"}', '{"time_local":']

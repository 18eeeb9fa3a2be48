"""Payloads that a lenient JSON reader would take. They are made up for the tests."""

import json

import pytest

from fleetflow.sources.codec import decode_gps, is_strict_object
from records import records

GOOD = {"driver_id": "d", "zone": "a", "lat": 1.5, "lon": 2.0, "timestamp": 5}
TEXT = json.dumps(GOOD)


@pytest.mark.parametrize("payload, want", [
    (TEXT, ("d", "a", 1.5, 2.0, 5)),
    (f" \n{TEXT}\t ", ("d", "a", 1.5, 2.0, 5)),
    (GOOD | {"driver_id": 7}, (None, "a", 1.5, 2.0, 5)),
    (GOOD | {"driver_id": "7", "zone": "true"}, ("7", "true", 1.5, 2.0, 5)),
    (GOOD | {"driver_id": True, "zone": {"a": 1}}, (None, None, 1.5, 2.0, 5)),
    (GOOD | {"driver_id": "{\"a\": 1}", "zone": ["a"]}, ("{\"a\": 1}", None, 1.5, 2.0, 5)),
    (GOOD | {"note": {"a": "}"}, "lat": "1.5"}, ("d", "a", None, 2.0, 5)),
    (f"{TEXT} and more", (None,) * 5),
    (f"{TEXT}{TEXT}", (None,) * 5),
    (f"{TEXT}, {TEXT}", (None,) * 5),
    (f"{TEXT}}}", (None,) * 5),
    (f"[{TEXT}]", (None,) * 5),
    ("", (None,) * 5),
])
def test_only_one_object_with_fitting_values_is_read(spark, payload, want):
    rows = records(spark, "gps_topic", [payload])
    assert tuple(decode_gps(rows).first()) == want
    assert rows.select(is_strict_object(rows["value"])).first()[0] == (want[3] is not None)

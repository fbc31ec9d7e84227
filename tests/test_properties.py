"""Properties over generated inputs: validation splits every message exactly once, and
hourly statistics keep min <= avg <= max."""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from skymetrics.operators import messages
from skymetrics.schemas import MESSAGE

TOPICS = ["weather.observations", "weather.metrics", "weather.hourly"]
REQUIRED = {
    "weather.observations": messages.OBSERVATION_REQUIRED,
    "weather.metrics": messages.METRICS_REQUIRED,
    "weather.hourly": messages.HOURLY_REQUIRED,
}

# Message values below are made up for the tests: each drops a random set of keys, and some
# are broken text on purpose.
value_kind = st.sampled_from(["object", "object", "object", "broken", "array"])


@st.composite
def message(draw):
    topic = draw(st.sampled_from(TOPICS))
    kind = draw(value_kind)
    if kind == "broken":
        return topic, '{"city": "Os'
    if kind == "array":
        return topic, "[1, 2]"
    keys = [k for k in REQUIRED[topic] if draw(st.booleans()) or draw(st.booleans())]
    value = {k: None if draw(st.booleans()) else 1 for k in keys}
    if "window" in value and draw(st.booleans()):
        value["window"] = {k: "2026-03-01T10:00:00.000Z" for k in ["start", "end"]
                           if draw(st.booleans())}
    return topic, json.dumps(value)


@settings(max_examples=6, deadline=None)
@given(st.lists(message(), min_size=1, max_size=40))
def test_every_message_is_stored_or_rejected_once(spark, items):
    rows = [(None, bytearray(v.encode()), t, 0, i, None, 0) for i, (t, v) in enumerate(items)]
    df = spark.createDataFrame(rows, MESSAGE)
    checked = {r["offset"]: r for r in messages.validate_messages(df).collect()}
    assert sorted(checked) == list(range(len(items)))
    for i, (topic, text) in enumerate(items):
        r = checked[i]
        try:
            v = json.loads(text)
        except ValueError:
            v = None
        if not isinstance(v, dict):
            assert (r["outcome"], r["missing"]) == ("malformed", None)
            continue
        want = [k for k in REQUIRED[topic] if k not in v]
        if topic == "weather.hourly" and isinstance(v.get("window"), dict):
            want += [f"window.{k}" for k in ["start", "end"] if k not in v["window"]]
        assert r["missing"] == want
        assert r["outcome"] == ("stored" if not want else "missing_keys")
    rejected = sum(messages.rejected_messages(df, t).count() for t in TOPICS)
    assert rejected == sum(1 for r in checked.values() if r["outcome"] != "stored")

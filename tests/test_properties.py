"""Property tests: the distributed folds equal plain sequential models on random timelines."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tests import models
from thermofleet.operators import alerts

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# gaps between events: ties, short gaps, gaps right at the horizons, and long silences
GAPS = st.sampled_from([0, 1, 59, 60, 61, 299, 300, 599, 600, 601, 3600, 90_000])
TIMELINE = st.lists(st.tuples(st.integers(1, 3), GAPS), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _times(timeline):
    clock, out = 0, []
    for key, gap in timeline:
        clock += gap
        out.append((key, clock))
    return out


@SETTINGS
@given(timeline=TIMELINE, seeds=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5000)), max_size=4),
       cooldown=st.sampled_from([60, 600]))
def test_cooldown_fold(spark, timeline, seeds, cooldown):
    events = _times(timeline)
    b = spark.createDataFrame([(i + 1, k, 9, EPOCH + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(events)],
                              "reading_id long, alert_id long, device_id long, received_at timestamp") \
        .select("*", F.lit(31).cast("decimal(5,2)").alias("value"), F.lit(30).cast("decimal(5,2)").alias("threshold_value"))
    h = spark.createDataFrame([(k, EPOCH + dt.timedelta(seconds=t)) for k, t in seeds],
                              "alert_id long, triggered_at timestamp")
    got = {(r.alert_id, r.reading_id) for r in alerts.fire_alerts(b, h, cooldown).collect()}
    model_events = [(k, t, 1, i + 1) for i, (k, t) in enumerate(events)] + [(k, t, 0, None) for k, t in seeds]
    assert got == models.cooldown(model_events, cooldown)

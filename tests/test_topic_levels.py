"""Topic jobs over sparse, far-apart offsets: levels sized from the offset span."""

import datetime
import random

from keyflow.operators.changelog import retract_log
from keyflow.plans.sensor_files import SENSOR_AGGS
from keyflow.plans.sensor_topic import topic_levels, topic_readings, topic_states

MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_retract_log_over_sparse_offsets(spark):
    rnd = random.Random(9)
    t = datetime.datetime(2026, 3, 2)
    # Made-up sensor messages at offsets spread over 2**30 in three partitions.
    rows, seen = [], set()
    while len(rows) < 300:
        p, o = rnd.randint(0, 2), rnd.randint(0, 2**30)
        if (p, o) in seen:
            continue
        seen.add((p, o))
        sensor = rnd.choice(["hot", "hot", "hot", "a", "b"])
        rows.append((None, f"{sensor},1,{rnd.randint(-9, 9)}.5".encode(), "t", p, o, t, 0))
    messages = spark.createDataFrame(rows, MESSAGES)
    assert len(topic_levels(messages)) == 2
    log = retract_log(topic_states(topic_readings(messages), messages), ["partition", "offset"], ["id"], SENSOR_AGGS)
    got = sorted(tuple(r) for r in log.collect())
    state, expect = {}, []
    for _, value, _, p, o, _, _ in sorted(rows, key=lambda r: (r[3], r[4])):
        sensor, _, temp = value.decode().split(",")
        old = state.get(sensor)
        new = ((old[0] if old else 0) + 1, max(old[1], float(temp)) if old else float(temp))
        if old:
            expect.append((p, o, False, sensor, old[0], old[1]))
        expect.append((p, o, True, sensor, new[0], new[1]))
        state[sensor] = new
    assert got == sorted(expect)

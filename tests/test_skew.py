"""A subscriber that produces a large share of all rows must not land in a single task."""

from pyspark.sql import functions as F

from celltrace.operators.trace import _clustered_slotted_observations, trace
from tests.builders import feed_tables

TAGS = ["2g CP", "3g CP", "UP - all"]
CELLS = [(c, 45.0 + c * 0.01, 9.0) for c in range(1, 9)]


def _hot_feeds(spark):
    # Made-up records: subscriber 1 (a probe) reports every 6 seconds for two hours; 30
    # ordinary subscribers report a few times each.
    facts = {t: [] for t in TAGS}
    rid = 0
    for i in range(1200):
        rid += 1
        facts[TAGS[i % 3]].append((rid, 1, 1 + i % 8, i * 6, 1))
    for sub in range(2, 32):
        for j in range(20):
            rid += 1
            facts[TAGS[j % 3]].append((rid, sub, 1 + (sub + j) % 8, j * 97 + sub, 1))
    return feed_tables(spark, facts, {t: CELLS for t in TAGS}, {t: list(range(1, 32)) for t in TAGS})


def test_hot_subscriber_spreads_over_tasks(spark):
    feeds = _hot_feeds(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        obs = _clustered_slotted_observations(feeds, None, "strict", None)
        sizes = [r["count"] for r in obs.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    total = sum(sizes)
    assert total == 1200 + 30 * 20
    assert max(sizes) < 0.25 * total
    assert trace(feeds).count() > 0


def test_narrow_buckets_give_the_same_handovers_and_bursts(spark, data_dir):
    import os

    from celltrace.operators.quality import first_sessions, handovers
    from celltrace.operators.sessions import bursts
    from celltrace.sources.feeds import FEED_UP
    from celltrace.sources.tables import read_feed, read_feeds

    src = os.path.join(data_dir, "sf0.01")
    feeds = read_feeds(spark, src)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(handovers(feeds, bucket_minutes=2)) == rows(handovers(feeds))
    sessions = first_sessions(read_feed(spark, src, FEED_UP))
    wide = bursts(sessions, "imsi_fk", "start_time_local", 30, ("bytes_up",))
    narrow = bursts(sessions, "imsi_fk", "start_time_local", 30, ("bytes_up",), bucket_minutes=30)
    assert rows(narrow) == rows(wide)

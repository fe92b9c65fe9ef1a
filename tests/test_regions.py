"""Functional regions on traces made up for the test."""

import datetime as dt
import random

from celltrace.operators.regions import functional_regions
from celltrace.sources.schemas import TRACE


def test_planted_regions_are_found_on_every_run(spark):
    """Three groups of towns with lively traffic inside, little between the first two and none to the third."""
    rng = random.Random(4)
    groups = [[(45.0, 9 + i / 100) for i in range(7)], [(46.0, 9 + i / 100) for i in range(5)], [(44.0, None)] + [(44.0, 8 + i / 100) for i in range(4)]]
    rows, moves = [], {}
    for user in range(60):
        group = groups[user % 3]
        places = [group[(user // 3 + i * rng.choice([1, 2])) % len(group)] for i in range(12)]
        if user in (0, 3):
            places[6] = groups[1][user]
        for i, place in enumerate(places):
            rows.append((user, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=20 * i), *place))
            if i and place != places[i - 1]:
                for end in (place, places[i - 1]):
                    moves[end] = moves.get(end, 0) + 1
    rows += [(99, dt.datetime(2024, 1, 1), 50.0, 9.0), (99, dt.datetime(2024, 1, 2), 51.0, 9.0)]  # too slow for a move
    want = {(*place, region): moves[place] for region, group in ((1, groups[0]), (2, groups[2]), (3, groups[1])) for place in group}
    for parts in (1, 5):
        got = functional_regions(spark.createDataFrame(rows, TRACE).repartition(parts), searches=2).collect()
        assert {(r.LATITUDE, r.LONGITUDE, r.REGION): r.MOVES for r in got} == want
    assert functional_regions(spark.createDataFrame([], TRACE)).count() == 0

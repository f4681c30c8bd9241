"""Journeys to a booking and overlapping visits, against plain Python versions over made-up visits."""

from __future__ import annotations

import datetime as dt
import random

from perkfit.operators import journeys
from tests.builders import session_row, tables


def made_up_visits(seed: int) -> list[tuple]:
    """Visits within a few hours of three days, so that many overlap or start alike; some rows come twice."""
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        start = dt.datetime(2023, 3, rnd.randint(1, 3), rnd.randint(20, 23), rnd.choice([0, 20, 40]))
        end = rnd.choice([None, start, *(start + dt.timedelta(minutes=20 * k) for k in (-1, 1, 2, 5))])
        flag = [rnd.choice([True, False, False, None]) for _ in range(5)]
        rows.append(session_row(f"s{i}", rnd.choice([None, *range(40)]), None, str(start), rnd.choice([None, 1, 5]), flag[0], flag[1],
                                fb=flag[2], hb=flag[3], cx=flag[4], end=end and str(end)))
    return rows + rows[:50]


def by_user(rows: list[tuple]) -> dict[int, list[tuple]]:
    users: dict[int, list[tuple]] = {}
    for row in sorted(set(rows), key=lambda r: (r[3], r[0])):
        if row[1] is not None:
            users.setdefault(row[1], []).append(row)
    return users


def test_journeys_end_with_a_booking(spark):
    rows, expected = made_up_visits(1), set()
    for user, visits in by_user(rows).items():
        journey, number = [], 1
        for i, v in enumerate(visits):
            journey.append(v)
            booked = bool(v[10] or v[11]) and v[12] is False
            if booked or i == len(visits) - 1:
                shown = [bool(j[6] or j[7]) for j in journey]
                expected.add((user, number, booked, len(journey), sum(j[5] or 0 for j in journey),
                              (v[3].date() - journey[0][3].date()).days, any(shown[:-1]), shown[-1]))
                journey, number = [], number + 1
    found = journeys.booking_journeys(tables(spark, rows).sessions).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_accounts_with_several_visits_at_once(spark):
    rows, expected = made_up_visits(2), set()
    for user, visits in by_user(rows).items():
        spans = [(v[3], v[4]) for v in visits if v[4] and v[4] > v[3]]
        overlapping = sum(any(a < d and c < b for j, (c, d) in enumerate(spans) if i != j) for i, (a, b) in enumerate(spans))
        if overlapping:
            peak, at = min((-sum(a <= t < b for a, b in spans), t) for t, _ in spans)
            expected.add((user, len(spans), overlapping, -peak, at))
    found = journeys.shared_accounts(tables(spark, rows).sessions).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected


def test_no_visits(spark):
    empty = tables(spark, []).sessions
    assert journeys.booking_journeys(empty).count() == 0 and journeys.shared_accounts(empty).count() == 0

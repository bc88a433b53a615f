"""Payer groups against a search that follows every link."""

import random
from collections import Counter, defaultdict

import pytest

from cauce.operators.fraud_rings import payer_groups

PAYMENT = "user_id long, device_id string, is_fraud boolean"


def searched_groups(rows):
    by_device, by_payer = defaultdict(set), defaultdict(set)
    for payer, device, _ in rows:
        if device is not None:
            by_device[device].add(payer)
            by_payer[payer].add(device)
    n, frauds, group = Counter(r[0] for r in rows), Counter(r[0] for r in rows if r[2]), {}
    for start in sorted(n):
        waiting = [] if start in group else [start]
        while waiting:
            payer = waiting.pop()
            if payer not in group:
                group[payer] = start
                waiting += [p for device in by_payer[payer] for p in by_device[device]]
    members = defaultdict(list)
    for payer, top in group.items():
        members[top].append(payer)
    total = {top: (len(m), sum(n[p] for p in m), sum(frauds[p] for p in m)) for top, m in members.items()}
    return sorted((p, top, total[top][0], total[top][1], pytest.approx(total[top][2] / total[top][1])) for p, top in group.items())


def made_up_payments(kind):
    draw = random.Random(5)
    if kind == "chain":  # every payer shares a device with the next one only, in no order of their numbers
        payers = draw.sample(range(10_000), 150)
        return [(p, f"d{i + step}", i % 7 == 0) for i, p in enumerate(payers) for step in (0, 1)]
    if kind == "busy payer":
        return [(500, f"d{i}", False) for i in range(300)] + [(i, f"d{i}", True) for i in range(0, 300, 2)]
    return [(draw.randrange(300), draw.choice([None, "", *(f"d{i}" for i in range(400))]), draw.random() < 0.2) for _ in range(400)]


@pytest.mark.parametrize("kind", ["chain", "busy payer", "loose"])
def test_groups_match_a_search(spark, kind):
    rows = made_up_payments(kind)
    frame = spark.createDataFrame(rows, PAYMENT)
    expected = searched_groups(rows)
    assert sorted(map(tuple, payer_groups(frame).collect())) == expected
    if kind == "loose":
        twice = payer_groups(frame.unionByName(frame)).select("user_id", "group_id").collect()
        assert sorted(map(tuple, twice)) == [row[:2] for row in expected]


def test_without_links_every_payer_is_alone(spark):
    frame = spark.createDataFrame([(1, None, True), (1, None, False), (2, "a", False), (None, "a", True)], PAYMENT)
    assert sorted(map(tuple, payer_groups(frame).collect())) == [(1, 1, 1, 2, 0.5), (2, 2, 1, 1, 0.0)]
    assert payer_groups(frame.limit(0)).count() == 0

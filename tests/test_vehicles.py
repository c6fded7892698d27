"""Components, stays and plate conflicts on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from eventflow.operators import components
from eventflow.toll.stays import booth_stays, occupancy, plate_conflicts

NOON = datetime(2026, 3, 4, 12)


@pytest.mark.parametrize("hubs", [4, 1000])
def test_components_equal_merged_groups(spark, monkeypatch, hubs):
    monkeypatch.setattr(components, "HUBS", hubs)
    r = random.Random(5)
    links = [(500, i) for i in range(501, 560)] + [(i, i + 1) for i in range(30)] + [(r.randrange(60, 200), r.randrange(60, 200)) for _ in range(70)]
    links += [(7, 7), (900, 900), links[0], links[0][::-1]]
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        merged = group[a] | group[b]
        group.update(dict.fromkeys(merged, merged))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, min(g)) for n, g in group.items() if n > min(g))


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_stays_at_their_borders(spark):
    at = lambda minutes: NOON + timedelta(minutes=minutes)
    entries = [("a", "P", 50), ("a", "P", 50), ("b", "P", 69), ("c", "P", 70), ("a", "Q", 0), ("a", "R", 5), ("a", "S", 10), ("a", "S", 12), ("a", "T", 55)]
    exits = [("a", "P", 70), ("b", "P", 70), ("c", "P", 80), ("a", "Q", 60), ("a", "R", 5), ("a", "S", 14), ("a", "S", 15), ("a", "T", 60)]
    rows = lambda events, name: spark.createDataFrame([(i, p, at(m)) for i, p, m in events], f"id string, license_plate string, {name} timestamp")
    stays = booth_stays(rows(entries, "entry_time"), rows(exits, "exit_time"))
    minute = lambda micros: round((micros / 1e6 - NOON.timestamp()) / 60)
    found = sorted((s["id"], s["license_plate"], minute(s["start"]), minute(s["end"])) for s in stays.collect())
    assert found == [("a", "P", 50, 70), ("a", "S", 12, 14), ("a", "T", 55, 60), ("b", "P", 69, 70), ("c", "P", 70, 80)]
    full = {(o["toll_booth_id"], o["hour_start"]): (o["peak_vehicles"], o["peak_time"], round(o["average_vehicles"] * 60)) for o in occupancy(stays).collect()}
    assert full == {("a", at(0)): (2, at(55), 17), ("a", at(60)): (1, at(60), 10), ("b", at(60)): (1, at(69), 1), ("c", at(60)): (1, at(70), 10)}
    assert [tuple(c) for c in plate_conflicts(stays).collect()] == [("P", 2, 2, at(50), at(69))]

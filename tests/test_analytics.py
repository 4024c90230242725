"""Queries without exact SQL, against brute force, tolerances or quality bars."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict, deque

import pytest

from medalytics import jobs
from medalytics.plans.scope import STARTS_CTE
from tests.conftest import data_root, duck, rows

FOLDERS = ["sf0.001", "odd"]


def starts(data_dir: str) -> list[dict]:
    df = duck(data_dir).sql(STARTS_CTE + " SELECT * FROM starts").df()
    return df.where(df.notna(), None).to_dict("records")


@pytest.mark.parametrize("folder", FOLDERS)
def test_teammate_components_match_union_find(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    crews = defaultdict(list)
    for s in starts(data_dir):
        parent.setdefault(s["id"], s["id"])
        if s["team"] is not None:
            key = (s["noc"], s["year"], s["season"], s["city"], s["sport"], s["event"], s["team"])
            crews[key].append(s["id"])
    for members in crews.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest = defaultdict(lambda: None)
    for node in parent:
        root = find(node)
        smallest[root] = node if smallest[root] is None else min(smallest[root], node)
    expected = {node: smallest[find(node)] for node in parent}
    got = dict(rows(jobs.teammate_components(spark, data_dir)))
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_reachability_matches_breadth_first_search(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    by_athlete = defaultdict(list)
    for s in starts(data_dir):
        by_athlete[s["id"]].append((s["noc"], s["year"]))
    edges = defaultdict(set)
    for spans in by_athlete.values():
        for a, ya in spans:
            for b, yb in spans:
                if a != b and ya < yb:
                    edges[a].add(b)
    expected = {}
    for source in list(edges):
        seen = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for nxt in edges.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        expected.update({(source, d): h for d, h in seen.items() if d != source})
    got = {(r[0], r[1]): r[2] for r in rows(jobs.transfer_reachability(spark, data_dir))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_age_quantiles_within_rank_tolerance(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    ages = defaultdict(list)
    for s in starts(data_dir):
        if s["age"] is not None:
            ages[(s["sport"], s["sex"])].append(int(s["age"]))
    got = {(r[0], r[1]): r[2:] for r in rows(jobs.age_quantiles_by_sport(spark, data_dir))}
    assert set(got) == set(ages)
    for key, values in ages.items():
        n = len(values)
        assert got[key][0] == n
        for q, v in zip([0.1, 0.5, 0.9], got[key][1:]):
            below = sum(a < v for a in values)
            upto = sum(a <= v for a in values)
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_athletes_within_tolerance(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    exact = defaultdict(set)
    count = defaultdict(int)
    for s in starts(data_dir):
        exact[s["noc"]].add(s["id"])
        count[s["noc"]] += 1
    for noc, n_starts, n_athletes in rows(jobs.approx_athletes_per_noc(spark, data_dir)):
        assert n_starts == count[noc]
        assert abs(n_athletes - len(exact[noc])) <= max(1, 0.05 * len(exact[noc]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weight_model_beats_sex_means(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    out = jobs.weight_imputation(spark, data_dir).toPandas()
    profiles = duck(data_dir).sql(STARTS_CTE + """
        SELECT DISTINCT id AS athlete_id, sex, height, weight::DOUBLE AS weight FROM starts
        WHERE sex IN ('M', 'F') AND height IS NOT NULL""").df()
    assert len(out) == len(profiles)
    assert out.predicted_weight.between(30, 200).all()
    known = out[out.weight_known].merge(profiles.dropna(subset=["weight"]),
                                        on=["athlete_id", "sex", "height"])
    model_error = (known.predicted_weight - known.weight).abs().mean()
    base_error = (known.weight - known.groupby("sex").weight.transform("mean")).abs().mean()
    assert model_error <= 0.9 * base_error

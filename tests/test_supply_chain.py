"""Footprints, takeover reach and companions against plain Python versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from reglens.operators.releases import admits_release, in_range, requirement_ranges
from reglens.plans import analytics


def table(spark, tables_dir, name):
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").collect()


def reached(start, out):
    seen, todo = set(), [start]
    while todo:
        for n in out.get(todo.pop(), ()):
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def admits(req, v):
    """Whether the requirement admits the stable release ``v``, three numbers."""
    for c in filter(None, "".join(req.split()).split(",")):
        text = c.lstrip("<>=^~")
        op, text = c[:len(c) - len(text)], text.split("+")[0]
        numbers, pre, _ = text.partition("-")
        w = tuple(int(x) for x in numbers.split(".") if x != "*")
        if not w:
            continue
        low, own = (*w, 0 if pre else 1), (*v[:len(w)], 1)
        lead = next((i + 1 for i, x in enumerate(w) if x), len(w))
        if "*" in numbers and not op:
            op = "="
        if not {"=": own == low, ">": own > low, ">=": own >= low, "<": own < low, "<=": own <= low,
                "~": own >= low and v[:len(w)][:2] == w[:2],
                "": own >= low and v[:lead] == w[:lead], "^": own >= low and v[:lead] == w[:lead]}[op]:
            return False
    return True


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_install_footprint(spark, request, scale):
    folder = request.getfixturevalue(scale)
    versions = {r.id: r for r in analytics._staged(spark, folder, "versions").collect()}
    stable = defaultdict(list)
    for r in versions.values():
        if not r.yanked and "-" not in r.num_no_build:
            stable[r.crate_id].append((tuple(map(int, r.num_no_build.split("."))), r.created_at, r.id))
    out, unresolved, known = defaultdict(set), defaultdict(int), {}
    for d in table(spark, folder, "dependencies"):
        if d.kind in (0, 1) and d.optional == "f":
            key = d.crate_id, d.req
            if key not in known:
                known[key] = max((s for s in stable[d.crate_id] if admits(d.req, s[0])), default=None)
            if known[key]:
                out[d.version_id].add(known[key][2])
            else:
                unresolved[d.version_id] += 1
    want = []
    for r in table(spark, folder, "default_versions"):
        own = r.version_id
        others = reached(own, out) - {own}
        size = sum((versions[v].crate_size or 0) for v in others | {own} if v in versions)
        want.append((r.crate_id, len(others), len({versions[v].crate_id for v in others}), size,
                     sum(unresolved[v] for v in others | {own})))
    assert sorted(map(tuple, analytics.install_footprint(spark, folder).collect())) == sorted(want)


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_takeover_reach(spark, request, scale):
    folder = request.getfixturevalue(scale)
    package = {r.version_id: r.crate_id for r in table(spark, folder, "default_versions")}
    out, owned = defaultdict(set), defaultdict(set)
    for d in table(spark, folder, "dependencies"):
        if d.kind in (0, 1) and d.optional == "f" and d.version_id in package:
            out[package[d.version_id]].add(d.crate_id)
    for r in table(spark, folder, "crate_owners"):
        owned[r.owner_kind, r.owner_id].add(r.crate_id)
    needs = {p: reached(p, out) for p in list(out)}
    want = [(*owner, len(has), sum(1 for p, n in needs.items() if p not in has and n & has)) for owner, has in owned.items()]
    assert sorted(map(tuple, analytics.takeover_reach(spark, folder).collect())) == sorted(want)


def companions(uses, most=10):
    users = defaultdict(set)
    for package, user in uses:
        users[package].add(user)
    for p, mine in users.items():
        near = sorted((-len(mine & others) / len(mine | others), q, len(mine & others))
                      for q, others in users.items() if q != p and mine & others)
        yield from ((p, i + 1, q, both, -s) for i, (s, q, both) in enumerate(near[:most]))


def test_used_together(spark, sf001):
    package = {r.version_id: r.crate_id for r in table(spark, sf001, "default_versions")}
    uses = [(d.crate_id, package[d.version_id]) for d in table(spark, sf001, "dependencies")
            if d.kind == 0 and d.version_id in package]
    assert sorted(map(tuple, analytics.used_together(spark, sf001).collect())) == sorted(companions(uses))


def test_requirement_ranges_admit_the_same_releases(spark):
    """Every operator with every length of number, alone and in pairs, against releases around them."""
    numbers = ["", "*", "0", "1", "1.*", "0.0", "0.2", "1.2", "0.0.0", "0.0.3", "0.2.3", "1.2.3", "1.2.3-rc.1", "1.2.3+b-1", "1.2.3.0",
               "9223372036854775807", "99999999999999999999"]
    single = [op + n for op in ("", "^", "~", "=", ">", ">=", "<", "<=", "=>") for n in numbers]
    reqs = spark.createDataFrame([(r,) for r in [*single, *(f">= 0.2, {r}" for r in single), None]], "req string")
    reqs = requirement_ranges(reqs.union(reqs))  # one row per text
    releases = spark.createDataFrame([([a, b, c],) for a in (0, 1, 2) for b in (0, 1, 2, 3) for c in (0, 2, 3, 4)] + [([1, None, 0],)], "release array<bigint>")
    both = reqs.crossJoin(releases).select(
        "req", "release", in_range("req", "release").alias("ranged"), admits_release("req", "release").alias("admitted"))
    assert both.count() == 49 * (2 * len(single) + 1)
    assert both.where("NOT (ranged <=> admitted)").collect() == []

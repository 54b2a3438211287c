"""Multi-hop attribution and connected components, against plain Python computations."""

import os
from collections import defaultdict

import pytest

from fundtrace import jobs
from fundtrace.plans import network
from fundtrace.plans.tabulation import Tabulation
from fundtrace.sources.tables import Tables


def components_by_hand(edges):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for cycle, u, v in edges:
        ru, rv = find((cycle, u)), find((cycle, v))
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        smallest = min(n[1] for n in members)
        for cycle, n in members:
            out[(cycle, n)] = (smallest, len(members))
    return out


def test_components_small_graph(spark):
    rows = [(1, "e", "d"), (1, "d", "c"), (1, "c", "b"), (1, "b", "a"), (1, "x", "y"), (1, "z", "z"), (2, "a", "q")]
    df = spark.createDataFrame(rows, "Cycle int, DonorID string, RecipID string")
    got = {(r["Cycle"], r["node_id"]): (r["component_id"], r["component_size"])
           for r in network.connected_components(df, "DonorID", "RecipID").collect()}
    assert got == components_by_hand(rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_components_whole_table(spark, dataset):
    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    edges = [(r["Cycle"], r["DonorID"], r["RecipID"])
             for r in Tabulation(Tables(spark, base)).transfer_edges().collect()]
    got = {(r["Cycle"], r["node_id"]): (r["component_id"], r["component_size"])
           for r in jobs.committee_components(spark, base).collect()}
    assert got == components_by_hand(edges)


def mixes_by_hand(receipts, outflows, party_codes):
    members = {(r["Cycle"], r["committee"]) for r in receipts}
    R = defaultdict(float)
    for r in receipts:
        if r["industry"] not in party_codes:
            R[(r["Cycle"], r["committee"], r["industry"])] += float(r["amount"])
    F = [(o["Cycle"], o["committee"], o["recipient_id"], float(o["amount"])) for o in outflows
         if (o["Cycle"], o["committee"]) in members and (o["Cycle"], o["recipient_id"]) in members]
    T = defaultdict(float)
    for (cy, c, _), v in R.items():
        T[(cy, c)] += v
    for cy, _, c, v in F:
        T[(cy, c)] += v
    x = {k: (v / T[k[:2]] if T[k[:2]] else 0.0) for k, v in R.items()}
    while True:
        num = defaultdict(float, R)
        for cy, d, c, f in F:
            for (xc, xd, i), v in list(x.items()):
                if xc == cy and xd == d:
                    num[(cy, c, i)] += f * v
        nxt = {k: (v / T[k[:2]] if T[k[:2]] else 0.0) for k, v in num.items()}
        change = max([abs(nxt.get(k, 0) - x.get(k, 0)) for k in set(nxt) | set(x)] or [0])
        x = nxt
        if change <= 1e-12:
            return members, x


def test_multi_hop_matches_plain_iteration(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    tab = Tabulation(Tables(spark, base))
    codes = {r["Catcode"] for r in tab.party_codes.collect()}
    receipts, outflows = tab.party_receipts.collect(), tab.party_outflows.collect()
    members, x = mixes_by_hand(receipts, outflows, codes)
    exp = defaultdict(float)
    for d in tab.direct_totals.collect():
        if (d["Cycle"], d["recipient_id"]) not in members:
            exp[(d["Cycle"], d["recipient_id"], d["industry"])] += float(d["amount"])
    for o in outflows:
        if (o["Cycle"], o["recipient_id"]) in members:
            continue
        for (cy, c, i), v in x.items():
            if cy == o["Cycle"] and c == o["committee"]:
                exp[(cy, o["recipient_id"], i)] += float(o["amount"]) * v
    got = {(r["Cycle"], r["recipient_id"], r["industry"]): r["amount"]
           for r in jobs.multi_hop_attribution(spark, base).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert abs(got[k] - v) <= 1e-6 * max(1.0, abs(v)), k


def test_multi_hop_in_several_blocks(spark):
    """Committees that nearly all pay each other, dealt over blocks smaller than their number."""
    receipts = [(cy, f"P{c}", i, 10.0 * (c + n + 1)) for cy in (1, 2) for c in range(0, 12, cy) for n, i in enumerate(("A", "B", "a", "Z5")) if (c + n) % 3]
    receipts.append((1, "P0", "B", 0.0))
    outflows = [(cy, f"P{d}", f"P{c}", 1.0 + (3 * c + 5 * d) % 7) for cy in (1, 2) for d in range(0, 12, cy) for c in range(0, 12, cy) if (c + d) % 5]
    outflows += [(cy, f"P{d}", f"N{d % 3}", 20.0) for cy in (1, 2) for d in range(12)]
    r = spark.createDataFrame(receipts, "Cycle int, committee string, industry string, amount double")
    o = spark.createDataFrame(outflows, "Cycle int, committee string, recipient_id string, amount double")
    direct = spark.createDataFrame([(1, "N0", "C", 5.0)], "Cycle int, recipient_id string, industry string, amount double")
    members, x = mixes_by_hand(r.collect(), o.collect(), {"Z5"})
    exp = defaultdict(float, {(1, "N0", "C"): 5.0})
    for cy, d, recipient, amount in outflows:
        for (xc, c, i), v in x.items():
            if (xc, c) == (cy, d) and (cy, recipient) not in members:
                exp[(cy, recipient, i)] += amount * v
    codes = spark.createDataFrame([("Z5",)], "Catcode string")
    got = {tuple(row)[:3]: row["amount"] for row in network.multi_hop_attribution(direct, o, r, codes, block_side=3).collect()}
    assert got == pytest.approx(dict(exp), rel=1e-6)


def test_multi_hop_without_party_money(spark):
    money = "Cycle int, committee string, {} string, amount double"
    direct = spark.createDataFrame([(1, "N0", "C", 5.0)], "Cycle int, recipient_id string, industry string, amount double")
    got = network.multi_hop_attribution(
        direct, spark.createDataFrame([], money.format("recipient_id")), spark.createDataFrame([], money.format("industry")),
        spark.createDataFrame([("Z5",)], "Catcode string"))
    assert [tuple(row) for row in got.collect()] == [(1, "N0", "C", 5.0)]

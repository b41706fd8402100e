"""Reporting chains and report counts against a brute-force walk of the same manager map."""

import pytest

from quarry.operators.graph import reporting_chain, total_reports
from tests.oracle import duck_connection


def brute_chain(edges):
    mgr = dict(edges)
    out = {}
    for start in mgr:
        seen, cur, depth = {start}, start, 0
        while True:
            m = mgr[cur]
            if m == cur:
                out[start] = (cur, depth, "rooted")
                break
            if m is None or m not in mgr:
                out[start] = (cur, depth, "broken")
                break
            if m in seen:
                out[start] = (None, None, "loop")
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return out


def brute_reports(edges):
    mgr = dict(edges)
    below = {}
    for start in mgr:
        cur, seen = start, {start}
        while True:
            m = mgr[cur]
            if m is None or m not in mgr or m == cur:
                break
            if m != start:
                below.setdefault(m, set()).add(start)
            if m in seen:
                break
            seen.add(m)
            cur = m
    direct = {}
    for e, m in mgr.items():
        if m is not None and m in mgr and m != e:
            direct[m] = direct.get(m, 0) + 1
    return {m: (d, len(below.get(m, ()))) for m, d in direct.items()}


def _made_up_edges():
    # Made-up hierarchy: a rooted tree, a 60-long chain, a loop of three with a tail, a two-loop,
    # a chain ending at an unknown manager, a NULL manager and a second self-managed top.
    edges = [(1, 1), (2, 1), (3, 1), (4, 2), (5, 4)]
    edges += [(100 + i, 100 + i - 1 if i else 1) for i in range(60)]
    edges += [(200, 201), (201, 202), (202, 200), (203, 200), (204, 203)]
    edges += [(300, 301), (301, 300), (302, 301)]
    edges += [(400, 999), (401, 400), (402, None), (403, 402), (500, 500), (501, 500)]
    return edges


def _frame(spark, edges):
    return spark.createDataFrame(edges + edges[:3], "employee_id bigint, manager_id bigint")


@pytest.mark.parametrize("source", ["made_up", "sf0.01", "odd"])
def test_chain_matches_brute_force(spark, data_root, source):
    if source == "made_up":
        edges = _made_up_edges()
        df = _frame(spark, edges)
    else:
        edges = duck_connection(f"{data_root}/{source}").execute(
            "SELECT DISTINCT employee_id, manager_id FROM hr_employees").fetchall()
        df = spark.read.parquet(f"{data_root}/{source}/hr_employees.parquet")
    got = {r["employee_id"]: (r["top_id"], r["depth"], r["chain_status"]) for r in reporting_chain(spark, df).collect()}
    assert got == brute_chain(edges)


@pytest.mark.parametrize("source", ["made_up", "sf0.01", "odd"])
def test_total_reports_match_brute_force(spark, data_root, source):
    if source == "made_up":
        edges = _made_up_edges()
        df = _frame(spark, edges)
    else:
        edges = duck_connection(f"{data_root}/{source}").execute(
            "SELECT DISTINCT employee_id, manager_id FROM hr_employees").fetchall()
        df = spark.read.parquet(f"{data_root}/{source}/hr_employees.parquet")
    got = {r["employee_id"]: (r["direct_reports"], r["total_reports"]) for r in total_reports(spark, df).collect()}
    assert got == brute_reports(edges)

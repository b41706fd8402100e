"""Management hierarchy walks by pointer jumping (pointer doubling).

Each employee points at their manager. Instead of following the chain one step
per Spark job, every round replaces each pointer by its target's pointer, so a
chain of length L is resolved in about log2(L) rounds, each one join over the
still-open rows. Lineage is cut every round with a reliable ``checkpoint()`` in
the shared checkpoint folder, so a lost executor replays at most one round.
Pointers gather on the few people at the top; joins deal the rows that point at
such a person out to several tasks.

Loops (two managers managing each other) never reach a top: a round that
resolves nothing proves every open row is caught in or behind a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import frequent_keys, join_spread
from quarry.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _edges(employees: DataFrame) -> DataFrame:
    """Distinct (employee_id, manager_id) with a flag telling whether the manager exists."""
    emp = employees.select("employee_id", "manager_id").dropDuplicates(["employee_id"])
    ids = emp.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_known"))
    busy = frequent_keys(employees, "manager_id")
    return join_spread(emp, ids, "manager_id", "employee_id", busy, "left").select(
        "employee_id", "manager_id", F.coalesce("_known", F.lit(False)).alias("manager_known"))


def reporting_chain(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """For every employee: the top of their chain, the levels up to it, and how the chain ends.

    ``rooted``: reaches someone who is their own manager. ``broken``: reaches
    someone whose manager is NULL or unknown; that person is the top.
    ``loop``: the chain revisits someone without reaching either; top and depth
    are NULL.
    """
    checkpoint_root(spark)
    e = _edges(employees)
    is_self = F.col("manager_id") == F.col("employee_id")
    ends = F.col("manager_id").isNull() | ~F.col("manager_known")
    done = e.filter(is_self | ends).select(
        "employee_id", F.col("employee_id").alias("top_id"), F.lit(0).alias("depth"),
        F.when(F.coalesce(is_self, F.lit(False)), F.lit("rooted")).otherwise(F.lit("broken")).alias("chain_status"))
    done = _cut(done)
    open_ = _cut(e.filter(~(F.coalesce(is_self, F.lit(False)) | ends)).select(
        "employee_id", F.col("manager_id").alias("nxt"), F.lit(1).alias("dist")))
    resolved = done
    while True:
        # Rows whose pointer lands on a resolved employee resolve now.
        target_done = resolved.select(F.col("employee_id").alias("nxt"), F.col("top_id").alias("_top"),
                                      F.col("depth").alias("_depth"), F.col("chain_status").alias("_status"))
        busy = frequent_keys(open_, "nxt")
        hit = join_spread(open_, target_done, "nxt", "employee_id", busy)
        newly = _cut(hit.select("employee_id", F.col("_top").alias("top_id"),
                                (F.col("dist") + F.col("_depth")).alias("depth"),
                                F.col("_status").alias("chain_status")))
        if newly.isEmpty():
            break
        resolved = _cut(resolved.unionByName(newly))
        still = open_.join(newly.select("employee_id"), "employee_id", "left_anti")
        jump = open_.select(F.col("employee_id").alias("nxt"), F.col("nxt").alias("_nxt"), F.col("dist").alias("_dist"))
        open_ = _cut(join_spread(still, jump, "nxt", "employee_id", busy).select(
            "employee_id", F.col("_nxt").alias("nxt"), (F.col("dist") + F.col("_dist")).alias("dist")))
    looped = open_.select("employee_id", F.lit(None).cast("bigint").alias("top_id"),
                          F.lit(None).cast("int").alias("depth"), F.lit("loop").alias("chain_status"))
    return resolved.unionByName(looped).select(
        "employee_id", F.col("top_id").cast("bigint").alias("top_id"), F.col("depth").cast("int").alias("depth"),
        "chain_status").orderBy("employee_id")


def _cycle_members(loop_edges: DataFrame) -> DataFrame:
    """Employees on a management cycle, from the edges of employees whose chains never end.

    Repeatedly squaring the manager map shrinks its image until it is exactly
    the set of cycle members (the squared map is then a permutation of it).
    """
    p = _cut(loop_edges.select("employee_id", F.col("manager_id").alias("p")))
    size = p.select("p").distinct().count()
    while True:
        step = p.select(F.col("employee_id").alias("p"), F.col("p").alias("_pp"))
        p = _cut(p.join(step, "p").select("employee_id", F.col("_pp").alias("p")))
        new_size = p.select("p").distinct().count()
        if new_size == size:
            return p
        size = new_size


def total_reports(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """For every manager: direct reports and all direct and indirect reports at any depth.

    Outside loops the hierarchy is a forest, and descendant counts follow from
    doubling: with P_k the 2^k-th manager and c_k the number of reports within
    2^k levels, c_{k+1}(m) = c_k(m) + sum of c_k(z) over z with P_k(z) = m.
    Every member of a loop is below every other member, and so is everyone
    whose chain runs into it; cycle members therefore get the size of their
    loop's component minus one.
    """
    checkpoint_root(spark)
    e = _cut(_edges(employees))
    chains = reporting_chain(spark, employees)
    loop_ids = chains.filter(F.col("chain_status") == "loop").select("employee_id")
    loop_edges = e.join(loop_ids, "employee_id", "left_semi")
    settled = _cycle_members(loop_edges)
    cycle = _cut(settled.select(F.col("p").alias("employee_id")).distinct())
    # Smallest id on each cycle, by doubling over the cycle's successor map.
    q = _cut(loop_edges.join(cycle, "employee_id", "left_semi").select(
        "employee_id", F.col("manager_id").alias("q"), F.col("employee_id").alias("m")))
    n_cycle = cycle.count()
    span = 1
    while span < n_cycle:
        look = q.select(F.col("employee_id").alias("q"), F.col("q").alias("_q"), F.col("m").alias("_m"))
        q = _cut(q.join(look, "q").select("employee_id", F.col("_q").alias("q"), F.least("m", "_m").alias("m")))
        span *= 2
    label = q.select(F.col("employee_id").alias("p"), F.col("m").alias("component"))
    comp = settled.join(label, "p").select("employee_id", "component")
    comp_size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("_size"))
    cycle_total = comp.join(cycle, "employee_id", "left_semi").join(comp_size, "component").select(
        "employee_id", (F.col("_size") - 1).alias("_cycle_total"))
    # Forest: every edge to a known, different manager, except edges leaving a cycle member.
    forest = e.join(cycle, "employee_id", "left_anti").filter(
        F.col("manager_known") & (F.col("manager_id") != F.col("employee_id")))
    parent = forest.select("employee_id", F.col("manager_id").alias("p"))
    direct = parent.groupBy(F.col("p").alias("employee_id")).agg(F.count(F.lit(1)).alias("c"))
    state = _cut(e.select("employee_id").join(parent, "employee_id", "left").join(direct, "employee_id", "left")
                 .select("employee_id", "p", F.coalesce("c", F.lit(0)).cast("bigint").alias("c")))
    while not (climbing := state.filter(F.col("p").isNotNull())).isEmpty():
        contrib = climbing.groupBy(F.col("p").alias("employee_id")).agg(F.sum("c").alias("_add"))
        look = state.select(F.col("employee_id").alias("p"), F.col("p").alias("_pp"))
        # Whoever has reached the top has no pointer left to follow and only takes part in the sums.
        arrived = state.filter(F.col("p").isNull()).select("employee_id", "p", "c")
        moved = join_spread(climbing, look, "p", "employee_id", frequent_keys(climbing, "p")).select(
            "employee_id", F.col("_pp").alias("p"), "c").unionByName(arrived)
        state = _cut(moved.join(contrib, "employee_id", "left").select(
            "employee_id", "p", (F.col("c") + F.coalesce("_add", F.lit(0))).alias("c")))
    direct_all = e.filter(F.col("manager_known") & (F.col("manager_id") != F.col("employee_id"))).groupBy(
        F.col("manager_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    out = direct_all.join(state, "employee_id").join(cycle_total, "employee_id", "left")
    return out.select("employee_id", F.col("direct_reports").cast("bigint").alias("direct_reports"),
                      F.coalesce("_cycle_total", "c").cast("bigint").alias("total_reports")).orderBy("employee_id")

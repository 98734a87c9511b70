"""Funding networks: connected components of members and investors.

A member and an investor are linked when the investor holds a share of one of
the member's loans.  Components are found by iterative minimum-label
propagation over the bipartite edge table: every node repeatedly takes the
smallest label among itself and its neighbours until no label changes.  Each
round is two joins and two grouped minimums (map-side combined, so a hot
investor with a tenth of all edges costs one partial minimum per partition).
Labels are written to the shared checkpoint folder after every round, which
keeps the lineage one round deep and survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.sources.catalog import checkpoint_table

MEMBER, INVESTOR = "member", "investor"


def funding_edges(loans: DataFrame, investors: DataFrame) -> DataFrame:
    """Distinct (investor_id, mem_id) pairs linked through a shared loan_id."""
    members = loans.select("loan_id", "mem_id").where(
        F.col("loan_id").isNotNull() & F.col("mem_id").isNotNull()
    ).distinct()
    shares = investors.select("loan_id", "investor_id").where(
        F.col("loan_id").isNotNull() & F.col("investor_id").isNotNull()
    ).distinct()
    return members.join(shares, "loan_id", "inner").select("investor_id", "mem_id").distinct()


def _label(kind_rank: int, col: str):
    # Members rank before investors, so a component's label is its smallest
    # member id, or its smallest investor id when it has no member.
    return F.struct(F.lit(kind_rank).alias("r"), F.col(col).alias("id"))


def connected_components(loans: DataFrame, investors: DataFrame, scratch: str) -> DataFrame:
    """One row per node: ``node``, ``kind``, ``component``.

    ``scratch`` is a folder on shared storage for the per-round label tables.
    Rounds continue until no label changes; the number of rounds follows the
    longest shortest path in a component, not the data size.
    """
    spark = loans.sparkSession
    run = f"{scratch.rstrip('/')}/components-{uuid.uuid4().hex[:12]}"
    edges = checkpoint_table(funding_edges(loans, investors), f"{run}/edges")
    members = loans.select(F.col("mem_id").alias("node")).where(F.col("node").isNotNull()).distinct()
    inv_nodes = investors.select(F.col("investor_id").alias("node")).where(F.col("node").isNotNull()).distinct()
    m_lab = checkpoint_table(members.select("node", _label(0, "node").alias("label")), f"{run}/m-0")
    i_lab = checkpoint_table(inv_nodes.select("node", _label(1, "node").alias("label")), f"{run}/i-0")
    step = 0
    while True:
        step += 1
        # Investors take the smallest label among their members.
        from_members = (
            edges.join(m_lab.withColumnRenamed("node", "mem_id"), "mem_id")
            .groupBy(F.col("investor_id").alias("node"))
            .agg(F.min("label").alias("cand"))
        )
        new_i = i_lab.join(from_members, "node", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
            (F.col("cand") < F.col("label")).alias("changed"),
        )
        new_i = checkpoint_table(new_i, f"{run}/i-{step}")
        # Members take the smallest label among their (updated) investors.
        from_investors = (
            edges.join(new_i.select(F.col("node").alias("investor_id"), "label"), "investor_id")
            .groupBy(F.col("mem_id").alias("node"))
            .agg(F.min("label").alias("cand"))
        )
        new_m = m_lab.join(from_investors, "node", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
            (F.col("cand") < F.col("label")).alias("changed"),
        )
        new_m = checkpoint_table(new_m, f"{run}/m-{step}")
        changed = new_m.where("changed").limit(1).count() + new_i.where("changed").limit(1).count()
        m_lab, i_lab = new_m.drop("changed"), new_i.drop("changed")
        if changed == 0:
            break
    out_m = m_lab.select("node", F.lit(MEMBER).alias("kind"), F.col("label.id").alias("component"))
    out_i = i_lab.select("node", F.lit(INVESTOR).alias("kind"), F.col("label.id").alias("component"))
    return out_m.unionByName(out_i)

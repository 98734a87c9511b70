"""Conversations and embeddings against plain versions, on small made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from creditflow.llm import near_vectors
from creditflow.llm.chat import (
    format_branches,
    formatted_conversation_digests,
    masked_text,
    parse_turns,
    reply_branches,
)
from creditflow.llm.components import connected_components
from creditflow.llm.near_vectors import near_duplicate_vectors
from creditflow.llm.nearest import nearest_neighbours


def test_best_branches_come_back_from_their_format(spark):
    # Made-up replies with control strings, an orphan and a cycle.
    rows = [
        (1, 1, None, "user", "q\\<s>", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good\\", 2.0),
        (1, 4, 3, "user", "t\n<|im_end|>\n", None), (1, 5, 9, "assistant", "orphan", 1.0), (1, 6, 7, "a", "cycle", 9.0),
        (1, 7, 6, "b", "cycle", 9.0), (2, 1, None, None, None, None), (2, 1, None, None, None, None),
    ]
    tree = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    done = format_branches(reply_branches(tree, branches=2))
    done = done.select("tree_id", "leaf_id", parse_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {(r["tree_id"], r["leaf_id"]): ([tuple(t) for t in r["turns"]], r["loss"]) for r in done.collect()}
    assert got == {
        (1, 2): ([("user", "q\\<s>"), ("assistant", "bad")], "bad"),
        (1, 4): ([("user", "q\\<s>"), ("assistant", "good\\"), ("user", "t\n<|im_end|>\n")], "good\\"),
        (2, 1): ([("", "")], ""),
    }


def test_conversation_digests_tell_of_every_turn(spark):
    # Made-up turns, one of a conversation longer than any doubling step.
    rows = [(1, i, ("user", "assistant")[i % 2], f"[INST] {i} é</s>") for i in range(21)] + [(2, None, None, None), (2, 0, "system", "")]
    got = {r["conv_id"]: r for r in formatted_conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    told = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:21])
    loss = "".join(t for _, _, r, t in rows[:21] if r == "assistant")
    assert (got[1]["n_turns"], got[1]["turns_sha256"]) == (21, hashlib.sha256(told.encode()).hexdigest())
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (2, 0)


def vectors():
    """Made-up embeddings: groups of near copies, equal ones, and unusable ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    near = centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 16)) * 0.08
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([centres, near, centres[:1].repeat(15, 0)]))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0], []]
    return rows, rows + [(1000 + i, v) for i, v in enumerate(odd)]


def test_near_duplicates_equal_all_pairs(spark):
    good, rows = vectors()
    unit = np.array([v for _, v in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(good))
    for _ in range(20):
        group = np.where(linked, group[None, :], len(good)).min(1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table).collect()}
    expected = {i: (int(linked[i].sum()) - 1, int(group[i]), group[i] == i) for i in range(len(good))}
    assert got == expected | {i: (0, i, True) for i, _ in rows[len(good) :]}


def test_groups_of_close_copies_are_joined_by_single_weaker_links(spark):
    """Made-up chains of groups: only one vector of a group is near enough to the next group."""
    rng = np.random.default_rng(5)
    rows, chains = [], 40
    for chain in range(chains):
        plane = np.linalg.qr(rng.normal(size=(48, 2)))[0]
        for group in range(4):
            # 25 degrees from group to group; the bridge lies half-way, and 0.95 is 18 degrees.
            angles = np.radians([25 * group] * 24 + [25 * group + 12.5])
            unit = np.stack([np.cos(angles), np.sin(angles)], 1) @ plane.T
            rows += [(chain, v) for v in unit + rng.normal(size=unit.shape) * 0.003]
    order = rng.permutation(len(rows))
    table = spark.createDataFrame([(i, rows[j][1].tolist()) for i, j in enumerate(order)], "vec_id long, embedding array<double>")
    first = {}
    for i, j in enumerate(order):
        first.setdefault(rows[j][0], i)
    unit = np.array([rows[j][1] for j in order])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (first[rows[j][0]], int(links[i])) for i, j in enumerate(order)}


def test_links_of_a_large_group_are_counted_in_bounded_pieces(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SLICE_VECTORS", 50)
    unit = np.random.default_rng(3).normal(size=(900, 4))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    rows = [(0 if i < 890 else i, i, 1 + i % 3, v.tolist()) for i, v in enumerate(unit)]
    placed = spark.createDataFrame(rows, "component long, node long, copies long, unit array<double>")
    pieces = near_vectors._slice_pairs(placed).groupBy("component", "low", "high").count().collect()
    assert max(r["count"] for r in pieces) < 4 * 50
    got = {r["node"]: r["links"] for r in near_vectors._link_counts(placed, 0.95).collect()}
    expected = (unit[:890] @ unit[:890].T >= 0.95) @ (1 + np.arange(890) % 3)
    assert got == dict(enumerate(expected.tolist()))


def test_audit_tells_of_losses_beside_a_large_group(spark):
    rng = np.random.default_rng(4)
    pairs = np.repeat(rng.normal(size=(300, 32)), 2, 0)
    unit = np.concatenate([np.ones((1500, 32)), pairs]) + rng.normal(size=(2100, 32)) * 0.01
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    # The large group is known as one component, the links of all pairs are lost.
    rows = [(0 if i < 1500 else i, i, v.tolist()) for i, v in enumerate(unit)]
    placed = spark.createDataFrame(rows, "component long, node long, unit array<double>")
    samples = [{tuple(sorted(r)) for r in near_vectors._missed_links(placed, 2100, attempt, 0.95).collect()} for attempt in (0, 1)]
    assert all(s and s <= {(i, i + 1) for i in range(1500, 2100, 2)} for s in samples) and samples[0] != samples[1]


def test_search_goes_on_until_the_audit_finds_nothing(spark, monkeypatch):
    audit, attempts = near_vectors._missed_links, []

    def late(placed, count, attempt, threshold):
        attempts.append(attempt)
        # Stands for an audit that finds the link of the two vectors only in attempts 0 to 4.
        return audit(placed, count, attempt, threshold) if attempt > 4 else spark.createDataFrame([(0, 1)], "a long, b long")

    monkeypatch.setattr(near_vectors, "_missed_links", late)
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r["component_id"] for r in near_duplicate_vectors(table).collect()} == {0} and attempts == [0, 1, 2, 3, 4, 5]


def test_nearest_neighbours_reach_the_wanted_recall(spark):
    good, rows = vectors()
    matrix = np.array([v for _, v in good])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, true = 0, 0
    got = nearest_neighbours(table, table.where("vec_id % 9 = 0"), k=10).toPandas()
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(good)), distance))[:10]
        own = own.sort_values("rank")
        assert np.allclose(own.score, distance[own.vec_id]) and list(own["rank"]) == list(range(1, 11))
        found, true = found + len(set(best) & set(own.vec_id)), true + 10
    assert true == 10 * len(range(0, len(good), 9)) and found >= 0.9 * true
    few = nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id = 0")).collect()
    assert len(few) == 3


def test_components_of_chains_and_empty_tables(spark):
    edges = [(i, i + 1) for i in range(50)] + [(70, 60), (65, 70), (80, 80)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {60: 60, 65: 60, 70: 60}
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_duplicate_vectors(none).collect() == nearest_neighbours(none, none).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_conversation_digests(turns).collect() == []

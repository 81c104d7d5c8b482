"""Prefix tries, whitening and near-duplicate vectors against brute force, on small invented rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import prefix_trie as tries
from pedalytics.llm.eigen import characteristic_polynomial, eigenvectors, real_roots
from pedalytics.llm.prefix_trie import prefix_trie
from pedalytics.llm.similar_vectors import similar_vectors
from pedalytics.llm.whitening import in_steps, whiten

# Made-up chat turns, not real conversations.
TURNS = "conv_id long, turn long, role string, text string, depth string, key int"
VECTORS = "vec_id long, embedding array<double>, home int, size string"


def chats() -> list[tuple]:
    r = np.random.default_rng(2)
    rows = [(c, t, "user" if t % 2 else None, f"w{r.integers(2)} \t und" if t % 3 else None, "x", 1)
            for c in range(-3, 60) for t in range(r.integers(1, 6))]
    rows += [(c, t, "user", f"same {t}", "x", 1) for c in range(100, 140) for t in range(3)]
    rows += [(200, t, "user", f"same {min(t, 40)}", "x", 1) for t in range(50)] + [(201, t, "user", f"same {t}", "x", 1) for t in range(37)]
    return rows + [(300, None, "user", "first", "x", 1), (300, 0, "user", "second", "x", 1), (None, 0, "user", "no id", "x", 1),
                   (301, 0, "user", "first", "x", 1), (302, 1, "user", "twice", "x", 1), (302, 1, "user", "twice", "x", 1)]


def brute_trie(rows: list[tuple], others: list[int]) -> tuple[set, set]:
    turns = defaultdict(list, {c: [] for c in others})
    for c, t, role, text, *_ in sorted(rows, key=lambda x: (x[1] is not None, x[1] or 0)):
        if c is not None:
            turns[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, told in turns.items():
        for d in range(len(told) + 1):
            members[tuple(told[:d])].append(c)

    def below(node):
        return [x for x in members if x[:len(node)] == node]

    def children(node):
        return [x for x in members if len(x) == len(node) + 1 and x[:-1] == node]

    nodes = set()
    for node, ids in members.items():
        cost = sum((len(members[x]) - 1) * len(re.findall(r"\S+", x[-1][1])) for x in below(node) if x)
        nodes.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)),
                   sum(not children(x) for x in below(node)), cost))
    return nodes, {(c, min(members[tuple(told)]), len(told)) for c, told in turns.items()}


@pytest.mark.parametrize("size", [1 << 20, 40])
def test_trie_equals_brute_force_in_one_shard_and_in_many(spark, monkeypatch, size):
    monkeypatch.setattr(tries, "SHARD_TURNS", size)
    nodes, ends = prefix_trie(spark.createDataFrame(chats(), TURNS).repartition(3),
                              spark.createDataFrame([(500,), (0,), (None,)], "conv_id long"))
    want = brute_trie(chats(), [500])
    got = [tuple(x) for x in nodes.collect()], [tuple(x) for x in ends.collect()]
    assert (set(got[0]), set(got[1])) == want
    assert (len(got[0]), len(got[1])) == (len(want[0]), len(want[1]))


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_eigenvectors_from_the_exact_polynomial():
    x = np.random.default_rng(4).integers(-50, 50, (200, 12)) * np.arange(1, 13)
    a = x.T @ x
    roots, shift = real_roots(characteristic_polynomial(a.tolist()), 12)
    values, vectors = np.linalg.eigh(a.astype(float))
    assert np.allclose([root / 2**shift for root in roots], values[::-1], rtol=1e-12)
    assert np.allclose(np.abs((eigenvectors(a.tolist(), roots, shift) * vectors[:, ::-1]).sum(0)), 1)


@pytest.mark.parametrize("values", [[7, 7, 7, 0], [5, 5, 2, 2], [3, 0, 0, 0], [2**60, 1, 1, 1]])
def test_repeated_eigenvalues_get_orthogonal_vectors(values):
    a = np.diag(np.array(values, object)).tolist()
    roots, shift = real_roots(characteristic_polynomial(a), 4)
    found = eigenvectors(a, roots, shift)
    assert [round(root / 2**shift) for root in roots] == [x for x in values if x]
    assert np.allclose(found.T @ found, np.eye(len(roots)))
    assert np.allclose(np.array(a, float) @ found, found * [x for x in values if x])


def some_vectors() -> list[tuple]:
    r = np.random.default_rng(3)
    centres = r.standard_normal((6, 16))
    rows = [(k * 7 % 401, (centres[k % 6] * (1 + k % 3) + r.standard_normal(16) * (k % 4) / 10).tolist(), 1, "s") for k in range(300)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    return rows + [(1000 + k, v, None, None) for k, v in enumerate(odd)] + rows[:3] + [(None, [1.0] * 16, 1, "s")]


def test_whitened_components_equal_numpy(spark):
    rows = [row for row in some_vectors() if row[1] and len(row[1]) == 16 and np.isfinite(np.array(row[1], float)).all()]
    found = whiten(in_steps(spark.createDataFrame(some_vectors(), VECTORS).repartition(4), 1000), 5)
    x = np.floor(np.array([row[1] for row in rows]) * 1000).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = np.abs((x - x.mean(0)) @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1]))
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    got = sorted(found.rows.collect(), key=lambda row: (row.vec_id is not None, row.vec_id or 0))
    assert np.allclose(np.abs([row.whitened for row in got]), want[order])
    assert [int(row.deviation) for row in got] == ((len(x) * x - x.sum(0)) ** 2).sum(1)[order].tolist()
    assert found.n == len(rows) and found.identity_error < 1e-9
    assert np.allclose(found.explained, values[:-6:-1] / values.sum())


def test_whitening_without_variance_or_vectors(spark):
    same = whiten(in_steps(spark.createDataFrame([(1, [1.0, 2.0], 1, "s")] * 3, VECTORS), 64))
    assert [(row.vec_id, int(row.deviation), row.whitened) for row in same.rows.collect()] == [(1, 0, [])] * 3
    none = whiten(in_steps(spark.createDataFrame([(1, None, 1, "s")], VECTORS), 64))
    assert none.rows.count() == 0 and none.n == 0


def test_whitening_of_very_large_entries_stays_exact(spark):
    entries = [[2.0**39, 1.0], [-(2.0**39), 2.0], [3.0, 2.0**45], [1.0, 1.0]]
    found = whiten(in_steps(spark.createDataFrame([(k, v, 1, "s") for k, v in enumerate(entries)], VECTORS), 1))
    x = np.array([[min(int(c), 2**40) for c in v] for v in entries], object)
    assert [int(row.deviation) for row in found.rows.orderBy("vec_id").collect()] == ((4 * x - x.sum(0)) ** 2).sum(1).tolist()


def brute_links(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    whole = {i: np.array(v) for i, v, *_ in rows
             if i is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(whole)
    unit = np.array([whole[i] / np.linalg.norm(whole[i]) for i in ids])
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    root = np.arange(len(ids))
    for _ in ids:
        root = np.array([min(root[i], *root[linked[i]]) if linked[i].any() else root[i] for i in range(len(ids))])
    return {i: (0, i) for i, *_ in rows if i is not None} | {
        i: (int(n), ids[r]) for i, n, r in zip(ids, linked.sum(1), root)}


def test_similar_vectors_equal_brute_force(spark):
    rows = some_vectors()
    got = similar_vectors(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()
    want = brute_links(rows)
    assert len(got) == len(want)
    assert {row.vec_id: row.component_id for row in got} == {i: root for i, (_, root) in want.items()}
    assert all(row.kept == (row.vec_id == row.component_id) for row in got)
    found, links = sum(row.n_links for row in got), sum(n for n, _ in want.values())
    assert all(row.n_links <= want[row.vec_id][0] for row in got) and found >= 0.97 * links


def test_similar_vectors_of_an_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_links_are_found_at_the_threshold_itself(spark):
    r = np.random.default_rng(8)
    x = r.standard_normal((1500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    z = r.standard_normal(x.shape)
    z -= (z * x).sum(1)[:, None] * x
    z /= np.linalg.norm(z, axis=1)[:, None]
    rows = [(2 * k + side, v.tolist(), 1, "s") for k in range(len(x))
            for side, v in enumerate((x[k], 0.9001 * x[k] + np.sqrt(1 - 0.9001**2) * z[k]))]
    found = similar_vectors(spark.createDataFrame(rows, VECTORS)).where(F.col("n_links") == 1).count() / len(rows)
    assert found > 0.9


def test_no_link_is_lost_between_blocks(spark, monkeypatch):
    r = np.random.default_rng(9)
    x = r.standard_normal((500, 16))
    z = r.standard_normal(x.shape)
    z -= (z * x).sum(1)[:, None] * x / (x * x).sum(1)[:, None]
    z *= (np.linalg.norm(x, axis=1) / np.linalg.norm(z, axis=1))[:, None]
    cosine = np.tile([0.8999, 0.9001, 0.91, 0.95], 125)[:, None]
    crowd = x[0] + r.standard_normal((300, 16)) / 5
    rows = [(k, v.tolist(), 1, "s") for k, v in enumerate(np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * z, crowd]))]
    monkeypatch.setattr("pedalytics.llm.similar_vectors.BLOCK", 400)
    got = similar_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in got} == brute_links(rows)


def test_an_id_with_several_vectors_is_linked_if_any_of_them_is(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [1.0, 0.1, 0.0]), (2, [0.1, 1.0, 0.0]), (3, [0.0, 1.0, 0.1]), (4, [0.0, 0.0, 1.0])]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(row) for row in got.collect()} == {(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)}

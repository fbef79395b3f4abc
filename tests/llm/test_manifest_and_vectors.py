"""Dataset manifest, vector clusters and vector links against plain loops, on made-up rows with odd ones among them."""

import hashlib
import math

import numpy as np
import pytest

from tidemill.llm import clusters, manifest, vector_links

random = np.random.default_rng(3)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a Merkle tree and, for each leaf, its siblings on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            first = a - a % 8
            paths[i].append(("".join(nodes[first:a]), "".join(nodes[a + 1 : first + 8])))
        nodes, at = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [a // 8 for a in at]
    return nodes[0], paths


def test_manifest_equals_plain_trees(spark):
    ids = [None, None, 7, 7, 7, -3, 1 << 62, *random.choice(100_000, 1_200, replace=False).tolist()]
    rows = [(i, [None, "", "de", "en", "en", "en"][k % 6], f"Text {k if i != 7 else 0}", k % 3) for k, i in enumerate(ids)]
    rows += [(5, "xx", None, 1)]  # a group of one
    found = manifest.build_manifest(spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf int"), ["doc_id", "lang", "text"], carry=["leaf"])

    groups = {}
    for i, lang, text, _ in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))
        groups.setdefault(lang, []).append((-(1 << 63) if i is None else i, leaf, i))
    trees = [(sorted(groups[g], key=lambda leaf: leaf[:2]), *tree([leaf[1] for leaf in sorted(groups[g], key=lambda leaf: leaf[:2])])) for g in sorted(groups, key=lambda g: (g is not None, g))]
    root, tops = tree([subroot for _, subroot, _ in trees])
    expected = [(i, leaf, subroot, root, path + top) for (leaves, subroot, paths), top in zip(trees, tops) for (_, leaf, i), path in zip(leaves, paths)]
    got = [(r.doc_id, r.manifest.leaf, r.manifest.subroot, r.manifest.root, [tuple(step) for step in r.manifest.path]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    folded = found.select(manifest.fold_proof(found.manifest.leaf, found.manifest.path).alias("r")).distinct().collect()
    assert [r.r for r in folded] == [root]


def test_manifest_of_nothing(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "doc_id long, lang string"), ["doc_id"]).count() == 0


def plain_clusters(rows, k, rounds, size):
    rows = [(i, [math.floor(8 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(rows, key=lambda r: sha(f"1:{r[0]}"))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        nearest = [j for _, j in assign()]
        for j in set(nearest):
            own = [v for (_, v), at in zip(rows, nearest) if at == j]
            centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return sorted((i, j, d, centroids[j]) for (i, _), (d, j) in zip(rows, assign()))


@pytest.mark.parametrize("size", [3, 6])
def test_clusters_equal_a_plain_loop(spark, size):
    rows = [(i, (random.normal(size=size) + 3 * (i % 4)).tolist()) for i in range(300)] + [(1, [0.5] * size), (2, [0.5] * size)]
    rows += [(900, None), (901, []), (902, [1.0] * (size + 1)), (903, [math.nan] * size), (904, [None] * size)]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=7, size=size, scale=8).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == plain_clusters(rows, 7, 3, size)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(s.distance for s in found if s.cluster == r.cluster) for r in found)


def test_few_vectors_and_none_cluster(spark):
    few = clusters.cluster_vectors(spark.createDataFrame([(None, [1e300, -1.0]), (4, [0.0, 0.0])], "vec_id long, embedding array<double>"), size=2)
    assert sorted(r.distance for r in few.collect()) == [0, 0]
    assert clusters.cluster_vectors(few.selectExpr("vec_id", "array(1.0D) embedding"), size=2).count() == 0


def plain_links(rows):
    links, root = [0] * len(rows), list(range(len(rows)))
    units = [np.array(v) / np.abs(v).max() if v and all(map(math.isfinite, v)) and any(v) else None for _, v in rows]
    for a, one in enumerate(units):
        for b, other in enumerate(units[:a]):
            if one is None or other is None or len(one) != len(other):
                continue
            if one @ other >= 0.95 * np.linalg.norm(one) * np.linalg.norm(other):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    least = {r: min((i for (i, _), s in zip(rows, root) if s == r and i is not None), default=None) for r in set(root)}
    return sorted(((i, links[k], least[root[k]], i == least[root[k]]) for k, (i, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize(("cell_rows", "chunk_rows"), [(15, 1_000), (60, 30)])
def test_links_equal_all_pairs(spark, monkeypatch, cell_rows, chunk_rows):
    """Many small cells, and few that are split into chunks; a third of the rows are near copies."""
    monkeypatch.setattr(vector_links, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_links, "CHUNK_ROWS", chunk_rows)
    centres = random.normal(size=(6, 5))
    near = centres[0] + 0.05 * random.normal(size=(100, 5))
    spread = centres[random.integers(0, 6, 200)] + random.choice([0, 0.2, 0.6], 200)[:, None] * random.normal(size=(200, 5))
    rows = [(i, v.tolist()) for i, v in enumerate([*near, *spread])]
    rows += [(900, None), (901, []), (902, [0.0] * 5), (903, [math.nan] * 5), (904, [1.0]), (905, [3.0]), (None, [1.0] * 5), (3, [1e300] * 5)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_links(rows)


def test_nothing_links(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

"""Merkle manifests against a plain tree over all leaves."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from larkspur.llm import jobs
from larkspur.llm.manifest import build_manifest, folded_root, leaf_digest, siblings_digest
from tests.llm.conftest import SCHEMA, make_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root, and the (before, after) siblings of every leaf from its own level upwards."""
    paths = [[] for _ in leaves]
    level = [(x, [i]) for i, x in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(x for x, _ in run[:at]), "".join(x for x, _ in run[at + 1:])))
        level = [(digest(*(x for x, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], paths


def plain_manifest(rows):
    """(id, leaf, subroot, root, path) of (id, text, source) rows."""
    groups = defaultdict(list)
    for i, text, source in rows:
        groups[source].append((i is not None, i or 0, leaf(i, text), i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x for _, _, x, _ in sorted(groups[s])]) for s in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return sorted(((i, x, subroot, root, path + upper) for s, (subroot, paths), upper in zip(names, trees, above)
                   for (_, _, x, i), path in zip(sorted(groups[s]), paths)), key=str)


def found(frame):
    got = build_manifest(frame, ("doc_id", "text")).collect()
    return sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in got), key=str)


def test_odd_rows(docs, no_docs):
    assert found(docs) == plain_manifest([r[:3] for r in make_rows()])
    kept = build_manifest(docs, ("doc_id", "text"), keep=("size", "odd.name")).collect()
    assert len(kept) == len(make_rows()) and {r["odd.name"] for r in kept} == {"x", None}
    assert build_manifest(no_docs, ("doc_id", "text")).count() == 0


def test_trees_of_every_height(spark):
    sizes = [1, 16, 17, 256, 257, 4096, 4097, 70_000]
    rows = [(i * 10 + at, f"text {i}", f"of {n}" if n > 1 else None) for at, n in enumerate(sizes) for i in range(n)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string, source string")) == plain_manifest(rows)


def test_many_sources(spark):
    rows = [(i, "same", f"site{i // 2}") for i in range(700)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string, source string")) == plain_manifest(rows)


def test_witness_tells_a_changed_row(docs):
    changed = docs.withColumn("other", leaf_digest(F.col("doc_id"), F.concat(F.coalesce("text", F.lit("")), F.lit("."))))
    for r in build_manifest(changed, ("doc_id", "text"), keep=("other",)).select(
            "root", folded_root(F.col("leaf"), F.col("path")).alias("own"), siblings_digest(F.col("path")).alias("proof"),
            "path", folded_root(F.coalesce("other", F.lit("")), F.col("path")).alias("changed")).collect():
        assert r["own"] == r["root"] != r["changed"]
        assert r["proof"] == digest(*(a + b for a, b in r["path"]))


def test_manifest_job_finds_tampered_documents(spark, tmp_path):
    rows = [(i, "ABC" if i % 2 else "abc", "en", None, i) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = jobs.dataset_manifest(spark, str(tmp_path)).join(
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), "doc_id").withColumn(
        "presented", jobs.held_out("doc_id")).collect()
    assert all(r["verified"] == (not r["presented"] or r["text"] == "abc") for r in got)
    assert 0 < sum(not r["verified"] for r in got) < 50

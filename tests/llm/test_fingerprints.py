"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from larkspur.llm import fingerprints
from larkspur.llm.fingerprints import QUARTERS, RADIUS, close_links, deal, fingerprint, grow_tree, similar_fingerprints
from tests.llm.conftest import make_rows, make_text

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), seed=42).intdigest() for i in range(max(len(words) - 2, 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, links):
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def near(random, base, n, bits):
    flips = random.integers(0, 64, (n, bits)).astype(np.uint64)
    return base ^ np.bitwise_xor.reduce(np.uint64(1) << flips, axis=1)


def made_up(seed, n=3000):
    """Random fingerprints, a chain of near ones, a dense group, and many that share a quarter."""
    random = np.random.default_rng(seed)
    values = random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
    for i in range(100, 200):
        values[i] = near(random, values[i - 1], 1, RADIUS)[0]
    values[300:1200] = near(random, values[0], 900, 3)
    values[1300:2300] = (values[1300:2300] & ~QUARTERS[2]) | (values[5] & QUARTERS[2])
    return np.unique(values)


def test_fingerprints():
    texts = [r[1] for r in make_rows()] + ["a", "A b", "a B c", "éÉ ß", "x " * 70_000]
    assert [fingerprint((t or "").encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_search_finds_what_all_pairs_find():
    for seed in range(3):
        values = made_up(seed)
        links = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= RADIUS, 1))
        found = [pair for quarter in QUARTERS for pair in zip(*close_links(values, quarter))]
        assert groups(values, found) == groups(values, links)


def test_every_close_pair_meets_in_a_shard():
    values = made_up(7)
    links = {tuple(p) for p in np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= RADIUS, 1)).tolist()}
    met, dealt = set(), 0
    for quarter in QUARTERS:
        tree = grow_tree(values[::3], quarter, 30)
        assert sum(node is None for node in tree) > 10
        for _, rows in deal(tree, values):
            held = set(rows.tolist())
            dealt += len(held)
            met |= {p for p in links if p[0] in held and p[1] in held}
    assert met == links and dealt > len(values) * len(QUARTERS)


def test_groups_of_documents(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD", 64)
    base = [make_text(400, i) for i in range(30)]
    rows = [(i, t) for i, t in enumerate(base)] + [(100 + i, t + " end") for i, t in enumerate(base)]
    rows += [(500 + i, t) for i, t in enumerate([None, "", " \t", "one two", "ONE two"])] + [(None, base[0]), (7, base[8])]
    got = similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    values = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    root = groups(values, np.argwhere(np.bitwise_count(values[:, None] ^ values) <= RADIUS))
    least = {}
    for (i, _), r in zip(rows, root):
        if i is not None:
            least[r] = min(i, least.get(r, i))
    expected = sorted(((i, int(v.astype(np.int64)), None if i is None else least[r]) for (i, _), v, r in zip(rows, values, root)),
                      key=str)
    assert sorted((tuple(r) for r in got), key=str) == expected
    assert sum(i != c for i, _, c in expected) > 20
    assert similar_fingerprints(docs).count() == len(make_rows()) and similar_fingerprints(no_docs).count() == 0

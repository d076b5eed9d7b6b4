"""Corpus operations against plain Python on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larkspur.llm import jobs, line_dedup, quality
from larkspur.llm.decontamination import find_contained
from larkspur.llm.exact_copies import find_copies
from larkspur.llm.license_notices import evaluate, find_licenses
from larkspur.llm.line_dedup import CuckooFilter, add_documents, drop_repeated_lines, new_index, remove_documents
from larkspur.llm.mixing import mix_sources
from larkspur.llm.near_duplicates import near_duplicates
from larkspur.llm.quality import fit_quality, score_quality
from larkspur.llm.secret_spans import find_secrets, secret_spans, text_likeness
from larkspur.llm.sharding import assign_shards
from larkspur.llm.token_counts import PrefixCounter, count_tokens, longest_prefix, tokens_in_prefix
from tests.llm.conftest import SCHEMA, make_rows, make_text

WHITE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_has_the_count_of_the_library(vocabulary):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    library = Tokenizer.from_file(vocabulary)
    pieces = ["the", "'ll", "'re", " ", "  ", "\n", "<|endoftext|>", "<|end", "é", "日本", "½", "!!", "ing", "7"]
    pick = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(pick.choice(pieces, 6))
        steps = counter.steps(text).tobytes()
        counts = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
        assert [tokens_in_prefix(steps, i) for i in range(len(text) + 1)] == counts, text
        assert longest_prefix(steps, 3) == max((i for i, n in enumerate(counts) if n <= 3))


def test_token_counts_of_odd_rows(docs, no_docs, vocabulary):
    got = count_tokens(docs, vocabulary, 50, keep=("doc_id", "size", "odd.name")).collect()
    assert len(got) == len(make_rows())
    rows = {r["doc_id"]: r for r in got}
    assert rows[25]["n_tokens"] == rows[26]["n_tokens"] == 0 and rows[0]["size"] == "clash"
    assert 0 < rows[29]["fitting_chars"] < 300 < rows[29]["n_tokens"]
    assert count_tokens(no_docs, vocabulary, 50).count() == 0


def test_token_count_job_stores_every_prefix(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.token_counts(spark, str(tmp_path))
    stored = spark.read.parquet(os.path.dirname(got.inputFiles()[0])).collect()
    assert len(stored) == got.count() == len(make_rows())
    for r in stored:
        assert tokens_in_prefix(r["prefix_steps"], len(r["prefix_steps"])) == r["n_tokens"]
        assert tokens_in_prefix(r["prefix_steps"], r["fitting_chars"]) <= jobs.SEQUENCE_TOKENS


def test_exact_copies(docs, no_docs):
    groups = defaultdict(list)
    for row in make_rows():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    named = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, named[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    got = find_copies(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])
    assert find_copies(no_docs).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, no_docs, width, percent):
    sets = defaultdict(list)
    for row in make_rows():
        w = words(row[1])
        if row[0] is not None:
            sets[row[0]].append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    root = {i: i for i in sets}
    for _ in root:
        for a in sets:
            for b in sets:
                if any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(docs, words=width, percent=percent).collect()
    assert len(got) == len(make_rows())
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == root
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]
    assert near_duplicates(no_docs).count() == 0


def test_groups_larger_than_a_block(spark):
    base = make_text(300, 5).split()
    rows = [(i, " ".join([*base[:i % 290], f"edit{i}", *base[i % 290 + 1:]])) for i in range(600)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}


def kept_lines(rows, min_docs=5):
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(line.strip(WHITE)) >= 40 and i is not None:
                holders[line.strip(WHITE).translate(LOWER)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= min_docs}
    return Counter((i, "\n".join(x for x in (t or "").split("\n")
                                 if i is None or keeper.get(x.strip(WHITE).translate(LOWER), i) == i)) for i, t, *_ in rows)


def test_line_dedup_follows_documents_in_and_out(spark, docs, no_docs):
    index = add_documents(new_index(shards=3), docs)

    def now(frame):
        return Counter((r["doc_id"], r["text"]) for r in drop_repeated_lines(frame, index).collect())

    rows = make_rows()
    assert now(docs) == kept_lines(rows) and now(docs) != Counter((r[0], r[1] or "") for r in rows)
    for gone in ({37}, {36, 35}):  # first the document that keeps the line, then too many for it to be repeated
        index = remove_documents(index, spark.createDataFrame([(i,) for i in gone], "doc_id long"))
        rows = [r for r in rows if r[0] not in gone]
        assert now(spark.createDataFrame(rows, SCHEMA)) == kept_lines(rows)
    back = [r for r in make_rows() if r[0] in (35, 36)]
    index = add_documents(index, spark.createDataFrame(back, SCHEMA))
    assert now(spark.createDataFrame(rows + back, SCHEMA)) == kept_lines(rows + back)
    assert drop_repeated_lines(no_docs, add_documents(new_index(), no_docs)).count() == 0


def test_cuckoo_filter_grows_and_forgets():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 70_000, dtype=np.uint64) * np.uint64(2)
    cuckoo = CuckooFilter()
    for part in np.array_split(hashes[:60_000], 30):
        cuckoo.insert(part)
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert cuckoo.contains(hashes[:60_000]).all() and cuckoo.contains(hashes[60_000:]).mean() < 0.001
    cuckoo.delete(hashes[:60_000:2])
    assert cuckoo.contains(hashes[1:60_000:2]).all() and cuckoo.contains(hashes[:60_000:2]).mean() < 0.001


def test_line_index_gets_more_shards(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 20)
    rows = [(i, "\n".join(f"A line that documents share, number {n:05} of many." for n in range(i % 10, 300))) for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    index = add_documents(add_documents(new_index(shards=1), frame.where("doc_id < 20")), frame.where("doc_id >= 20"))
    assert index.shards == 16
    assert Counter((r["doc_id"], r["text"]) for r in drop_repeated_lines(frame, index).collect()) == kept_lines(rows)


def test_shards_depend_on_the_key_alone(docs, no_docs):
    got = assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = assign_shards(docs.repartition(5), [1.0, 1.0, 2.0]).collect()
    assert {(r["doc_id"], r["shard"]) for r in got} == {(r["doc_id"], r["shard"]) for r in again}
    sizes = {r[0]: (len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in make_rows()}
    assert all((r["size"], r["text_crc32"]) == sizes[r["doc_id"]] for r in got)
    assert assign_shards(no_docs, [1.0]).count() == 0


def test_mix_meets_its_targets(spark, docs, no_docs):
    rows = [(i, make_text(1 + i % 37, i), "abcd"[min(i % 9, 3)]) for i in range(900)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5.0, 2.0, 1.0)).collect()
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        assert r["taken"] == r["size"] * r["copies"] <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert target["d"] == pytest.approx(5 / 2 * target["b"]) or any(
        target[s] == pytest.approx(3 * r["source_size"]) for r in got for s in [source[r["doc_id"]]])
    odd = mix_sources(docs, (5.0, 2.0, 1.0)).collect()
    assert len(odd) == len(make_rows()) and all(r["taken"] <= 3 * r["size"] for r in odd)
    assert mix_sources(no_docs, (1.0,)).count() == 0


def test_mix_takes_documents_as_often_as_intended(spark):
    draws, n = 40, 400  # sources that are alike but for the keys, each a draw of its own
    rows = [(draw * n + i, "w " * (1 + i * i % 900), f"{draw:02}{'ab'[i % 4 == 0]}") for draw in range(draws) for i in range(n)]
    taken, chance = np.zeros(n), np.zeros(n)
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1.0, 2.0)).collect():
        taken[r["doc_id"] % n] += r["copies"] - int(r["target"] / r["source_size"])
        chance[r["doc_id"] % n] = r["inclusion"]
    assert ((chance > 0) & (chance < 1)).all() and len(np.unique(chance.round(3))) > 50
    off = (taken - draws * chance) / np.sqrt(draws * chance * (1 - chance))
    assert abs(off.mean()) < 0.15 and 0.8 < off.std() < 1.2
    longest = np.argsort([len(t) for _, t, _ in rows[:n]])[-100:]
    assert abs(off[longest].mean()) < 0.4 and chance[longest].mean() > chance.mean() + 0.01


def test_targets_stop_at_the_limit(spark):
    sizes = {"a": 10, "b": 500, "c": 0, "d": 40, None: 7}
    frame = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())],
                                  "doc_id long, text string, source string")
    weights = dict(zip(["a", "b", "c", "d", None], [5.0, 2.0, 1.0, 5.0, 2.0]))
    left, open_sources, expected = 557.0, set(sizes), {}
    while True:  # share out what is left by weight, until no source is above three times its size
        level = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if weights[s] * level > 3 * sizes[s]}
        if not above:
            break
        expected |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3.0 * sizes[s] for s in above)
        open_sources -= above
    expected |= {s: weights[s] * level for s in open_sources}
    got = {list(sizes)[r["doc_id"]]: r["target"] for r in mix_sources(frame, (5.0, 2.0, 1.0)).collect()}
    assert got == pytest.approx(expected)


def test_items_are_found_in_long_documents(spark, docs, no_docs):
    rows = make_rows()
    long = next(r[1] for r in rows if r[0] == 29).split()
    items = [(1, " ".join(long[20_000:20_030])), (2, " ".join(long[50:70] + ["other"])), (3, "two, WORDS!"),
             (4, " ".join(long[10:20] + ["x"] * 10)), (5, None), (6, "..."), (7, make_text(60, 6))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_contained(docs, bench).collect()}
    assert got == {(29, 1), (29, 2), (28, 3), (6, 7)}
    assert find_contained(docs, bench.limit(0)).count() == 0 and find_contained(no_docs, bench).count() == 0


def test_containment_equals_comparing_all_pairs(spark):
    pick = np.random.default_rng(8)
    texts = [make_text(int(n), i).split() for i, n in enumerate(pick.integers(1, 400, 60))]
    items = []
    for i in range(60):
        source = texts[int(pick.integers(60))]
        start, size = int(pick.integers(len(source))), int(pick.integers(1, 40))
        item = source[start:start + size]
        if i % 3 == 0:  # some shingles differ
            item = [*item[:-1], "other", *item[-1:]]
        items.append((i, " ".join(item)))

    def shingles(w):
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}

    def holds(text, item):
        if len(item) < 5:
            return any(text[i:i + len(item)] == item for i in range(len(text) - len(item) + 1))
        return 10 * len(shingles(item) & shingles(text)) >= 8 * len(shingles(item))

    expected = {(d, i) for d, text in enumerate(texts) for i, item in items if holds(text, item.split())}
    got = find_contained(spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected and len(expected) > 40


def test_quality_separates_held_out_prose_from_debris(spark, docs):
    def text(i):
        prose = make_text(20 + i % 50, i)
        return prose if i % 3 else prose.replace(" ", "## ")

    rows = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None), (6, 0)],
                                   "doc_id long, quality int")
    model = fit_quality(rows, labels, sample=250)
    scores = {r["doc_id"]: r["score"] for r in score_quality(rows, model).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, model).collect())
    unlabelled = fit_quality(rows, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, unlabelled).collect()} == {0.5}


def test_every_word_has_a_vector_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(quality, "FREQUENT", 100)
    rows = [(i, "the cat and the dog " + make_text(10, i)) for i in range(200)]
    vectors = quality.word_vectors(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(vectors.hashes) == 4
    hashes = np.unique(quality._words(pa.array([t for _, t in rows])).hashes)
    found = vectors.of(hashes)
    assert len(hashes) > 1500 and np.allclose(np.linalg.norm(found[vectors.rows(hashes) >= 0], axis=1), 1, atol=1e-5)


def test_quality_of_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.quality_scores(spark, str(tmp_path)).count() == 0


def test_license_expressions():
    assert evaluate("MIT OR GPL-2.0 AND CC-BY-NC-4.0") == (frozenset({"mit", "gpl-2.0", "cc-by-nc-4.0"}), 0.9)
    assert evaluate("(MIT OR GPL-2.0) AND CC-BY-NC-4.0")[1] == 0.2
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0 */")[1] == pytest.approx(0.7)
    assert evaluate("(MIT") == evaluate("MIT AND (") == (frozenset({"mit"}), 0.9)
    assert evaluate("") is None and evaluate("AND") is None


def test_license_notices(spark, docs, no_docs):
    rows = [(1, "All rights-reserved. all RIGHTS reserved"), (2, "CC BY-NC"), (3, "x SPDX-License-Identifier: MIT OR Zlib"),
            (4, "éall rights reserved")]
    got = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["n_words"]) == (2, 0, 3, 6)
    assert (got[2]["base_labels"], got[2]["labels"]) == ("cc-by", "cc-by,cc-by-nc")
    assert (got[3]["n_base"], got[3]["labels"], got[3]["score"]) == (0, "mit,zlib", 0.9)
    assert got[4]["n_base"] == 0 and got[4]["first_word"] is None
    assert find_licenses(docs).count() == len(make_rows()) and find_licenses(no_docs).count() == 0


def test_secrets(spark, docs, no_docs):
    # Made-up credentials.
    rows = [(1, 'é PassWord : "abc123" token=short'), (2, "AKIA" + "Q7" * 8 + " AKIAQ7"), (3, "0123456789abcdef" * 2),
            (4, "see zK8fQ2vX9bLw4TnR7yHc1JdP5sGm0E here"), (5, "getElementsByClassNameAndTagName2")]
    got = {r["doc_id"]: r["spans"] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "assign:2:20", 2: "access:0:20", 3: "hex:0:32", 4: "random:4:34", 5: ""}
    assert text_likeness("a" * 30) > 0.05
    assert all(r["spans"] == "" for r in find_secrets(docs).collect()) and find_secrets(no_docs).count() == 0


def test_patterns_of_secrets_in_random_texts():
    # Made-up credentials and near misses.
    parts = ["password", "Api_Key", "token", ":", "=", " ", '"', "abc", "12345", "AKIA", "AKIA" + "Z9" * 9, "0f" * 13, "\n", "é", "-"]
    pick = np.random.default_rng(6)
    for _ in range(400):
        text = "".join(pick.choice(parts, 12))
        expected = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[aA][pP][iI]_?[kK][eE][yY]|[tT][oO][kK][eE][nN])["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) > 5]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        got = secret_spans(text, 0.001)
        assert [s for s in got if s[1] < 3] == sorted(expected), text
        assert not any(a < d and c < b for a, kind, b in got if kind == 3 for c, other, d in got if other < 3)


def test_ruled_lines_are_no_secrets(spark):
    rows = [(1, "-" * 19 + "1"), (2, "total\n" + "_" * 30 + "7\n"), (3, "/-" * 12)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["spans"] for r in got] == [""] * 3
    assert text_likeness("-" * 19 + "1") == text_likeness("-" * 20) == 1.0


def test_random_keys_without_digits_are_secrets():
    key = "zKqfQwvXmbLwhTnRpyHcsJdPgsGmuE"  # made up
    words = " ".join(f"/usr/share/{make_text(1, i)}/getElementsByClassName" for i in range(200))
    assert secret_spans(f"see {key} here", 0.001) == [(4, 3, 34)]
    assert secret_spans(words, 0.001) == []
    mixed = "zK8fQ2vX9bLw4TnR7yHc"  # made up; found however many long words stand around it
    assert secret_spans(f"{mixed} {words}", 0.001) == secret_spans(mixed, 0.001) == [(0, 3, 20)]


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline

    rows = [(i, make_text(40, i).capitalize() + ".", "en", "ab"[i % 2], 1) for i in range(60)]
    rows += [(i, make_text(40, i).replace(" ", "## "), "en", "a", 1) for i in range(60, 90)]
    rows += [(90, rows[3][1] + " x", "en", "a", 1), rows[4], (None, make_text(40, 400).capitalize() + ".", "en", "a", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, rows[7][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, stages = frame, dict(corpus_pipeline.STAGES)
    for name, expected in (("quality", {*range(60), 90, None}), ("near_duplicates", {*range(60), None}),
                           ("decontamination", {*range(60), None} - {7})):
        left = stages[name](spark, left, str(tmp_path)).checkpoint()
        assert {r["doc_id"] for r in left.collect()} == expected and left.columns == frame.columns
    assert left.count() == 60
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.col("shard").isNull()).count() == 0


def test_pipeline_keeps_texts_and_all_columns(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, make_text(40, i), "ab"[i % 2], i * 0.5, f"x{i}", i, "old") for i in range(80)]
    frame = spark.createDataFrame(
        rows, "doc_id long, text string, source string, score double, `odd.name` string, size int, Shard string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bench = spark.createDataFrame([(1, "not there")], "item_id long, text string")
    for name, docs in (("some", frame), ("none", frame.limit(0))):
        for table, content in (("documents", docs), ("labels", labels), ("benchmark", bench)):
            content.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert got.columns == [*frame.columns, "shard_", "slot"]
    found = [tuple(r) for r in got.collect()]
    assert {r[:7] for r in found} <= set(rows) and len(found) > 60
    assert len({r[7:] for r in found}) == len(found) and all(0 <= r[7] < jobs.SHARDS for r in found)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_stages_tell_documents_apart_without_their_ids(spark, tmp_path):
    import corpus_pipeline

    texts = [make_text(40, i) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[0] + " x"), (7, texts[1]), (7, texts[2]), (3, texts[2] + " x"),
            (None, texts[3]), (8, texts[3]), (9, texts[4]), (9, texts[5]), (5, ""), (5, ""), (6, ""), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, texts[0]), (2, texts[4])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_near_duplicates(spark, frame, str(tmp_path)).checkpoint()
    got = Counter((r["doc_id"], r["text"]) for r in left.collect())
    first = next(t for i, t in got if i is None and t)  # either of two near copies without an id
    assert first in (texts[0], texts[0] + " x")
    assert got == Counter([(None, first), (7, texts[1]), (3, texts[2] + " x"), (8, texts[3]), (9, texts[4]),
                           (9, texts[5]), (5, ""), (6, ""), (None, None)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, left, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in clean) == got - Counter([(None, first), (9, texts[4])])

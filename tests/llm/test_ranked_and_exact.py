"""Ranked search, exact deduplication and importance resampling against plain-Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakepulse.llm import exact, importance, search
from lakepulse.llm.ranks import with_places

DOCS = "doc_id long, text string, score long, rank string, terms int, digest int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c).lower() for c in range(65, 91)})


def words_of(text):
    return WORD.findall((text or "").translate(UPPER))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "own", 1, 2) for i, t in rows], DOCS)


def queries(spark, rows):
    return spark.createDataFrame(rows, "item_id string, text string")


def random_texts(seed, n):
    """Made-up texts with odd separators, capitals beyond ASCII, very long words and repeats."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "é", "ßX", "漢字", "long" * 30, "z" * 47, "z" * 48, "Ab", "ab"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = ["".join(w + rng.choice([" ", ", ", "\n", "-", "\x00"]) for w in rng.choices(vocabulary, weights, k=rng.choice([1, 3, 25, 60]))) for _ in range(n)]
    return texts + [None, "", " ,\t", texts[0], "w1 " * 30_000]


# --- ranked search


def expected_ranks(rows, items, most):
    counts = [(i, Counter(words_of(t))) for i, t in rows]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for w, df in held.items()}
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 50 + 50 * c.total() * n_docs // total
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 20 * length)) for w in set(words_of(text)) if w in c)
            if score:
                scores.append((-score, i))
        found += [(item, place + 1, i, -s) for place, (s, i) in enumerate(sorted(scores)[:most])]
    return sorted(found)


@pytest.mark.parametrize("shard_docs, window, block_terms", [(1 << 15, 1 << 12, 500_000), (1024, 64, 6)])
def test_search_finds_the_best_of_all_documents(spark, monkeypatch, shard_docs, window, block_terms):
    monkeypatch.setattr(search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(search, "WINDOW_DOCS", window)
    rows = list(enumerate(random_texts(1, 2500)))
    items = [("a", "w0 w1 W2"), ("b", "w30, w38 é 漢字"), ("c", "nowhere"), ("d", None), ("e", "w0"), ("f", "LONG" * 30 + " ab w5 w6 w7 w8")]
    got = search.rank_documents(docs(spark, rows), queries(spark, items), 20, block_terms)
    assert sorted(tuple(r) for r in got.collect()) == expected_ranks(rows, items, 20)


def test_search_over_odd_and_empty_tables(spark):
    some = queries(spark, [("a", "x"), ("a", "y"), (None, "x")])
    rows = [(None, "x"), (3, "x"), (3, "x"), (4, "y"), (5, "z"), (6, "z"), (7, None)]
    got = {(r.item_id, r.rank): r.doc_id for r in search.rank_documents(docs(spark, rows), some).collect()}
    assert got == {("a", 1): 4, ("a", 2): None, ("a", 3): 3, ("a", 4): 3, (None, 1): None, (None, 2): 3, (None, 3): 3}
    assert search.rank_documents(docs(spark, []), some).count() == 0
    assert search.rank_documents(docs(spark, rows), queries(spark, [])).count() == 0


def test_long_lists_are_looked_up_only_where_they_can_still_matter():
    ids = np.arange(10_000)
    common, rare = np.full(10_000, 5), np.full(4, 1000)
    shard = search.Shard(ids, np.concatenate([ids, [7, 8, 5000, 9000]]), np.repeat([0, 1], [10_000, 4]), np.concatenate([common, rare]))
    best = search.Best(2)
    shard.search([0, 1], best)
    assert best.ids.tolist() == [7, 8] and best.scores.tolist() == [1005, 1005]
    assert not shard.sums.any()


# --- exact deduplication


def test_verdicts_name_the_newest_document_of_every_text(spark, scratch, monkeypatch):
    monkeypatch.setattr(exact, "HOT_SHARE", 3)  # the copies of "x" count as hot
    rows = [(i, "x") for i in range(40)] + [(50, None), (51, ""), (52, "y"), (52, "y"), (None, "y"), (None, "alone"), (53, "X"), (54, "z" * 300_000)]
    digests = exact.text_digests(docs(spark, rows)).checkpoint()
    index = exact.DigestIndex(spark, f"{scratch}/index", 4)
    for load in exact.newest_first(digests, 3):
        index.add(load)
    groups = defaultdict(set)
    for i, text in rows:
        groups[text or ""].add(i)
    newest = lambda ids: max(ids, key=lambda i: -1 if i is None else i)
    want = {(i, newest(ids), len(ids), i == newest(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in index.verdicts(digests).collect()]
    assert len(got) == len(want) and set(got) == want


def test_index_outlives_its_session_and_lets_only_new_texts_through(spark, scratch):
    index = exact.DigestIndex(spark, f"{scratch}/index", 4)
    first = exact.keep_new(docs(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None)]), index)
    assert sorted((r.doc_id, r.rank) for r in first.collect()) == [(2, "own"), (3, "own")]
    spark.sql(f"DROP TABLE {index.name}")  # what a new session knows: the files alone
    again = exact.DigestIndex(spark, f"{scratch}/index", 16)
    assert again.buckets == 4 and again.table().count() == 2
    second = exact.keep_new(docs(spark, [(9, "a"), (4, "b"), (3, None)]), again)
    assert [r.doc_id for r in second.collect()] == [4]
    assert exact.keep_new(docs(spark, []), again).count() == 0


def test_index_is_joined_without_a_shuffle_of_its_own(spark, scratch):
    index = exact.DigestIndex(spark, f"{scratch}/index", 8)
    index.add(exact.text_digests(docs(spark, [(i, str(i)) for i in range(100)])))
    new = exact.text_digests(docs(spark, [(1, "1")])).groupBy("digest").count()
    plan = new.join(index.table().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("SortMergeJoin"):].split("text_digests")[0]
    assert "LeftAnti" in plan and scan.count("Exchange hashpartitioning") <= 2 and "Bucketed: true" in plan


# --- importance resampling


def expected_draw(rows, target):
    def buckets(text):
        w = words_of(text)
        return [zlib.crc32(" ".join(w[i: i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    found = [(i, len(words_of(t)), buckets(t)) for i, t in rows]
    s, t = Counter(b for f in found for b in f[2]), Counter(b for text in target for b in buckets(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for i, n, features in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        out[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, n, _ in found if n >= 20), key=lambda i: (-out[i][2], i))
    for place, i in enumerate(able[: 5 * len(able) // 100]):
        out[i][3] = place + 1
    return out


def test_draw_follows_the_written_out_rule(spark):
    rows, target = list(enumerate(random_texts(2, 400))), ["w3 w4 w5 É", None, "z" * 48 + " w1 " + "long" * 30]
    got = importance.draw_like_target(docs(spark, rows), queries(spark, [("a", t) for t in target]))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == expected_draw(rows, target)


def test_draw_over_odd_and_empty_tables(spark):
    target = queries(spark, [("a", "w1 w2")])
    assert importance.draw_like_target(docs(spark, []), target).count() == 0
    long = "w1 w2 " * 12
    rows = [(None, long), (None, long), (3, long), (3, long), (4, "")] * 10
    got = importance.draw_like_target(docs(spark, rows), queries(spark, [])).collect()
    assert len(got) == 50 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert all(r.weight == 0 and r["rank"] is None for r in got if r.doc_id == 4)


def test_places_count_on_over_all_ranges(spark):
    placed = with_places(spark.range(1000).selectExpr("id", "id % 10 AS tens"), "tens", "id").collect()
    want = sorted(((r.tens, r.id) for r in placed))
    assert {(r.tens, r.id): r.place for r in placed} == {key: k + 1 for k, key in enumerate(want)}

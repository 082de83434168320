"""Operators on rows built here, against plain-Python versions of what they compute."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakepulse.llm import decontamination, language, mixing, neighbours, quality, simhash, tokens, warc

DOCS = "doc_id long, text string, source string, lang string, word string, count int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, l, "own", 1) for i, t, s, l in rows], DOCS)


def sentence(rng, words, n):
    return " ".join(rng.choices(words, k=n))


# --- near-duplicates


def test_masks_cover_every_pair_of_positions():
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks()]
    assert len(masks) == 7
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_fingerprint_links_are_exactly_the_near_pairs_components(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 3, 12, (1 << 64) - 1}
    for value in list(prints)[:40]:
        for _ in range(3):
            value ^= sum({1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 3]))})
            prints.add(value)
    near = {a: [b for b in prints if (a ^ b).bit_count() <= 2] for a in prints}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.link_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long"))
    found = {r.node & (1 << 64) - 1: r.component for r in simhash.connected_components(links).collect()}
    for a in prints:
        reached, waiting = {a}, [a]
        while waiting:
            waiting += (new := set(near[waiting.pop()]) - reached)
            reached |= new
        assert found.get(a, signed(a)) == min(map(signed, reached))


def test_copies_share_a_group_and_one_stays(spark):
    long = sentence(random.Random(1), ["alpha", "beta", "gamma", "delta"], 300)
    rows = [(5, long, "a", "en"), (2, long.upper(), "b", None), (9, None, None, None), (8, " \n", "a", "en"), (4, "quite other words", "a", "en")]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs(spark, rows)).collect()}
    assert found == {5: 2, 2: 2, 9: 8, 8: 8, 4: 4}
    kept = simhash.keep_one_of_each(docs(spark, rows + rows))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 8] and kept.columns == docs(spark, rows).columns
    assert simhash.near_duplicate_groups(docs(spark, [])).count() == 0


def test_different_texts_stay_without_ids_and_under_one_id(spark):
    rng = random.Random(4)
    one, two, three, four, five = (sentence(rng, [f"{name}{i}" for i in range(50)], 200) for name in "abcde")
    rows = [(None, one, "a", "en"), (None, two, "a", "en"), (None, two, "a", "en"), (7, three, "a", "en"), (7, four, "a", "en"), (3, four.upper(), "a", "en"), (7, five, "a", "en"), (None, five, "a", "en")]
    kept = simhash.keep_one_of_each(docs(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, one), (0, two), (7, three), (3, four.upper()), (7, five)])


# --- benchmark passages


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c.isdigit() and c < "\x80" or "a" <= c <= "z" or c >= "\x80" else " " for c in lowered).split(" ")


@pytest.mark.parametrize("block_bytes", [16 << 20, 700])
def test_passages_equal_a_search_of_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    vocabulary = ["the", "of", "É", "é", "Ab", "ab", "x1", "rare", "word", "ever"]
    items = [(i, sentence(rng, vocabulary, n)) for i, n in enumerate([14, 12, 10, 3, 1, 25])] + [(6, ""), (7, None), (8, "..")]
    rows = [(i, f"{sentence(rng, vocabulary, rng.randint(0, 30))}, {rng.choice(items)[1]}-{sentence(rng, vocabulary, 5)}", "a", "en") for i in range(40)]
    rows += [(40, None, "a", "en"), (41, "", "a", "en"), (42, ".", "a", "en"), (43, items[0][1] + " " + items[0][1], "a", "en")]
    expected = {}
    for doc, text, *_ in rows:
        words, hit, found = [w for w in plain_words(text) if w], set(), set()
        for item, passage in items:
            wanted = [w for w in plain_words(passage) if w]
            n = min(10, len(wanted))
            for window in {tuple(wanted[i: i + n]) for i in range(len(wanted) - n + 1)} if n else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at: at + n]) == window:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        expected[doc] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs(spark, rows), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    clean = decontamination.drop_contaminated(docs(spark, rows), benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, e in expected.items() if not e[1]}
    assert decontamination.find_passages(docs(spark, rows), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_passages(docs(spark, []), benchmark).count() == 0


# --- mixing


def test_targets_share_the_excess_until_none_is_above(spark):
    sizes = {"a": 10, "b": 500, "c": 20, "d": 900, None: 7, "é": 40}
    names = sorted((n for n in sizes if n), key=lambda n: n.encode()) + [None]
    weights = {n: (1, 2, 3)[i % 3] for i, n in enumerate(names)}
    target, open_names, left = {}, set(names), float(sum(sizes.values()))
    while True:
        share = left / sum(weights[n] for n in open_names)
        full = {n for n in open_names if share * weights[n] > 3 * sizes[n]}
        if not full:
            break
        target |= {n: 3.0 * sizes[n] for n in full}
        open_names -= full
        left = sum(sizes.values()) - sum(target.values())
    target |= {n: share * weights[n] for n in open_names}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: pytest.approx(r.target) for r in found.collect()} == target


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None]), "en") for i in range(600)] + [(600, None, "a", None), (601, "w " * 3000, "a", "en")]
    plan = mixing.plan_mix(docs(spark, rows)).collect()
    taken, target = defaultdict(int), {}
    for r in plan:
        assert r.size == len((rows[r.doc_id][1] or "").split()) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert len(plan) == len(rows) and all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs(spark, rows).repartition(3)).collect()))
    mixed = mixing.mix_sources(docs(spark, rows))
    assert mixed.count() == sum(r.copies for r in plan) and mixed.columns == docs(spark, rows).columns
    assert mixing.plan_mix(docs(spark, [])).count() == 0


def test_documents_are_drawn_at_their_stated_chances(spark):
    """Three lengths in one source that draws half of its words: short ones more often."""
    sizes = [5, 300, 1500]
    rows = [(i, "w " * sizes[i % 3], "a", "en") for i in range(1500)] + [(5000, "w " * 450_000, "b", "en")]
    drawn = [mixing.plan_mix(docs(spark, rows), (1.0, 3.5), seed=seed).where("source = 'a'").collect() for seed in (1, 2)]
    total = sum(sizes) * 500
    share = drawn[0][0].target / total
    mean = sum(s * s / (s + mixing.MIDDLE_WORDS) for s in sizes) / sum(sizes)
    assert 0.2 < share < 0.8
    for size in sizes:
        chance = share + share * (1 - share) * (mean - size / (size + mixing.MIDDLE_WORDS))
        rate = sum(r.copies for plan in drawn for r in plan if r.size == size) / 1000
        assert abs(rate - chance) < 0.05
    assert chance < share < share + share * (1 - share) * mean


def test_copies_of_one_text_do_not_fill_a_sample(spark):
    from lakepulse.llm.textdata import row_share

    rows = spark.range(60_000).selectExpr("id AS doc_id", "CASE WHEN id < 50000 THEN 'copy' ELSE string(id) END AS text")
    for limit in (2_000, 20_000):
        assert abs(rows.where(row_share(rows, limit, 60_000)).count() - limit) < limit / 10


# --- neighbours


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 6)).round(1)
    vectors[200:700] = vectors[200]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 6), (2002, [math.nan] * 6), (2003, [None] * 6), (2004, [math.inf] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table.where("vec_id % 100 = 0"), table, shard_rows=400, block_rows=8).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for query in range(0, 1500, 100):
        away = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        assert found[query] == [i for i in np.lexsort((np.arange(1500), away)) if i != query][:10]
    assert len(found) == 15
    twice = neighbours.nearest(table.where("vec_id % 100 = 0"), table.unionAll(table), shard_rows=800, block_rows=8)
    assert {(r.query_id, r["rank"]): r.vec_id for r in twice.collect()} == {(q, k + 1): v for q, ids in found.items() for k, v in enumerate(ids)}
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few).count() == 6 and neighbours.nearest(few.limit(0), few).count() == 0
    loose = neighbours.nearest(table.where("vec_id % 100 = 0"), table, factor=3.0).count()
    assert loose == 150


# --- token files


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    odd = ["Don't  stop\tnow\n ΑΣ ΑΣ. It's <|endoftext|>x", "é é ́a", "", None, "naïve 12 345 #!?", "word " * 9000]
    rows = [(i * 7 % 11, t, "a", "en") for i, t in enumerate(odd)]
    tokens.write_tokens(docs(spark, rows), str(tmp_path / "ids"), path)
    found = tokens.read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    whole, start = Tokenizer.from_file(path), 0
    for (doc, text, *_), r in zip(sorted(rows, key=lambda r: r[0]), found, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]
        assert (r.doc_id, r.start, r.n_tokens, r.tokens) == (doc, start, len(ids), ids)
        start += len(ids)
    files = [pq.ParquetFile(p).metadata for p in (tmp_path / "ids").glob("*.parquet")]
    groups = [f.row_group(0) for f in files if f.num_rows]
    assert all("DELTA_BINARY_PACKED" in g.column(0).encodings and g.column(0).has_offset_index for g in groups)
    assert any(g.column(4).has_dictionary_page for g in groups)  # where ids repeat
    tokens.write_tokens(docs(spark, []), str(tmp_path / "none"), path)
    assert tokens.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_forms_of_a_word_are_encoded_once():
    words = tokens.WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    words.encode(pa.array(["Report, report.", "REPORT. (report)", None, "report, Report"]))
    assert sorted(map(str, words.words)) == ["", "(report)", ",", ".", "report"]


def test_word_forms_have_the_ids_of_the_whole_text(tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    # Made up for the test: letters and marks that join, change or end a word in unusual ways.
    stems = ["Né", "İz", "H\u0331", "T\u0308", "E\u0301", "\u212a", "It's", "<|endoftext|>", "<|ENDOFTEXT|>", "STRAẞE", "A1", "“A", "x\u00a0Y", "ŉǅ", "日本", "×", "ª", ""]
    ends = ["", ".", "'", "'S", "…", ".…", "”.", ".\u0301", ">\u0338", "|>", "_-", "\\1", "\x00"]
    texts = [" ".join(stem + end for end in ends) for stem in stems]
    monkeypatch.setattr(tokens, "CACHED_WORDS", 150)
    cased = Tokenizer(models.WordLevel({w: i for i, w in enumerate(["?", "Né", "né", "Né.", "."])}, unk_token="?"))
    cased.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    cased.save(str(tmp_path / "cased.json"))
    for path in (f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", str(tmp_path / "cased.json")):
        whole, words = Tokenizer.from_file(path), tokens.WordTokenizer(path)
        for part in (texts, texts[:4], texts[:4] + texts[9:], texts):  # new, known and forgotten words
            ids, lengths = words.encode(pa.array(part))
            found = np.split(ids, np.cumsum(lengths)[:-1])
            assert [f.tolist() for f in found] == [whole.encode(t, add_special_tokens=False).ids for t in part]


# --- learned models


def test_language_of_unseen_texts(spark):
    rng = random.Random(8)
    words = {"xx": ["tha", "ing", "was", "whe"], "yy": ["ción", "que", "los", "ñar"], "zz": ["sch", "über", "und", "ein"]}
    make = lambda lang: sentence(rng, ["".join(rng.choices(words[lang], k=2)) for _ in range(50)], 30)
    learn = [(i, make(lang), "a", lang) for i, lang in enumerate(["xx", "yy", "zz"] * 40)] + [(900, None, "a", "xx"), (901, "tha", "a", None)]
    model = language.train(docs(spark, learn))
    asked = [(i, make(lang), "a", lang) for i, lang in enumerate(["xx", "yy", "zz"] * 10)] + [(100, None, "a", "-"), (101, "12 !", "a", "-"), (102, "", "a", "-")]
    for r in language.identify(docs(spark, asked), model).collect():
        assert r.lang_pred == ("und" if r.lang == "-" else r.lang) and 0 <= r.score <= 1 and r.rejected == (r.lang == "-")
    nothing = language.identify(docs(spark, asked), language.train(docs(spark, [])))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_texts_in_a_language_not_learned_are_rejected(spark):
    """Invented languages of the same syllables, each with three that it prefers."""
    rng = random.Random(10)
    syllables, names = ["tha", "ing", "was", "que", "los", "dor", "sch", "und", "ein", "kko", "yly", "vuo"], ["xx", "yy", "zz", "new"]
    weights = {name: [5 if i // 3 == k else 1 for i in range(12)] for k, name in enumerate(names)}
    make = lambda lang: " ".join("".join(rng.choices(syllables, weights[lang], k=2)) for _ in range(200))
    model = language.train(docs(spark, [(i, make(lang), "a", lang) for i, lang in enumerate(names[:3] * 40)]))
    asked = [(i, make(lang), "a", lang) for i, lang in enumerate(names * 15)]
    found = language.identify(docs(spark, asked), model).collect()
    assert {(r.lang == "new", r.rejected) for r in found} == {(True, True), (False, False)}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(9)
    good = lambda: sentence(rng, ["plain", "words", "here", "and", "there,", "now."], rng.randint(1, 80))
    bad = lambda: rng.choice([lambda: "spam " * 60, lambda: good().upper() + "!!", lambda: good().replace(" ", "### ") + "###"])()
    rows = [(i, (good, bad)[i % 4 == 0](), "a", None) for i in range(400)]
    labelled = docs(spark, rows).withColumn("quality", (F.col("doc_id") % 4 != 0).cast("int"))
    model = quality.train(labelled.where("doc_id < 300"))
    found = quality.score_quality(docs(spark, [*rows[300:], (1000, None, "a", None), (1001, "", "a", None)]), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in found if r.doc_id < 1000]
    assert np.mean(right) > 0.9 and all(0 <= r.score <= 1 for r in found)
    assert quality.describe_texts(pa.array([None, "a a b"]))[:, quality.FEATURES.index("repeats")].tolist() == [0, 1 / 3]


# --- WARC derivatives


def capture(name, payload, more=""):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload
    return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: http://site.example/\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_derivatives_refer_to_their_response(spark):
    page = "<head><title>T &amp; U</title></head><p>One<br>two é</p><script>var x='<p>';</script><a href='/next'>three</a>".encode()
    rows = [(1, capture("urn:a", page, "WARC-Payload-Digest: sha1:ABC\r\n"), "x"), (2, None, "x"), (3, b"junk", "x"), (4, capture("urn:b", b""), "x")]
    found = warc.derive_records(spark.createDataFrame(rows, "page_id long, record binary, text string")).collect()
    assert [(r.page_id, r.record_type, r.refers_to) for r in sorted(found, key=lambda r: (r.page_id, r.record_type))] == [
        (1, "conversion", "<urn:a>"), (1, "metadata", "<urn:a>"), (4, "conversion", "<urn:b>"), (4, "metadata", "<urn:b>")]
    for r in found:
        head, block = warc.cut_headers(bytes(r.record))
        fields = dict(warc.parse_headers(head)[1])
        block = block[: int(fields["Content-Length"])]
        assert fields["WARC-Refers-To"] == r.refers_to and fields["WARC-Block-Digest"] == warc.digest(block)
        if r.page_id == 1 and r.record_type == "conversion":
            assert block.decode() == r.text == "One\ntwo é\nthree"
        if r.page_id == 1 and r.record_type == "metadata":
            facts = warc.parse_headers(b"\r\n" + block)[1]
            assert ("source-payload-digest", "sha1:ABC") in facts and ("outlink", "/next") in facts and ("title", "T & U") in facts

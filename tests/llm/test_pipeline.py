"""The corpus pipeline as a whole, on a small made-up corpus."""

import random

import corpus_pipeline
from lakepulse.llm import jobs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score string, _text int, rejected int"


def corpus(spark, folder):
    """Made-up texts in two languages, with a near copy, a benchmark passage, and texts without letters."""
    rng = random.Random(8)
    words = {"en": "the of and with house river light never under".split(), "de": "der und mit haus fluss licht niemals unter zwischen".split()}
    text = lambda lang: " ".join(f"{rng.choice(words[lang])}" for _ in range(120))
    rows = [(k, text(lang), lang, "a") for k, lang in enumerate(["en", "de"] * 30)]
    passage = text("en").split()[:12]
    rows += [(100, rows[0][1], "en", "a"), (101, f"{text('en')} {' '.join(passage)} {text('en')}", "en", "b"), (102, None, "en", "b"), (103, "12 34", None, None)]
    spark.createDataFrame([(*r, 1, "own", 2, 3) for r in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("x", " ".join(passage))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_what_it_should_and_keeps_own_columns(spark, scratch):
    corpus(spark, scratch)
    docs = given = jobs.table(spark, scratch, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == given.columns
        rows = docs.collect()
        assert {(r.score, r._text, r.rejected) for r in rows} == {("own", 2, 3)}
        kept.append({r.doc_id for r in rows})
    clean = set(range(60))
    assert kept[0] == clean | {100, 101} and kept[1] == clean | {101} and kept[2] == clean and kept[3] <= clean


def test_the_pipeline_ends_in_token_ids_of_what_was_kept(spark, scratch):
    corpus(spark, scratch)
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} <= set(range(60)) and found
    assert all(r.n_tokens == len(r.tokens) > 100 and r.tokens[-1] == 1 for r in found)
    ends = sorted((r.start, r.start + r.n_tokens) for r in found)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))

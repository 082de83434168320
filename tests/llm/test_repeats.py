"""The substring operators against every window compared with every other."""

import random
from collections import Counter

import numpy as np
import pytest

from lakepulse.llm.factoring import WINDOW_WORDS, factor, index_block, remove_repeated_passages
from lakepulse.llm.suffixes import WINDOW_BYTES, remove_repeated_bytes, sort_suffixes

SCHEMA = "doc_id long, text string, chunk string, bucket int"


def texts() -> list[tuple]:
    """Invented texts with shared passages, copies, loops and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, whole = [words(60) for _ in range(4)], words(90)
    rows = [f"{words(rng.randint(0, 60))} {rng.choice(shared)}\n{words(rng.randint(0, 60))}" for _ in range(30)]
    rows += [whole, whole, whole.replace(" ", "\t"), whole[:80] + "x" + whole[80:], "na " * 200, "naa " * 90, "é" * 120, "", " ", None, "one", words(20_000)]
    rng.shuffle(rows)
    return [(i, t, "own", 1) for i, t in enumerate(rows)]


def few_words() -> list[tuple]:
    """Invented texts of two words; half of them end with a shared passage, after which others go on."""
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choices(["na", "no"], k=n))
    shared = [words(50) for _ in range(6)]
    return [(i, f"{words(rng.randint(0, 40))} {rng.choice(shared)} {words(i % 2 * 20)}", "own", 1) for i in range(60)]


def spans(marks: list[bool]) -> list[tuple[int, int]]:
    edges = [i for i, (a, b) in enumerate(zip([False, *marks], [*marks, False])) if a != b]
    return list(zip(edges[::2], edges[1::2]))


def covered(length: int, begins: list[int], width: int) -> list[bool]:
    marks = [False] * length
    for b in begins:
        marks[b: b + width] = [True] * width
    return marks


def test_bytes_of_earlier_documents_are_removed(spark):
    rows, first, expected = texts(), {}, {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        begins = [i for i in range(len(data) - WINDOW_BYTES + 1) if first.setdefault(data[i: i + WINDOW_BYTES], doc) < doc]
        marks = covered(len(data), begins, WINDOW_BYTES)
        expected[doc] = (len(data), spans(marks), bytes(b for b, m in zip(data, marks) if not m))
    found = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == expected
    assert any(s for _, s, _ in expected.values())


@pytest.mark.parametrize("make", [texts, few_words])
def test_passages_found_anywhere_else_are_removed(spark, make):
    rows = make()
    words = {doc: [w.decode() for w in (text or "").encode().split()] for doc, text, *_ in rows}
    window = lambda w, i: tuple(w[i: i + WINDOW_WORDS])
    times = Counter(window(w, i) for w in words.values() for i in range(len(w) - WINDOW_WORDS + 1))
    expected = {}
    for doc, w in words.items():
        marks = covered(len(w), [i for i in range(len(w) - WINDOW_WORDS + 1) if times[window(w, i)] > 1], WINDOW_WORDS)
        expected[doc] = (len(w), spans(marks), " ".join(x for x, m in zip(w, marks) if not m))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r.kept) for r in found} == expected
    assert any(s for _, s, _ in expected.values())


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table_and_rows_without_id(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(100)))
    found = operator(spark.createDataFrame([(None, text, None, None), (7, text, None, None)], SCHEMA)).collect()
    assert {r.doc_id: len(r.spans) for r in found}[7] == 1


def test_rows_without_id_come_before_all_others(spark):
    text = " ".join(map(str, range(100)))
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # few chunks, so copies share one
    try:
        rows = [(doc, f"{text} {k}", None, None) for k, doc in enumerate([3, None, 7, 8, 9])]
        found = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r.doc_id for r in found if not r.spans] == [None]


def test_words_with_alike_hashes_are_told_apart(spark):
    """Made-up orders whose numbers agree in the lower half of their hashes."""
    common = [f"word{k}" for k in range(40)]
    rows = [(k, " ".join([*common[:20], order, *common[20:]]), None, None) for k, order in enumerate(["order139136", "order151377"])]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.spans for r in found] == [[], []]


def test_the_sort_finds_copies_that_are_stored_once():
    text = np.frombuffer(bytes(range(60)) + bytes(range(100, 160)), np.uint8)
    at, group = np.array([0, 1, 60, 61]), np.array([0, 0, 1, 1])
    left, final = sort_suffixes(text, at, group, np.array([True, True, False, False]))
    assert sorted(left) == [0, 1] and len(set(final)) == 2
    assert len(sort_suffixes(text, at, group, np.zeros(4, bool))[0]) == 0


def test_factoring_finds_copies_that_are_stored_once():
    words, begin, windows = np.arange(80, dtype=np.uint64), np.array([0, 40]), np.array([6, 6])
    elsewhere = index_block(words, begin, windows, np.array([2, 1]))
    assert factor(words, np.repeat([40, 80], 40), begin, windows, elsewhere).tolist() == [0b111111, 0]

"""Operators on very long texts and clashing column names, and against literal versions.  All texts are made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from sluice.llm.decontamination import BenchmarkIndex, benchmark_matches
from sluice.llm.hashing import shingle_hashes
from sluice.llm.language_id import visible_text
from sluice.llm.personal_data import find_spans
from sluice.llm.repeated_lines import drop_repeated_lines


def _literal_lines(rows: list[tuple], width: int = 3) -> dict:
    """What is left of each document, window by window."""
    rows = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))
    first, left = {}, {}
    for doc, text in rows:
        lines, gone = text.split("\n"), set()
        for at in range(len(lines) - width + 1):
            window = tuple(lines[at:at + width])
            if "".join(window).strip():
                of, begin = first.setdefault(window, (doc, at))
                if (of, begin) != (doc, at):
                    gone |= set(range(max(at, begin + width) if of == doc else at, at + width))
        left[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return left


def test_repeated_lines_equal_a_literal_version(spark):
    dice = random.Random(9)
    rows = [(i, "\n".join(dice.choices(["a", "b", " ", "c d"], [3, 2, 1, 1], k=dice.randint(0, 14)))) for i in range(40)]
    rows += [(50, "x\nx\nx\nx"), (51, "x\nx\nx\ny"), (None, "no\nid\nhere")]
    docs = spark.createDataFrame([(*r, "kept", 7, "l", 1) for r in rows], "doc_id long, text string, _row string, _left int, row string, doc int").repartition(3)
    got = drop_repeated_lines(docs, removed_col="gone")
    assert got.columns == [*docs.columns, "gone"]
    found = got.collect()
    assert {r.doc_id: r.text for r in found} == _literal_lines(rows)
    assert {(r._row, r._left, r["row"], r.doc) for r in found} == {("kept", 7, "l", 1)}
    assert {r.gone for r in found if r.doc_id == 50} == {1}


_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^<>]*>", re.S | re.I)


def test_visible_text_equals_one_pattern():
    dice = random.Random(3)
    parts = ["<!--", "-->", "<script>", "</script >", "<STYLE a>", "</style>", "<b>", "<", ">", " word ", "<scripted>", "\n"]
    for _ in range(3000):
        page = "".join(dice.choices(parts, k=9))
        assert visible_text(page) == _HIDDEN.sub(" ", page), page


@pytest.mark.parametrize("part", ["<!--", "<script>", "<style", "<", "<!-- a -->", "</script"])
def test_long_pages_take_little_time(part):
    start = time.process_time()
    visible_text(part * (10_000_000 // len(part)))
    assert time.process_time() - start < 40


@pytest.mark.parametrize("text", ["0" * 9_999_000 + ".1.1.1", "+4930123456789, tel 030 1234567; " * 300_000, "1.2.3.4 030-12-3456 " * 400_000])
def test_personal_data_in_long_texts(text):
    start = time.process_time()
    assert find_spans(text)
    assert time.process_time() - start < 120


def test_benchmark_phrases_far_apart_need_little_memory():
    dice = np.random.default_rng(2)
    item = dice.integers(0, 1 << 63, 60, dtype=np.uint64)
    words = dice.integers(0, 1 << 63, 2_000_000, dtype=np.uint64)
    for at in range(0, 1_990_000, 50_000):
        words[at:at + 6] = item[10:16]
    words[1_000_000:1_000_060] = item
    index = BenchmarkIndex([7], [shingle_hashes(item, 5)], 5)
    own = shingle_hashes(words, 5)
    assert index.matches(own, index.seeds(own), 80) == [(0, 1.0, 1_000_000)]


def test_benchmark_matches_equal_all_windows(spark):
    dice = random.Random(4)
    items = {i: dice.choices("abcdefghijklmnop", k=dice.choice([12, 30])) for i in range(6)}
    texts = {}
    for d in range(40):
        held = list(items[dice.randrange(6)])
        for _ in range(dice.choice([0, 0, 1, 3])):
            held[dice.randrange(len(held))] = "new"
        texts[d] = dice.choices("qrstuv", k=dice.randint(0, 20)) + held + dice.choices("qrstuv", k=dice.randint(0, 20))

    def runs(words: list[str]) -> Counter:
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    want = {}
    for d, words in texts.items():
        for i, item in items.items():
            size, own = min(len(item), len(words)), runs(item)
            similar = [(own & w).total() / (own | w).total() for w in (runs(words[a:a + size]) for a in range(len(words) - size + 1))]
            if max(similar) >= 0.8:
                want[d, i] = (round(max(similar), 9), similar.index(max(similar)))
    tables = [spark.createDataFrame([(k, " ".join(v)) for k, v in t.items()], f"{n} long, text string") for t, n in ((texts, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word) for r in benchmark_matches(*tables).collect()} == want
    assert len(want) > 10

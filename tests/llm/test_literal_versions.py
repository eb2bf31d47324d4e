"""Corpus operators against literal versions of their rules, on random odd texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from sluice.llm.fertility import vocabulary_quality
from sluice.llm.personal_data import find_spans
from sluice.llm.quality import QuadraticDiscriminant

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each pattern that pass their check."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: max(map(int, t.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
    }
    found = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, check)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if check(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_equals_its_patterns():
    dice = random.Random(21)
    parts = ["4111111111111111", "4111 1111-1111 1111", "a@b", "@", ".", "..", "-", " ", "+", "+4", "(", ")", "é", "٣", "0", "7", "12", "255", "256",
             "10.0.0.1", "x.y", "@c.de", "_%", "\n", "\t", "+49 30 123456", "1.2", "00012", "GB82WEST12345698765432", "tel ", "😀"]
    kinds = Counter()
    for _ in range(30_000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 12)))
        want = _plain_spans(text)
        assert [(s.kind, s.start, s.end) for s in find_spans(text) if s.base] == want, repr(text)
        kinds.update(kind for kind, _, _ in want)
    assert min(kinds[k] for k in ("email", "ip", "card", "phone")) > 500


def test_word_rules_equal_plain_counts(spark):
    dice = random.Random(22)
    words = ["a", "b", "c", "dé", "#x|", "<$>", "日本", " ", "\x1f", " ", "&&", "😀*", "long-word"]
    gaps = [" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x0c", "\n \n"]
    texts = [None, "", " \n", *("".join(dice.choice(words[:dice.randint(2, 13)]) + dice.choice(gaps) for _ in range(dice.randint(0, 150))) for _ in range(300))]
    want = {}
    for i, text in enumerate(texts):
        text = text or ""
        found = WORD.findall(text)
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[i] = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                   len(found) < 50 or 100 * len(repeated) > 50 * len(found))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = vocabulary_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert 20 < sum(w[-1] for w in want.values()) < len(want) - 20


def test_discriminant_equals_the_density_formula():
    dice = np.random.default_rng(23)
    rows = [dice.normal(k, 1 + k, (40 + 30 * k, 4)) @ dice.normal(size=(4, 4)) for k in range(2)]
    rows[1][:, 3] = 2.0  # a feature that is the same in a whole class
    shrinkage, points = 0.3, np.concatenate([*rows, np.zeros((1, 4))])
    model = QuadraticDiscriminant.fitted(
        np.array([float(len(r)) for r in rows]), np.stack([r.sum(0) for r in rows]), np.stack([r.T @ r for r in rows]), shrinkage)
    total = sum(map(len, rows))
    pooled = sum(len(r) * np.cov(r.T, bias=True) for r in rows) / total
    logs = []
    for r in rows:
        mixed = (1 - shrinkage) * np.cov(r.T, bias=True) + shrinkage * pooled
        cov = (1 - shrinkage) * mixed + shrinkage * np.diag(np.diag(mixed)) + 1e-4 * np.eye(4)
        away = points - r.mean(0)
        far = np.einsum("ni,ij,nj->n", away, np.linalg.inv(cov), away)
        logs.append(np.log(len(r) / total) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * far)
    np.testing.assert_allclose(model.scores(points), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))), rtol=1e-6, atol=1e-12)

"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, keys and personal data here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm.decontamination import benchmark_matches
from sluice.llm.fertility import vocabulary_quality
from sluice.llm.jaccard_join import near_duplicate_classes, set_tokens
from sluice.llm.language_id import page_languages
from sluice.llm.packing import best_two_fit, pack_documents
from sluice.llm.personal_data import find_spans, personal_data, span_digest
from sluice.llm.quality import fit_quality, held_out, labelled_documents, score_quality
from sluice.llm.repeated_bytes import drop_repeated_bytes, previous_factors
from sluice.llm.repeated_lines import drop_repeated_lines
from sluice.llm.secrets import find_secrets, secret_candidates
from sluice.llm.shared import tokenizer_file
from sluice.llm.vocabularies import byte_encoder

# Names that operators also use inside stand among the extra columns.
SCHEMA = "doc_id long, text string, lang string, source string, key long, row string, starts int"


def _words(seed: int, n: int) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdeorstn", k=dice.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, repeats inside a text, nulls and repeated rows."""
    passage = _words(1, 60)
    rows = [(i, _words(100 + i, 40 + 12 * i)) for i in range(12)]
    rows += [(20, rows[8][1]), (21, rows[8][1] + " more"), (22, "Start " + rows[9][1]), (23, rows[9][1].upper())]
    rows += [(30 + i, f"{_words(200 + i, 30)}\n{passage}\n{_words(300 + i, 30)}") for i in range(4)]
    rows += [(40, "ab " * 300), (41, None), (42, ""), (43, " \n\t "), (44, "two words"), (45, "Two  words"), (46, "x" * 5000)]
    rows += [(50, "a b c\nd e f\ng h i\nlast"), (51, "a b c\nd e f\ng h i\nother"), (51, "a b c\nd e f\ng h i\nother"), (None, "a b c\nd e f\ng h i\nno id"), (None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, 1, "r", 2) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("n", "percent", "group_size"), [(4, 85, 1024), (5, 80, 2)])
def test_near_duplicates_equal_all_pairs(monkeypatch, docs, texts, n, percent, group_size):
    monkeypatch.setattr("sluice.llm.jaccard_join.GROUP_SIZE", group_size)
    rows = [(i, _shingles(t, n)) for i, t in texts if i is not None]
    component = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_duplicate_classes(docs, n, percent).where("doc_id is not null").collect()
    assert Counter(map(tuple, got)) == Counter((i, len(s), component[i]) for i, s in rows)


def test_near_duplicates_in_large_families(monkeypatch, spark):
    monkeypatch.setattr("sluice.llm.jaccard_join.GROUP_SIZE", 4)
    dice, base = random.Random(11), _words(12, 70).split()
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(dice.choice([0, 1, 2, 3, 4])):
            words[dice.randrange(70)] = f"new{dice.randrange(9)}"
        rows.append((i, " ".join(words)))
    sets, component = [_shingles(t, 5) for _, t in rows], list(range(60))
    links = [(i, j) for i in range(60) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(12))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == list(enumerate(component))
    assert 2 < len(set(component)) < 58


@pytest.mark.parametrize("percent", [60, 85, 100])
def test_similar_sets_share_the_tokens_they_need(percent):
    """Sets of all sizes are cut in one call; each pair as different as the percentage allows must still meet."""
    dice = np.random.default_rng(3)
    sets, pairs = [], []
    for size in [*range(1, 90), 130, 400, 401, 3000]:
        values = dice.integers(0, 1 << 64, 2 * size, np.uint64)
        common = -(-size * percent // 100)
        swapped = size * (100 - percent) // (100 + percent)
        pairs += [(len(sets), len(sets) + 1), (len(sets), len(sets) + 2)]
        sets += [np.sort(values[:size]), np.sort(values[:common]), np.sort(values[swapped:size + swapped])]
    keys, tokens, needs = set_tokens([(7 * i, s) for i, s in enumerate(sets)], percent)
    own = [dict(zip(tokens[keys == 7 * i].tolist(), needs[keys == 7 * i].tolist(), strict=True)) for i in range(len(sets))]
    for a, b in pairs:
        shared = own[a].keys() & own[b].keys()
        assert sum(1 / max(own[a][t], own[b][t]) for t in shared) > 0.999


def test_only_sets_near_a_border_are_cut_for_two_classes():
    """Small sets have a token per shingle and class."""
    sizes = range(10, 40)
    keys, _, _ = set_tokens([(n, np.arange(n, dtype=np.uint64) << np.uint64(50)) for n in sizes], 80)
    times = [int((keys == n).sum()) // n for n in sizes]
    assert set(times) == {1, 2} and times.count(1) >= len(sizes) // 3


def test_near_duplicates_take_any_id(spark):
    text, least = _words(7, 50), -(1 << 63)
    rows = [(least, text), (5, text), (least + 9, "other " + _words(8, 50)), (None, _words(9, 50)), (None, text)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter([(least, least), (5, least), (least + 9, least + 9), (None, None), (None, least)])


def test_previous_factors_equal_a_plain_search():
    dice = random.Random(5)
    for letters, size in [("ab", 300), ("a", 200), ("abcdefgh", 400), ("a\0", 250)]:
        block = "".join(dice.choices(letters, k=40))
        data = ("".join(dice.choices(letters, k=size)) + block + "x" + block * 3).encode()
        starts = np.array([i for i in range(len(data) - 70) if i % 7])
        lengths, places = previous_factors(np.frombuffer(data, np.uint8), starts, 70)
        for at, start in enumerate(starts):
            common = [next((n for n in range(70) if data[s + n] != data[start + n]), 70) for s in starts[:at]]
            assert lengths[at] == max(common, default=0)
            assert not lengths[at] or common[places[at]] == lengths[at]


@pytest.mark.parametrize("most_runs", [1 << 14, 1])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_bytes_equal_brute_force(monkeypatch, docs, texts, keep_first, most_runs):
    monkeypatch.setattr("sluice.llm.repeated_bytes.SORTED_RUNS", most_runs)
    window = 80
    known = [(i, (t or "").encode()) for i, t in texts]
    if keep_first:
        known = list(dict.fromkeys(known))
    known.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    every = Counter(t[s:s + window] for _, t in known for s in range(len(t) - window + 1))
    seen, want = set(), {}
    for i, t in known:
        gone = bytearray(len(t))
        for s in range(len(t) - window + 1):
            part = t[s:s + window]
            if part in seen if keep_first else every[part] > 1:
                gone[s:s + window] = b"\1" * window
            seen.add(part)
        want[i, len(t)] = (sum(gone), bytes(c for c, g in zip(t, gone, strict=True) if not g))
    for r in drop_repeated_bytes(docs, window, keep_first).collect():
        assert want[r.doc_id, r.n_bytes] == (r.n_removed, bytes(r.kept))


def test_repeated_lines_leave_the_first_place(docs, texts):
    got = {(r.doc_id, r.text): r.gone for r in drop_repeated_lines(docs, removed_col="gone").collect()}
    assert got[None, "a b c\nd e f\ng h i\nno id"] == 0
    assert got[50, "last"] == 3 and got[51, "other"] == 3
    assert (41, None) in got and (42, "") in got and sum(map(bool, got.values())) == 2


def test_packing_is_a_round_trip(docs, texts):
    size = 64
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = Counter()
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = list(range(len(ids), 0, -size))[::-1]
        want.update((i, k, max(0, end - size), min(size, end), zlib.crc32(ids[max(0, end - size):end])) for k, end in enumerate(cuts))
    rows = pack_documents(docs, size).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size


def test_best_two_fit_comes_close_to_the_bound():
    lengths = np.random.default_rng(3).integers(1, 2048, 5000)
    bins, offsets = best_two_fit(lengths, 2048)
    assert np.bincount(bins, lengths).max() <= 2048
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_byte_encoder_equals_the_tokenizer():
    tokenizer, encode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), byte_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    dice = random.Random(5)
    pieces = ["a", " ", "  ", "\n", "\t", "é", "12", "'s", "!", "\x1f", "\x85", "　", "日本", "\r\n", "ing", "\U0001f600", "\xa0"]
    for _ in range(2000):
        text = "".join(dice.choices(pieces, k=12))
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_benchmark_passages_are_found(spark, docs, texts):
    item = _words(1, 60)
    changed = item.split()
    changed[30] = "else"
    items = spark.createDataFrame([(1, item), (2, _words(9, 50)), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    extra = spark.createDataFrame([(60, " ".join(changed)), (61, " ".join(item.split()[:30]))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(docs.select("doc_id", "text").unionByName(extra), items).collect()}
    assert {k for k in found if k[1] == 1} == {(30, 1), (31, 1), (32, 1), (33, 1), (60, 1)}
    assert found[30, 1] == 1 and found[60, 1] == pytest.approx(51 / 61)
    assert {k[0] for k in found if k[1] == 5} == {44, 45}


def test_personal_data_spans():
    text = "é a@b.example.com, 4111 1111 1111 1111 or 4111111111111112; +49 (30) 1234-5678, 999.1.1.1 10.0.0.1 IBAN GB82 WEST 1234 5698 7654 32"
    assert {(s.kind, text[s.start:s.end], s.base) for s in find_spans(text)} == {
        ("email", "a@b.example.com", True), ("card", "4111 1111 1111 1111", True), ("phone", "+49 (30) 1234-5678", True),
        ("ip", "10.0.0.1", True), ("iban", "GB82 WEST 1234 5698 7654 32", False)}
    assert [s.kind for s in find_spans("call 030 1234567")] == ["phone"] and not find_spans("item 030 1234567")
    assert not find_spans("@" * 1000 + "1" * 100_000)


def test_texts_shorter_than_a_benchmark_item_match_it(spark):
    item = _words(1, 60).split()
    texts = {1: item[:-1], 2: item[5:], 3: item[:30], 4: item}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.similarity, r.first_word, r.n_words) for r in benchmark_matches(docs, items).collect()}
    assert found == {1: (55 / 56, 0, 59), 2: (51 / 56, 0, 55), 4: (1.0, 0, 60)}


@pytest.mark.parametrize("iban", ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
@pytest.mark.parametrize("text", ["{}", "{} BIC ABCDGB2L", "{} 2024", "REF AB12 {} EUR 5", "{0} {0}"])
def test_bank_accounts_end_where_their_country_says(iban, text):
    # Published sample numbers in made-up sentences.
    text = text.format(iban)
    assert [text[s.start:s.end] for s in find_spans(text) if s.kind == "iban"] == [iban] * text.count(iban)


def test_personal_data_digest(docs, texts):
    rows = span_digest(personal_data(docs)).collect()
    assert len(rows) == len(texts) and all(r.spans == "" for r in rows)


def test_quality_learns_from_labels(spark):
    good = [(i, _words(i, 60)) for i in range(120)]
    bad = [(i, " ".join(f"{w}%%%" for w in _words(i, 60).split())) for i in range(200, 320)]
    docs = spark.createDataFrame([*good, *bad, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad] + [(None, 1), (5, None)], "doc_id long, quality int")
    learned = labelled_documents(docs, labels)
    # Texts stay where they are read; the join with the labels moves their statistics only.
    assert learned.columns == ["statistics", "label"]
    model = fit_quality(learned)
    rows = score_quality(docs, model).withColumn("held", held_out("doc_id")).where("held and doc_id < 400").collect()
    assert len(rows) > 20 and all((r.score >= 0.3) == (r.doc_id < 200) for r in rows)
    assert fit_quality(labelled_documents(docs, labels.where("quality = 1"))) is None


def test_vocabulary_quality_base_counts(docs, texts):
    rows = {r.doc_id: r for r in vocabulary_quality(docs).collect()}
    assert rows[40].n_words == 300 and rows[40].n_repeat_words == 300 and rows[40].base_failed
    assert rows[5].kept and rows[5].word_chars == len(texts[5][1].replace(" ", ""))
    assert not rows[41].kept and rows[41].n_words == 0


def test_vocabulary_quality_compares_texts_of_similar_length(spark):
    dice = random.Random(4)
    many = _words(1, 600).split()
    # Poor texts have few different words, but are so long that short good texts have no higher entropy.
    good = [(i, " ".join(dice.choices(many, k=60 * 2 ** (i % 6)))) for i in range(300)]
    poor = [(1000 + i, " ".join(dice.choices(many[20 * i:20 * i + 60], k=1500))) for i in range(25)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in good + poor], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + poor] + [(None, 0), (1, None)], "doc_id long, quality int")
    for known in (labels, None):
        kept = {r.doc_id for r in vocabulary_quality(docs, labels=known).where("kept").collect()}
        assert not any(i >= 1000 for i in kept) and len(kept) >= 290


def test_secrets(spark, docs):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(i, f'set token = "{key[i:]}{key[:i]}" here') for i in range(20)] + [(100 + i, f"number {4000000000000000 + i} paid") for i in range(20)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), path_col=None).collect()
    assert {r.doc_id for r in found} == set(range(20))
    assert find_secrets(docs).count() == 0


def test_keys_of_known_services_are_kept_in_prose(spark):
    # All keys are made up.  The reviewed findings hold assigned secrets, and batch codes in prose that look like keys.
    dice, capitals = random.Random(6), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    reviewed = [(i, f'set token = "{dice.getrandbits(160):040x}" here') for i in range(60)] + [(100 + i, f"we left {''.join(dice.choices(capitals, k=20))} in the notes") for i in range(60)]
    labelled = secret_candidates(spark.createDataFrame(reviewed, "doc_id long, text string"), path_col=None).selectExpr("*", "if(doc_id < 100, 1.0, 0.0) label")
    keys = ["AKIA" + "QZ7XK2MB4TRW6LPC", "AKIA" + "QZHXKGMBFTRWALPC", "ghp_" + "a1B2c3D4e5F6" * 3]
    rows = [*((i, f"we left {key} in the notes") for i, key in enumerate(keys)), (3, f"clone https://{keys[2]}@git.example.com/x"), (4, "we left QZ7XK2MB4TRW6LPCAKIA in the notes")]
    found = {r.doc_id: r.value for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), labelled, path_col=None).collect()}
    assert found == {**dict(enumerate(keys)), 3: f"//{keys[2]}"}


def test_placeholders_are_no_secrets_and_short_passwords_are(spark):
    # Made-up secrets among placeholders and a published sample key.
    dice = random.Random(8)
    rows = [(i, f'set token = "{dice.getrandbits(160):040x}" here') for i in range(60)] + [(100 + i, f"the order {dice.randrange(10**15, 10**16)} was paid") for i in range(60)]
    odd = ['token = "00000000-0000-0000-0000-000000000000"', "api_key: your_access_token_goes_here_1", "key AKIAIOSFODNN7" + "EXAMPLE in the manual", 'secret = "3f2b8c1d-9a4e-4b6f-8d7c-5e1a2b3c4d5e"', f"checksum {dice.getrandbits(160):040x}", "password: required"]
    short = 'password = "hunter2-Xk9"'
    rows += [(200 + i, t) for i, t in enumerate([*odd, short])]
    found = {r.doc_id: r.value for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), path_col=None, least=0.0).collect()}
    assert found[206] == "hunter2-Xk9" and not set(found) & set(range(200, 206))
    kept = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), path_col=None).collect()}
    assert kept - {206} == set(range(60))


def test_page_languages(spark):
    english, german = "the house and the garden with this thing ", "das haus und der garten mit dieser sache "
    docs = spark.createDataFrame([("en", english * 20), ("de", german * 20), (None, "x")], "lang string, text string")
    page = '<html lang="{}"><script>der die das</script><body>{}</body></html>'
    pages = spark.createDataFrame(
        [(1, "http://a.example.com/x", page.format("en", english)), (2, "http://b.example.de", page.format("en", german * 3)), (3, None, None), (4, "http://[bad", ""), (5, "http://b.example.de/2", page.format("de", german))],
        "page_id long, url string, html string")
    got = {r.page_id: r.language for r in page_languages(pages, docs).collect()}
    assert len(got) == 5 and (got[1], got[2], got[5]) == ("en", "de", "de")
    assert page_languages(pages, docs.where("lang is null")).where("language is not null").count() == 0


def test_a_foreign_page_stands_out_on_a_host_of_any_size(spark):
    english, german = "the house and the garden with this thing ", "das haus und der garten mit dieser sache "
    docs = spark.createDataFrame([("en", english * 20), ("de", german * 20)], "lang string, text string")
    page = '<html lang="en"><body>{}</body></html>'
    for n in (100, 100_000):
        many = spark.range(n).selectExpr("id page_id", "'http://big.example.com/x' url", f"'{page.format(english * 5)}' html")
        # Elsewhere, one in a thousand declarations is wrong and other languages are common.
        other = spark.range(n).selectExpr("-2 - id page_id", "concat('http://h', id % 500, '.example.org') url", f"if(id % 1000 = 0, '{page.format(german * 5)}', if(id % 2 = 0, '{page.format(english * 5)}', '{german * 5}')) html")
        one = spark.createDataFrame([(-1, "http://big.example.com/y", page.format(german * 5))], "page_id long, url string, html string")
        got = page_languages(many.union(other).union(one), docs).where("page_id = -1").first()
        assert got.language == "de" and got.probability > 0.9


@pytest.mark.parametrize("operator", [
    near_duplicate_classes, drop_repeated_bytes, drop_repeated_lines, pack_documents, personal_data, vocabulary_quality, find_secrets,
    lambda d: benchmark_matches(d, d, item_id_col="doc_id"), lambda d: score_quality(d, None), lambda d: page_languages(d.selectExpr("doc_id page_id", "text url", "text html"), d),
])
def test_empty_tables_give_empty_results(empty, operator):
    assert operator(empty).count() == 0

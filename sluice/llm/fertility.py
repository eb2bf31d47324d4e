"""Quality rules on how well public vocabularies cover a text, beside simple repetition rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.hashing import shingle_hashes, word_blocks
from sluice.llm.shared import map_batches, tokenizer_file
from sluice.llm.vocabularies import byte_encoder, known_characters
from sluice.sinks.work import stored

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
#: What is held against a band, and its limits: so far below the lower or above the upper quartile.
COMPARED = ("chars_per_token", "fallback_share", "entropy_gap")
LIMITS = tuple(f"{m}_{side}" for m in COMPARED for side in ("below", "above"))
WIDTHS = (0.5, 0.75, 1.0, 1.25, 1.5, 1.75, 2.0, 2.5, 3.0, 4.0, 5.0)
#: Very long texts still differ in entropy; this is the 1 / sqrt(tokens) that their spread is like.
LEAST_SPREAD = 0.01
_SPACES = " \t\n\x0b\x0c\r"
_DROP_SPACES = str.maketrans("", "", _SPACES)
_SYMBOLS = "#*$%&|<>"

# First code point of each script's main block, in order, with the script that starts there.
SCRIPTS = (
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1E00, "latin"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])


def script_of(text: str) -> str:
    """The script that most characters outside ASCII punctuation belong to."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    counts = np.bincount(np.searchsorted(_SCRIPT_STARTS, points, "right"), minlength=len(SCRIPTS) + 1)[1:]
    return SCRIPTS[int(counts.argmax())][1]


def repeated_words(words: np.ndarray, n: int = 3) -> int:
    """Words that stand in an n-word window found twice or more."""
    if len(words) <= n:
        return 0
    windows = shingle_hashes(words, n)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words), bool)
    found = np.union1d(order[1:][same], order[:-1][same])
    for i in range(n):
        covered[found + i] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def text_measures(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Per document: word, token and repetition counts, and the three vocabulary measures.

    ``band`` names the group that a text is compared with: its language, or its
    script where no language is given.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    pieces = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)

    def work(batch: pa.RecordBatch) -> dict:
        encode, known = byte_encoder(ranks), known_characters(pieces)
        counts = [(b - a, repeated_words(words[a:b])) for _, borders, words in word_blocks(batch.column(1)) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)]
        rows = []
        for text, lang in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            text = text.as_py() or ""
            ids = np.array(encode(text), np.int64)
            _, uses = np.unique(ids, return_counts=True)
            share = uses / max(1, len(ids))
            unknown = {c for c in set(text) if c not in known and c not in _SPACES}
            rows.append((
                len(text.translate(_DROP_SPACES)), sum(map(text.count, _SYMBOLS)), repeated_lines(text), lang or script_of(text),
                len(text) / max(1, len(ids)), sum(map(text.count, unknown)) / max(1, len(text)), float(-(share * np.log2(share)).sum()), len(ids),
            ))
        names = ("word_chars", "n_symbols", "n_dup_lines", "band", *MEASURES, "n_tokens")
        return {"doc_id": batch.column(0), "n_words": [n for n, _ in counts], "n_repeat_words": [n for _, n in counts]} | dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))

    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    return map_batches(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), lang.alias("lang")), work,
        f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_repeat_words long, word_chars long, n_symbols long, n_dup_lines long, band string, chars_per_token double, fallback_share double, token_entropy double, n_tokens long",
    )


def comparable_entropy(measures: DataFrame) -> DataFrame:
    """Add ``entropy_gap``: how far the token entropy is from what a text of that length in its band has.

    Longer texts use more of their vocabulary.  Their entropy rises about in a line
    over 1 / sqrt(tokens), and texts of the same length differ less, so the gap
    counts in units that shrink likewise.
    """
    shortness = 1 / F.sqrt(F.greatest("n_tokens", F.lit(1)))
    entropy = F.col("token_entropy")
    lines = measures.where(~F.col("base_failed")).groupBy("band").agg(
        F.coalesce(F.regr_slope(entropy, shortness), F.lit(0.0)).alias("rise"), F.avg(entropy).alias("mean_entropy"), F.avg(shortness).alias("mean_shortness"))
    usual = F.col("mean_entropy") + F.col("rise") * (shortness - F.col("mean_shortness"))
    return measures.join(F.broadcast(lines), "band", "left").withColumn("entropy_gap", (entropy - usual) / (shortness + LEAST_SPREAD)).select(*measures.columns, "entropy_gap")


def _excesses(measures: DataFrame, learned_from: DataFrame) -> DataFrame:
    """Add for each of LIMITS how far a text lies beyond that quartile of its band.

    The unit is the distance between the quartiles, at least a hundredth for a
    measure that is the same everywhere.  Only texts that pass the base rules count
    for the quartiles; a band without any has no limits.
    """
    quartiles = learned_from.where(~F.col("base_failed")).groupBy("band").agg(*(F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_quartiles") for m in COMPARED))
    joined = measures.join(F.broadcast(quartiles), "band", "left")
    for m in COMPARED:
        low, high = F.col(f"{m}_quartiles")[0], F.col(f"{m}_quartiles")[1]
        unit = F.greatest(high - low, F.lit(0.01))
        joined = joined.withColumn(f"{m}_below", F.coalesce((low - F.col(m)) / unit, F.lit(0.0))).withColumn(f"{m}_above", F.coalesce((F.col(m) - high) / unit, F.lit(0.0)))
    return joined


def limit_widths(measures: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> dict[str, float] | None:
    """The width of each limit with which the fewest labelled texts are judged wrongly, the widest of equals.

    Quartiles come from one half of the texts and errors from the other.  Returns
    None unless that half has good (1) and bad (0) texts.
    """
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("doc_id")).agg((F.min(label_col) == 1).alias("good"))
    tried = _excesses(measures.where(held_out & ~F.col("base_failed")), measures.where(~held_out)).join(known, "doc_id")
    steps = [sum((F.col(x) > w).cast("int") for w in WIDTHS).alias(x) for x in LIMITS]
    rows = tried.select("good", *steps).groupBy("good", *LIMITS).count().toPandas()
    good, times, beyond = rows["good"].to_numpy(bool), rows["count"].to_numpy(), rows[list(LIMITS)].to_numpy()
    if good.all() or not good.any():
        return None
    chosen, before = np.full(len(LIMITS), len(WIDTHS) - 1), None
    while before is None or (chosen != before).any():
        before = chosen.copy()
        for i in range(len(LIMITS)):
            others = np.delete(beyond > chosen, i, axis=1).any(axis=1)
            wrong = [times[(others | (beyond[:, i] > k)) == good].sum() for k in range(len(WIDTHS))]
            chosen[i] = max(k for k, n in enumerate(wrong) if n == min(wrong))
    return {x: WIDTHS[k] for x, k in zip(LIMITS, chosen, strict=True)}


def vocabulary_quality(docs: DataFrame, tokenizer_dir: str | None = None, width: float = 2.5, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang", labels: DataFrame | None = None) -> DataFrame:
    """Judge each document by base rules and by its vocabulary measures.

    ``base_failed`` marks texts of under 50 words and texts in which over half
    the words stand in repeated three-word windows.  ``kept`` is false for them
    and for texts with a measure too far outside the middle half of its
    language.  How far is too far is learned for each limit from ``labels``
    (doc_id, quality 0 or 1); without good and bad ones it is ``width`` times
    the size of that half.  Entropy is compared with texts of similar length.

    A null or empty text has no words and is not kept.  Repeated rows are judged
    alike, one result row for each.  Languages are compared only with
    themselves, and their bands are learned from all their documents.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = comparable_entropy(stored(text_measures(docs, tokenizer_dir, id_col, text_col, lang_col).withColumn("base_failed", failed), "vocabulary-measures"))
    widths = (limit_widths(measures, labels) if labels is not None else None) or dict.fromkeys(LIMITS, width)
    inside = F.lit(True)
    for limit, most in widths.items():
        inside &= F.col(limit) <= most
    return (
        _excesses(measures, measures).withColumn("kept", ~F.col("base_failed") & inside)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "band", *MEASURES)
    )

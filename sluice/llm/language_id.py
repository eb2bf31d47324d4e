"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

The text speaks through a model of byte trigrams.  The markup's declared language counts
as much as declarations prove right for the texts at hand.  What remains is the prior: how
often a host's other pages are in each language, drawn towards its address suffix and
from there to all pages, the more so the fewer pages there are.

The weight of the text grows with its length, that of host and declaration is bounded.  So
the one foreign page of a host is recognised, however many other pages the host has.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.hashing import utf8_buffer
from sluice.sinks.work import stored

BUCKETS = 1 << 12
#: Neighbouring trigrams tell much the same, so a text weighs as this share of them.
TRIGRAM_WEIGHT = 0.1
SMOOTHING = 5.0
#: Share of pages that may be in any language, whatever all others of their group are in.
UNLIKE = 0.02

_MARKUP = re.compile(r"<(?:(script|style)\b|(!--)|[^<>]*>)", re.I)
_TAG = re.compile("<[^<>]*>")
_ENDS = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I), "!--": re.compile("-->")}
_DECLARED = re.compile(r"""<html\b[^<>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", re.I)


def visible_text(page: str) -> str:
    """A page without tags, comments, scripts and styles, each of which leaves a blank.

    An element that is never closed hides nothing but its tag.  Once no end of a kind
    is left, none is looked for again, so the time is in proportion to the page.
    """
    kept, at, found = [], 0, _MARKUP.search(page)
    ended = set()
    while found:
        kind = (found[1] or found[2] or "").lower()
        end = _ENDS[kind].search(page, found.end()) if kind and kind not in ended else None
        if kind and not end:
            ended.add(kind)
            end = _TAG.match(page, found.start())
        kept.append(page[at:found.start()])
        kept.append(" " if end or not kind else page[found.start()])
        at = end.end() if end else found.end() if not kind else found.start() + 1
        found = _MARKUP.search(page, at)
    return "".join([*kept, page[at:]])


def _buckets(text: np.ndarray) -> np.ndarray:
    """Trigram numbers of a text; ASCII letters in lower case."""
    low = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint32)
    return ((low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * np.uint32(2654435761)) >> np.uint32(20)


def _trigram_counts(text: np.ndarray) -> np.ndarray:
    return np.bincount(_buckets(text), minlength=BUCKETS) if len(text) > 2 else np.zeros(BUCKETS, np.int64)


def trigram_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages of the documents and the log frequency of each trigram bucket in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            offsets, data = utf8_buffer(batch.column(0))
            for a, b, lang in zip(offsets[:-1], offsets[1:], batch.column(1).to_pylist(), strict=True):
                totals[lang] = totals.get(lang, 0) + _trigram_counts(data[a:b])
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": counts[used]})

    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.lower(lang_col).alias("lang"))
    rows = known.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows.lang.unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, rows.lang), rows.bucket] += rows.n
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _page_evidence(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Per page: host, address suffix, declared language and the text's log likelihoods, highest at 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url, page in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                page = page.as_py() or ""
                declared = _DECLARED.search(page)
                text = html.unescape(visible_text(page)).encode("utf-8", "replace")
                logs = model @ _trigram_counts(np.frombuffer(text, np.uint8)) * TRIGRAM_WEIGHT
                host = _host(url)
                rows.append((host, host.rpartition(".")[2], declared[1].lower() if declared else "", (logs - logs.max()).tolist()))
            if rows:
                yield pa.RecordBatch.from_pydict({"page": batch.column(0)} | dict(zip(("host", "suffix", "declared", "logs"), map(list, zip(*rows, strict=True)), strict=True)))

    return pages.mapInArrow(run, f"page {pages.schema[0].dataType.simpleString()}, host string, suffix string, declared string, logs array<double>")


def _host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def _shares(logs: Column) -> Column:
    """Log weights as probabilities."""
    weights = F.transform(logs, lambda x: F.exp(x))
    return F.transform(F.array(weights), lambda w: F.transform(w, lambda x: x / F.aggregate(w, F.lit(0.0), lambda a, b: a + b)))[0]


def page_languages(pages: DataFrame, docs: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Language of each page, one of those of ``docs``: page_id, language, probability, declared and host.

    Pages without text, address or declaration are judged by what they have; with
    none of it, by the share of each language among all pages.  Equal
    probabilities go to the first language by name.  Repeated pages are judged
    alike.  Without any document with a language, ``language`` is null.
    """
    languages, model = trigram_model(docs, text_col, lang_col)
    slim = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    if not languages:
        return slim.select(F.col("page").alias("page_id"), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit("").alias("declared"), F.lit("").alias("host"))
    count = len(languages)
    seen = stored(_page_evidence(slim, languages, model).withColumn("own", _shares(F.col("logs"))), "page-evidence")

    def sums(*keys: str, name: str) -> DataFrame:
        return seen.groupBy(*keys).agg(F.array(*(F.sum(F.col("own")[i]) for i in range(count))).alias(name))

    def drawn(name: str, own: bool, towards: Column) -> Column:
        """Shares of each language in a group, without the page itself, drawn towards those of a wider group."""
        found = F.zip_with(name, "own", lambda n, x: F.greatest(n - x, F.lit(0.0))) if own else F.col(name)
        total = F.aggregate(found, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(found, towards, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))

    every = F.array(*(F.lit(1.0 / count) for _ in languages))
    joined = (
        seen.join(sums("host", name="by_host"), "host").join(sums("suffix", name="by_suffix"), "suffix")
        .join(sums("declared", name="by_declared"), "declared").crossJoin(sums(name="by_all"))
        .withColumn("overall", drawn("by_all", False, every))
    )
    joined = joined.withColumn("at_suffix", drawn("by_suffix", True, F.col("overall"))).withColumn("prior", drawn("by_host", True, F.col("at_suffix")))

    def bounded(share: Column) -> Column:
        return (1 - UNLIKE) * share + UNLIKE / count

    # What a declaration says: how much more often a language has it than pages at large.
    said = F.zip_with(drawn("by_declared", True, F.col("overall")), "overall", lambda p, q: F.log(bounded(p) / bounded(q)))
    logs = F.zip_with(F.zip_with("logs", F.transform("prior", lambda p: F.log(bounded(p))), lambda a, b: a + b), F.when(F.col("declared") != "", said).otherwise(F.transform("logs", lambda _: F.lit(0.0))), lambda a, b: a + b)
    judged = joined.withColumn("chances", _shares(logs)).withColumn("probability", F.array_max("chances"))
    names = F.array(*map(F.lit, languages))
    return judged.select(F.col("page").alias("page_id"), names[F.array_position("chances", F.col("probability")).cast("int") - 1].alias("language"), "probability", "declared", "host")

"""Secrets in texts: wide candidate patterns, and a random forest that removes false findings."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import tokenizer_file
from sluice.sinks.work import stored

FEATURES = (
    "length", "digit_share", "upper_share", "hex_share", "kind_changes", "entropy", "dictionary_share",
    "quoted", "prose_before", "harmless_path",
)
#: What stands right before a candidate.  It labels findings, so the forest doesn't see it.
HINTS = ("assigned", "credential_word", "harmless_word")
TRAINING_FINDINGS = 50_000

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_ISSUED = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})(?![A-Za-z0-9])")
#: A shorter value that is set as a credential.
_SET = re.compile(r"(?:token|secret|passw(?:or)?d|api_?key|access_?key|private_?key|credential)s?[\"'`]?\s{0,4}[=:]\s{0,4}[\"'`]?((?=[^\s\"'`]{0,14}[0-9])(?=[^\s\"'`]{0,14}[A-Za-z])[A-Za-z0-9+/_!@#$%^&*.-]{8,15})(?![A-Za-z0-9+/_-])", re.I)
#: Values that stand in for a secret, published sample keys, and ids of records.
_PLACEHOLDER = re.compile(r"example|sample|dummy|your[_-]|change_?me|placeholder|goes[_-]here|redacted|12345678|abcdefgh|(.)\1{7}|^[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}$", re.I)
_CREDENTIAL = re.compile(r"(?:token|secret|passw(?:or)?d|api_?key|access_?key|private_?key|auth|credential)s?\W*$", re.I)
_HARMLESS = re.compile(r"\b(?:example|sample|dummy|test|checksum|sha(?:1|256)|md5|commit|uuid|digest|etag)\W*$", re.I)
_HARMLESS_PATH = re.compile(r"(?:^|[/_.-])(?:tests?|examples?|docs?|fixtures?|samples?)(?:$|[/_.-])", re.I)
_BEFORE = 40


@cache
def _dictionary(ranks_file: str) -> frozenset[str]:
    """Letter sequences of three and more that a public vocabulary lists as one token."""
    import base64

    with open(ranks_file, "rb") as lines:
        tokens = (base64.b64decode(line.split()[0]).strip() for line in lines)
        return frozenset(t.decode().lower() for t in tokens if len(t) > 2 and t.isalpha())


def dictionary_share(value: str, words: frozenset[str]) -> float:
    """Share of the characters that dictionary entries cover, the longest first from the left."""
    low, at, covered = value.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at:at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(text: str, start: int, end: int, path: str, words: frozenset[str]) -> dict[str, float]:
    """FEATURES and HINTS of a candidate."""
    value, before = text[start:end], text[max(0, start - _BEFORE):start]
    size = len(value)
    counts = [value.count(c) / size for c in set(value)]
    prose = [w for w in before.lower().split() if w in words]
    return dict(zip(FEATURES + HINTS, map(float, (
        size, sum(map(str.isdigit, value)) / size, sum(map(str.isupper, value)) / size, sum(c in "0123456789abcdefABCDEF" for c in value) / size,
        sum(_kind(a) != _kind(b) for a, b in zip(value, value[1:], strict=False)) / size, -sum(p * math.log2(p) for p in counts), dictionary_share(value, words),
        before[-1:] in ("'", '"', "`"), sum(map(len, prose)) / _BEFORE, bool(_HARMLESS_PATH.search(path)),
        bool(re.search(r"[=:]\s*[\"'`]?$", before)), bool(_CREDENTIAL.search(before)), bool(_HARMLESS.search(before)),
    )), strict=True))


def secret_candidates(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Strings that could be secrets, with FEATURES and HINTS.

    These are 16 and more key characters that hold a digit or a known key or follow a
    credential word, and shorter ones that are set as a credential.  ``issued`` marks
    strings with a key in a format that only known services issue, also where an address or
    path runs into the key; ``placeholder`` those that stand for a secret or are a record's id.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), path.alias("path"))
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("issued", pa.bool_()), ("placeholder", pa.bool_()), *((f, pa.float64()) for f in FEATURES + HINTS)]

    def candidates(text: str) -> Iterator[tuple[int, int]]:
        for m in _CANDIDATE.finditer(text):
            if any(map(str.isdigit, m[0])) or _ISSUED.search(m[0]) or _CREDENTIAL.search(text, max(0, m.start() - _BEFORE), m.start()):
                yield m.span()
        for m in _SET.finditer(text):
            yield m.span(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _dictionary(ranks)
        for batch in batches:
            rows = []
            for doc, text, where in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                text = text.as_py() or ""
                for start, end in candidates(text):
                    value = text[start:end]
                    known = {"issued": bool(_ISSUED.search(value)), "placeholder": bool(_PLACEHOLDER.search(value))}
                    rows.append({"doc_id": doc, "start": start, "end": end, "value": value} | known | describe(text, start, end, where, words))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    return slim.mapInArrow(run, "doc_id long, start long, end long, value string, issued boolean, placeholder boolean, " + ", ".join(f"{f} double" for f in FEATURES + HINTS))


def presumed_labels(candidates: DataFrame) -> DataFrame:
    """Label findings by the words before them, for want of reviewed ones.

    1: set as a credential, or a key format of a known service; 0: a placeholder, digits only, or
    a string after a word such as checksum.  Others have none.  The forest sees only the string, its
    path and how much prose surrounds it, so it has to learn what secrets look like.
    """
    secret = F.col("issued") | ((F.col("credential_word") == 1) & (F.col("assigned") == 1) & (F.col("harmless_word") == 0))
    harmless = (F.col("digit_share") == 1) | (F.col("harmless_word") == 1)
    return candidates.withColumn("label", F.when(F.col("placeholder"), 0.0).when(secret, 1.0).when(harmless, 0.0))


def train_filter(labelled: DataFrame, trees: int = 30, depth: int = 6, seed: int = 7, most: int = TRAINING_FINDINGS) -> PipelineModel | None:
    """A forest from findings with ``label`` 0 or 1; of more than ``most``, those with the lowest hash.

    Returns None unless both labels occur.
    """
    rows = labelled.where(F.col("label").isin(0.0, 1.0)).orderBy(F.xxhash64("doc_id", "start", "value")).limit(most)
    rows = stored(rows.select("label", *FEATURES), "labelled-findings")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label", featuresCol="features", probabilityCol="chances")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, tokenizer_dir: str | None = None, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Secrets in each text: doc_id, start, end, value and probability, positions in code points.

    Placeholders, published sample keys and record ids are never reported, nor strings that a word
    such as checksum explains.  Keys in the format of a known service always stay, with
    probability 1.  On the others a forest decides.  It learns from ``labelled`` findings (columns of
    secret_candidates and ``label``), or else from presumed labels.  If these hold
    one label only, nothing can be learned and every candidate stays, with
    probability 1.  Null and empty texts have no findings; repeated rows repeat theirs.
    """
    found = stored(secret_candidates(docs, tokenizer_dir, id_col, text_col, path_col), "secret-candidates")
    model = train_filter(presumed_labels(found) if labelled is None else labelled)
    found = found.where("not placeholder and (issued or harmless_word = 0)")
    if model is None:
        return found.select("doc_id", "start", "end", "value", F.lit(1.0).alias("probability"))
    judged = model.transform(found).withColumn("probability", F.when(F.col("issued"), 1.0).otherwise(vector_to_array("chances")[1]))
    return judged.where(F.col("probability") >= least).select("doc_id", "start", "end", "value", "probability")

"""Packing tokenised documents into sequences of fixed length by best-two-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import tokenizer_file
from sluice.llm.vocabularies import byte_encoder

END_ID = 0
DOCUMENTS_PER_GROUP = 100_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item.

    A bin takes the largest item that fits until none does.  Then its smallest
    item gives way to the two unpacked items that fill the widened gap best, if
    they fill it better.  Present lengths are the bits of one integer, so the
    search for an item or a pair is a few shifts.
    """
    order = np.argsort(lengths, kind="stable")
    stacks = {int(n): part.tolist() for n, part in zip(*_split(lengths[order], order), strict=True)}
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    present = sum(1 << n for n in stacks)
    mirrored = sum(1 << (capacity - n) for n in stacks)

    def take(n: int) -> int:
        nonlocal present, mirrored
        item = stacks[n].pop()
        if not stacks[n]:
            present ^= 1 << n
            mirrored ^= 1 << (capacity - n)
        return item

    number = 0
    while present:
        held, gap = [], capacity
        while fitting := present & ((1 << (gap + 1)) - 1):
            n = fitting.bit_length() - 1
            held.append((n, take(n)))
            gap -= n
        if gap and present:
            smallest = held[-1][0]
            for total in range(gap + smallest, smallest, -1):
                pairs = present & (mirrored >> (capacity - total))
                if total % 2 == 0 and pairs >> (total // 2) & 1 and len(stacks[total // 2]) < 2:
                    pairs ^= 1 << (total // 2)
                if pairs:
                    n, item = held.pop()
                    first = pairs.bit_length() - 1
                    held += [(first, take(first)), (total - first, take(total - first))]
                    stacks[n].append(item)
                    present |= 1 << n
                    mirrored |= 1 << (capacity - n)
                    break
        at = 0
        for n, item in held:
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def _split(sorted_lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    values, firsts = np.unique(sorted_lengths, return_index=True)
    return values, np.split(order, firsts[1:]) if len(values) else []


def tokenised_pieces(docs: DataFrame, capacity: int, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, closed by END_ID, as pieces of at most ``capacity``; only a first piece may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks_file)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "")
                ids.append(END_ID)
                ids = np.array(ids, "<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end = end, end + capacity
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, _PIECES)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Pieces are dealt evenly into groups of about
    DOCUMENTS_PER_GROUP documents, and each group is packed by itself, which
    wastes at most a few sequences a group.  A null text is an empty document
    and holds only the closing id.  Repeated rows and null ids are packed like
    any other row; an empty table gives no sequence.
    """
    groups = max(1, round(docs.count() / DOCUMENTS_PER_GROUP))
    pieces = tokenised_pieces(docs, capacity, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, alone, held = TaskContext.get().partitionId() << 40, 0, []

        def placed(batch: pa.RecordBatch, bins: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins + group, pa.int64()), pa.array(offsets, pa.int64())], [*batch.schema.names, "sequence_id", "offset"])

        for batch in batches:
            full = pa.compute.equal(batch.column(3), capacity)
            whole = batch.filter(full)
            if whole.num_rows:
                yield placed(whole, np.arange(alone, alone + whole.num_rows) + (1 << 39), np.zeros(whole.num_rows, np.int64))
                alone += whole.num_rows
            held.append(batch.filter(pa.compute.invert(full)))
        rest = pa.Table.from_batches(held).combine_chunks().to_batches() if held else []
        for batch in rest:
            yield placed(batch, *best_two_fit(batch.column(3).to_numpy(), capacity))

    return pieces.repartition(groups).mapInArrow(run, _PIECES + ", sequence_id long, offset long")

"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN = 50_000


def read_byte_bpe(path: str) -> tiktoken.Encoding:
    """A byte-level BPE encoding from a rank file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, also where white space goes on for so long that the encoding's own splitting gives up."""
    if len(text) > _LONG_RUN and regex.search(rf"\s{{{_LONG_RUN}}}", text):
        return np.array([i for part in regex.finditer(SPLIT_PATTERN, text) for i in encoding._encode_single_piece(part.group())])
    return encoding.encode_to_numpy(text, allowed_special=set(), disallowed_special=())


def cut_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` tokens into pieces.

    Every document's ids are followed by ``end_id``.  All pieces of a cut
    document but the first hold ``capacity`` tokens.  Returns per piece
    ``id_col, piece, start, length, ids_crc32``: its place in the document's
    ids and a checksum of its ids as unsigned little-endian 32-bit numbers, by
    which a loader that tokenises again can verify what it reads.  A null or
    empty text has only the end id.  ``ranks_file`` has to be readable in
    every task, or have been sent with ``SparkContext.addFile``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = read_byte_bpe(SparkFiles.get(ranks_file))
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode_text(encoding, text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order; returns each piece's bin and its offset there.

    A piece goes where the sum over all gaps of the squared number of open
    bins with that gap becomes smallest: into an open bin, or a new one.  That
    keeps bins of every gap at hand, so that later pieces fill bins exactly.
    Ties go to the smallest gap.
    """
    bins = np.empty(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    # Doubled counts by gap; a filled bin has no gap to count, hence the -1 at gap 0.
    count = np.zeros(capacity + 1)
    count[0] = -1
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i, length in enumerate(lengths.tolist()):
        gap, before = capacity, count[length:capacity]
        if length < capacity:
            change = np.where(before > 0, count[: capacity - length] - before + 2, np.inf)
            best = int(change.argmin())
            if change[best] <= count[capacity - length] + 1:
                gap = best + length
        if gap == capacity:
            bins[i] = used
            used += 1
        else:
            bins[i] = waiting[gap].pop()
            offsets[i] = capacity - gap
            count[gap] -= 2
        if gap > length:
            waiting[gap - length].append(int(bins[i]))
            count[gap - length] += 2
    return bins, offsets


def repack_open_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing of pieces sorted by falling length, done over where it left gaps.

    The pieces of all part-filled bins are packed again among themselves for
    as long as that saves a bin.  Bins are numbered from 0 without holes.
    """
    bins, offsets = sum_of_squares_packing(lengths, capacity)
    rest = np.arange(len(lengths))
    settled = 0
    while len(rest):
        fill = np.bincount(bins[rest] - settled, weights=lengths[rest])
        is_open = fill < capacity
        renumber = np.where(is_open, (~is_open).sum() + is_open.cumsum(), (~is_open).cumsum()) - 1 + settled
        in_open = is_open[bins[rest] - settled]
        bins[rest] = renumber[bins[rest] - settled]
        settled += int((~is_open).sum())
        rest = rest[in_open]
        again, places = sum_of_squares_packing(lengths[rest], capacity)
        if not len(rest) or again.max() + 1 >= is_open.sum():
            break
        bins[rest], offsets[rest] = again + settled, places
    return bins, offsets


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = 1024) -> DataFrame:
    """Assign every piece a sequence and a gapless place in it.

    Adds ``sequence_id`` and ``offset`` to the columns of ``pieces`` (which
    needs ``id_col, piece, length``, no length above ``capacity``).  Pieces
    are spread over partitions by document, and each partition packs its own,
    largest first: only lengths and ids are shuffled, and a partition leaves
    a few sequences part-filled at most, however many pieces it holds.
    The order within a partition is fixed, so a task that runs again after the
    loss of an executor gives the same sequences.
    """
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by(
            [("length", "descending"), (id_col, "ascending"), ("piece", "ascending")]
        )
        bins, offsets = repack_open_bins(table["length"].to_numpy(), capacity)
        first_id = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(bins + first_id)).append_column(
            "offset", pa.array(offsets)
        )
        yield from table.to_batches(max_chunksize=100_000)

    return pieces.repartition(F.col(id_col)).mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as the method finds.

    One row per piece, as :func:`cut_documents` and :func:`pack_pieces`
    describe.  Rows that repeat are packed each; an empty table gives none.
    """
    return pack_pieces(cut_documents(docs, ranks_file, id_col, text_col, end_id, capacity), id_col, capacity)

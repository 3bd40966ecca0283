"""Near-duplicate documents by SimHash fingerprints of their word shingles."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerograph.operators.components import component_labels
from aerograph.plans import materialise

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_BYTES = 8
_BLOCK = 32_768


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Only A-Z are lower-cased; words are separated by ASCII white space.  A bit
    is 1 if it is set in over half the shingles' XXH64 hashes (seed 42).  A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = sizes.cumsum() - 1
    starts = ends - sizes + 1
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK):
        pairs = zip(starts[at:at + _BLOCK].tolist(), ends[at:at + _BLOCK].tolist(), strict=False)
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in pairs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, _BYTES), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3) -> DataFrame:
    """``id_col, fingerprint`` (as a signed long) of every document's whole text."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], [id_col, "fingerprint"]
            )

    return docs.select(id_col, text_col).mapInArrow(fingerprints, f"`{id_col}` {id_type}, fingerprint long")


def linked_tree(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the members within ``max_bits`` of each other, one fewer than each group has.

    ``members`` are distinct fingerprints.  Each is compared once with those
    not reached yet, in blocks, so the result is linear in size however dense
    the links are.
    """
    rest = members.view(np.uint64)
    links = []
    while rest.size > 1:
        root, frontier, rest = int(rest[:1].view(np.int64)[0]), rest[:1], rest[1:]
        while frontier.size and rest.size:
            near = (np.bitwise_count(frontier[:32, None] ^ rest) <= max_bits).any(0)
            links += [(root, other) for other in rest[near].view(np.int64).tolist()]
            frontier, rest = np.concatenate([frontier[32:], rest[near]]), rest[~near]
    return links


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints at most ``max_bits`` apart.

    Two such fingerprints share at least ``8 - max_bits`` of their 8 bytes at
    equal positions.  The inverted index therefore has one posting list for
    each choice of that many positions and each value of their bytes: a pair
    meets in a list exactly if its tally of shared positional bytes reaches
    the guaranteed minimum.  (Lists of single bytes would hold a 256th of the
    corpus each, and tallying them all pairs.)  A list differs only in
    ``max_bits`` bytes, so its length is bounded whatever the corpus holds.
    Within a list the bits are compared, and a tree of links is kept in place
    of all pairs.
    """
    keys = []
    for choice in itertools.combinations(range(_BYTES), max_bits):
        free = sum(0xFF << (8 * byte) for byte in choice)
        kept = (free ^ 0xFFFFFFFFFFFFFFFF) - (0 if free >> 63 else 1 << 64)
        keys.append(F.struct(F.lit(len(keys)).cast("byte").alias("positions"),
                             F.col("fingerprint").bitwiseAND(F.lit(kept)).alias("shared")))
    lists = (
        distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.positions", "key.shared").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for members in batch.column(0)
                     for x in linked_tree(np.sort(members.values.to_numpy()), max_bits)]
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return lists.mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns ``id_col, fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id in the document's group (its own if it
    has no near copy).  Equal fingerprints are one node of the link graph, so
    thousands of copies cost no more than one.  Null and empty texts share
    fingerprint 0 and are grouped like any other; repeated ids each keep
    their row; an empty table gives an empty result.
    """
    marked = materialise(fingerprint_documents(docs, id_col, text_col, shingle), "fingerprints")
    nodes = materialise(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "nodes")
    labels = component_labels(link_fingerprints(nodes, max_bits))
    rooted = nodes.join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

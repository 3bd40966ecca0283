"""Encoding and decoding of whole texts with a SentencePiece BPE model."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEVER = np.iinfo(np.int32).max
_ROUND_CHARS = 1_500_000
_REMEMBERED = 400_000


class PieceTable:
    """A BPE model's pieces as arrays: which pairs of symbols merge, and into what.

    Symbols are piece ids; characters that are no piece get numbers from
    ``len(pieces)`` on, never merge, and end as the pieces of their bytes.
    Models with byte pieces, one-space-prefix texts and no text normalisation
    are supported; others are refused.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        probe = "ﬁ  x　"
        if not model.is_byte(model.piece_to_id("<0x00>")) or model.normalize(probe) != "▁ﬁ▁▁x　":
            raise ValueError(f"{path}: needs byte pieces, a leading space and texts left as they are")
        self.size = size
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        pieces = [model.id_to_piece(i) for i in range(size)]
        usual = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                 for i in range(size)]
        ids = {p: i for i, p in enumerate(pieces) if usual[i]}
        self.char_id = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_id[ord(piece)] = i
        # Merge order: the highest score first.
        rank = np.empty(size, np.int32)
        rank[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)
        self.piece_of_rank = np.argsort(rank).astype(np.int32)
        pairs = [(ids[p[:k]], ids[p[k:]], rank[i]) for p, i in ids.items() for k in range(1, len(p))
                 if p[:k] in ids and p[k:] in ids]
        left, right, merged = np.array(pairs, np.int64).T
        # A hash table of pairs; its slots hold the pair's key and its rank.
        self.bits = 20
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NEVER, np.int32)
        key, self.probes = left * size + right, 0
        while len(key):
            slot = (self._hash(key) + self.probes) & ((1 << self.bits) - 1)
            _, first = np.unique(slot, return_index=True)
            first = first[self.keys[slot[first]] < 0]
            self.keys[slot[first]], self.ranks[slot[first]] = key[first], merged[first]
            key, merged = np.delete(key, first), np.delete(merged, first)
            self.probes += 1
        self.bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() if usual[i]
                      else b"" for i, p in enumerate(pieces)]

    def _hash(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair of symbols merges into; ``_NEVER`` if none."""
        out = np.full(len(left), _NEVER, np.int32)
        todo = np.flatnonzero((left < self.size) & (right < self.size))
        key = left[todo].astype(np.int64) * self.size + right[todo]
        slot = self._hash(key)
        for _ in range(self.probes):
            held = self.keys[slot]
            hit = held == key
            out[todo[hit]] = self.ranks[slot[hit]]
            more = ~hit & (held >= 0)
            if not more.any():
                break
            todo, key, slot = todo[more], key[more], (slot[more] + 1) & ((1 << self.bits) - 1)
        return out


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The table of the model at ``path``, built once per process."""
    return PieceTable(SparkFiles.get(path))


def merge_words(table: PieceTable, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words at once until no pair remains.

    ``word`` holds each symbol's word number, in rising order.  Each round
    finds every word's lowest pair rank and merges all places where it
    stands, from the left and without overlap.  A merge may bring up a pair of
    lower rank, which the sequential rule would take before going on to the
    right; the word's merges further right then wait for the next round.
    """
    done_symbols, done_word = [], []
    inside = word[1:] == word[:-1]
    rank = np.full(len(symbols), _NEVER, np.int32)
    at = np.flatnonzero(inside)
    rank[at] = table.pair_ranks(symbols[at], symbols[at + 1])
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        lowest = np.minimum.reduceat(rank, starts)
        open_word = lowest != _NEVER
        if not open_word.all():
            keep = np.repeat(open_word, sizes)
            done_symbols.append(symbols[~keep])
            done_word.append(word[~keep])
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            starts_kept = sizes[open_word]
            starts = np.cumsum(starts_kept) - starts_kept
            sizes, lowest = starts_kept, lowest[open_word]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(lowest, sizes))
        # Of places that follow each other directly, every other one merges.
        fresh = np.r_[True, at[1:] != at[:-1] + 1]
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        new = table.piece_of_rank[rank[at]]
        before = np.maximum(at - 1, 0)
        has_before = (at > 0) & (word[before] == word[at])
        # The left neighbour is itself new if the place before it merges too.
        after_merge = has_before & np.r_[False, at[1:] == at[:-1] + 2]
        left = np.where(after_merge, np.r_[new[:1], new[:-1]], symbols[before])
        after = np.minimum(at + 2, len(symbols) - 1)
        has_after = (at + 2 < len(symbols)) & (word[after] == word[at])
        left_rank = np.where(has_before, table.pair_ranks(left, new), _NEVER)
        right_rank = np.where(has_after, table.pair_ranks(new, symbols[after]), _NEVER)
        early = np.minimum(left_rank, right_rank) < rank[at]
        if early.any():
            mine = word[at]
            first = np.r_[True, mine[1:] != mine[:-1]]
            passed = np.cumsum(early) - early
            group = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            ok = passed == passed[group]
            at, new, left_rank, right_rank, has_before = (x[ok] for x in (at, new, left_rank, right_rank, has_before))
            before = before[ok]
        symbols[at] = new
        # A pair's rank stands at its left symbol.
        rank[at] = right_rank
        alive = np.ones(len(symbols), bool)
        alive[at + 1] = False
        previous = np.where(alive[before], before, before - 1)[has_before]
        rank[previous] = left_rank[has_before]
        symbols, word, rank = symbols[alive], word[alive], rank[alive]
    if not done_symbols:
        return symbols, word
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_word)
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


class PieceEncoder:
    """Encodes texts word by word and remembers the words of earlier texts.

    Merges never cross from a character to a space behind it, so texts are cut
    there, and each distinct word is merged once.  The memory is emptied when
    it holds ``_REMEMBERED`` words; results don't depend on it.
    """

    def __init__(self, table: PieceTable):
        self.table = table
        self._forget()

    def _forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = np.empty(0, np.int32)
        self.sizes = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and each text's number of ids."""
        if len(self.index) > _REMEMBERED:
            self._forget()
        known, number = len(self.index), self.index.__getitem__
        words = [_words(text) for text in texts]
        order = np.fromiter(map(number, chain.from_iterable(words)), np.int64)
        if not len(order):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        self._learn(list(islice(self.index, known, None)))
        starts = np.cumsum(self.sizes) - self.sizes
        taken = self.sizes[order]
        ends = np.cumsum(taken)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts[order] - (ends - taken), taken)]
        edges = np.r_[0, ends][np.r_[0, np.cumsum([len(w) for w in words])]]
        return ids, np.diff(edges)

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbols, word = merge_words(self.table, self.table.char_id[chars], word)
        symbols, word = _spell_unknown(self.table, symbols, word)
        self.ids = np.concatenate([self.ids, symbols])
        self.sizes = np.concatenate([self.sizes, np.bincount(word, minlength=len(words))])


def _words(text: str) -> list[str]:
    """The text with a space put before it, cut before each run of spaces."""
    if not text:
        return []
    words = f" {text}".replace(" ", "▁").replace("▁", " ▁").split(" ")[1:]
    if "▁" not in words:
        return words
    joined, held = [], ""
    for word in words:
        held += word
        if word != "▁":
            joined.append(held)
            held = ""
    return joined + [held] if held else joined


def _spell_unknown(table: PieceTable, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
    unknown = np.flatnonzero(symbols >= table.size)
    if not len(unknown):
        return symbols, word
    spelt = [chr(c).encode() for c in (symbols[unknown] - table.size).tolist()]
    width = np.ones(len(symbols), np.int64)
    width[unknown] = [len(b) for b in spelt]
    out = np.repeat(symbols, width)
    out[np.repeat(symbols >= table.size, width)] = table.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
    return out, np.repeat(word, width)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the piece ids of every whole text, without begin or end ids.

    Null and empty texts have no ids; repeated rows each keep their row.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(piece_table(model_file))
        for batch in batches:
            texts, at = [text or "" for text in batch.column(1).to_pylist()], 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end]) <= _ROUND_CHARS):
                    chars += len(texts[end])
                    end += 1
                ids, sizes = encoder.encode(texts[at:end])
                offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, end - at), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                    [id_col, "ids"],
                )
                at = end

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>")


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Texts of arrays of piece ids; null arrays and empty ones give an empty text.

    The space put before every text is taken off again, and bytes that form no
    character are read as U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        table = piece_table(model_file)
        texts = []
        for row in column:
            text = b"".join(map(table.bytes.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else b""
            texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return decode(ids)


def piece_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; returns digests that prove both.

    ``id_col, n_tokens, ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    encoded = encode_pieces(docs, model_file, id_col, text_col)
    return encoded.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids"), model_file), 256).alias("decoded_sha256"),
    )

"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

A text is cut into words, numbers, punctuation and white space.  The distinct pieces
of a block of texts are encoded once, all together: each round joins, in every
piece, the adjacent pair whose merged bytes have the lowest rank.  The ranks come
from a vocabulary file; the file is read by the driver and handed to the tasks
(its size does not depend on the data).
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import LETTER, WHITE, Texts, per_slice

#: Larger blocks repeat fewer distinct pieces; a block takes about 60 times its size in memory.
BLOCK_BYTES = 4 << 20
#: Pieces of more bytes than this are merged with a queue instead of in common rounds.
LONG_PIECE = 128

#: Endings split off after an apostrophe, in the order in which they are tried.
_ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
_NONE = np.int64(1) << 40


def piece_starts(texts: Texts) -> np.ndarray:
    """Byte positions at which the pieces of the texts begin.

    A piece is an ending after an apostrophe, a run of letters, of numbers or of
    other visible characters, each with one leading space if there is one, or the
    white space left over.
    """
    data = texts.data
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    chars, places, kinds = texts.characters()
    n = len(chars)
    text_start = np.zeros(n + 1, dtype=bool)
    text_start[np.searchsorted(places, texts.offsets)] = True
    text_start[n] = True

    start = text_start[:n].copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    # The last white-space character before a visible one stands alone, or joins it if it is a plain space.
    last_space = np.flatnonzero((kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & ~text_start[1:n])
    start[last_space] = True
    start[last_space[chars[last_space] == 0x20] + 1] = False

    marks = np.flatnonzero((chars == 0x27) & start)
    ahead = [np.where(marks + k < n, chars[np.minimum(marks + k, n - 1)], 0) for k in (1, 2)]
    ahead[0][text_start[np.minimum(marks + 1, n)]] = 0
    ahead[1][text_start[np.minimum(marks + 1, n)] | text_start[np.minimum(marks + 2, n)]] = 0
    free = np.ones(len(marks), dtype=bool)
    for ending in _ENDINGS:
        fits = free.copy()
        for k, letter in enumerate(ending):
            fits &= ahead[k] == ord(letter)
        free &= ~fits
        after = marks[fits] + 1 + len(ending)
        start[marks[fits] + 1] = False
        after = after[after < n]
        start[after[kinds[after] == LETTER]] = True
    return places[start]


class Ranks:
    """Lookup tables of a vocabulary: ids of whole pieces and of adjacent id pairs."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ids.values()) + 1
        tokens = [b""] * size
        for token, i in self.ids.items():
            tokens[i] = token
        self.known = np.array([t != b"" for t in tokens])
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        vocabulary = Texts(self.bytes, np.append(self.starts, len(self.bytes)))
        hashes = vocabulary.span_hashes(self.starts, self.starts + self.lengths, lower=False)
        present = np.flatnonzero(self.known)
        order = present[np.argsort(hashes[present])]
        self.piece_hashes, self.piece_ids = hashes[order], order
        merges = {}
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = i
        self.merges = merges
        keys = np.fromiter(merges, dtype=np.int64, count=len(merges))
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ids = np.append(np.fromiter(merges.values(), dtype=np.int64, count=len(merges))[order], _NONE)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each joined pair, or a value above all ids."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ids[at], _NONE)

    def whole(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each piece that is a token by itself, or -1."""
        at = np.minimum(np.searchsorted(self.piece_hashes, hashes), len(self.piece_hashes) - 1)
        return np.where(self.piece_hashes[at] == hashes, self.piece_ids[at], -1)


@lru_cache(maxsize=2)
def _ranks(lines: bytes) -> Ranks:
    return Ranks(lines)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _merge_long(piece: np.ndarray, ranks: Ranks) -> list[int]:
    """Merges of one long piece with a queue of its pairs, lowest rank and leftmost first."""
    ids, after, before = piece.tolist(), [*range(1, len(piece)), -1], [-1, *range(len(piece) - 1)]
    find = ranks.merges.get
    queue = [(new, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
             if (new := find(ids[i] << 32 | ids[i + 1])) is not None]
    heapq.heapify(queue)
    while queue:
        new, i, left, right = heapq.heappop(queue)
        j = after[i]
        if ids[i] != left or j < 0 or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = new, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (found := find(ids[a] << 32 | ids[b])) is not None:
                heapq.heappush(queue, (found, a, ids[a], ids[b]))
    return [i for i in ids if i >= 0]


def _merge_all(ids: np.ndarray, lengths: np.ndarray, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Merge all pieces in common rounds; returns the ids of all pieces and their number in each."""
    total = lengths.copy()
    done_ids, done_piece, piece = [], [], np.arange(len(lengths))
    owner = np.repeat(piece, lengths)
    last = np.zeros(len(ids), dtype=bool)
    last[np.cumsum(lengths) - 1] = True
    new = np.append(ranks.merged(ids[:-1], ids[1:]), _NONE)
    new[last] = _NONE
    while len(ids):
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(heads, len(ids)))
        best = np.minimum.reduceat(new, heads)
        open_piece = np.repeat(best < _NONE, sizes)
        done_ids.append(ids[~open_piece])
        done_piece.append(owner[~open_piece])
        candidates = np.flatnonzero((new == np.repeat(best, sizes)) & open_piece)
        if not len(candidates):
            break
        first = candidates[np.append(True, owner[candidates[1:]] != owner[candidates[:-1]])]
        ids[first] = new[first]
        total[owner[first]] -= 1
        new[first] = new[first + 1]
        keep = open_piece
        keep[first + 1] = False
        moved = (np.cumsum(keep) - 1)[first]
        last[first] = last[first + 1]
        ids, owner, new, last = ids[keep], owner[keep], new[keep], last[keep]
        for at in (moved[~last[moved]], moved[moved > 0] - 1):
            at = at[~last[at]]
            new[at] = ranks.merged(ids[at], ids[at + 1])
        new[moved[last[moved]]] = _NONE
    owner, ids = np.concatenate(done_piece), np.concatenate(done_ids)
    return ids[np.argsort(owner, kind="stable")], total


def encode_texts(texts: Texts, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of ids of each text."""
    starts = piece_starts(texts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
    hashes = texts.span_hashes(starts, np.append(starts[1:], len(texts.data)), lower=False)
    distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    low = starts[sample]
    lengths = np.append(starts, len(texts.data))[sample + 1] - low

    whole = ranks.whole(distinct)
    counts = np.ones(len(distinct), dtype=np.int64)
    short = np.flatnonzero((whole < 0) & (lengths <= LONG_PIECE))
    found, counts[short] = _merge_all(ranks.of_byte[texts.data[_ragged(low[short], lengths[short])]], lengths[short], ranks) \
        if len(short) else (np.zeros(0, np.int64), 0)
    long = {i: _merge_long(ranks.of_byte[texts.data[low[i]:low[i] + lengths[i]]], ranks)
            for i in np.flatnonzero((whole < 0) & (lengths > LONG_PIECE))}
    for i, ids in long.items():
        counts[i] = len(ids)
    first = np.cumsum(counts) - counts
    table = np.empty(counts.sum(), dtype=np.uint32)
    table[first[whole >= 0]] = whole[whole >= 0]
    table[_ragged(first[short], counts[short])] = found
    for i, ids in long.items():
        table[first[i]:first[i] + len(ids)] = ids

    per_piece = counts[which]
    sums = np.append(0, np.cumsum(per_piece))
    edges = np.searchsorted(starts, texts.offsets)
    return table[_ragged(first[which], per_piece)], np.diff(sums[edges])


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths),
                                            [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
                                            ).cast(pa.binary())


def _with_column(batch: pa.RecordBatch, names: list[str], column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=names)


def read_ranks(path: str | None = None) -> bytes:
    """The lines of a vocabulary file (base64 token and rank); by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_path: str | None = None, text_column: str = "text",
           out_column: str = "token_ids") -> DataFrame:
    """``docs`` with the text replaced by its token ids, packed as little-endian unsigned 32-bit integers.

    Whole texts are encoded, without special tokens; a null text counts as empty and
    has no ids.  All other columns and all rows are kept.
    """
    others = [c for c in docs.columns if c not in (text_column, out_column)]
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = [*others, out_column]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(lines.value)
        for batch, texts in per_slice(batches, text_column, BLOCK_BYTES):
            ids, counts = encode_texts(texts, ranks)
            yield _with_column(batch, names, _binary(ids, counts * 4))

    picked = docs.select(*others, text_column)
    return picked.mapInArrow(rows, picked.select(*others, F.lit(b"").alias(out_column)).schema)


def decode(tokens: DataFrame, ranks_path: str | None = None, ids_column: str = "token_ids",
           out_column: str = "decoded") -> DataFrame:
    """``tokens`` with a binary column of the bytes that its packed ids stand for (null ids: no bytes)."""
    lines = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    others = [c for c in tokens.columns if c != out_column]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(lines.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                packed = part.column(part.num_columns - 1).fill_null(b"").to_pylist()
                ids = np.frombuffer(b"".join(packed), dtype="<u4")
                if len(ids) and (ids.max() >= len(ranks.known) or not ranks.known[ids].all()):
                    raise ValueError("an id is not in the vocabulary")
                lengths = ranks.lengths[ids]
                sums = np.append(0, np.cumsum(lengths))
                edges = np.append(0, np.cumsum([len(p) // 4 for p in packed]))
                decoded = _binary(ranks.bytes[_ragged(ranks.starts[ids], lengths)], np.diff(sums[edges]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], part.column(part.num_columns - 1), decoded],
                                                 names=[*names, out_column])

    names = [*(c for c in others if c != ids_column), ids_column]
    picked = tokens.select(*names)
    return picked.mapInArrow(rows, picked.withColumn(out_column, F.lit(b"")).schema)


def document_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded bytes of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs)).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

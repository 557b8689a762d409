"""Byte-level BPE encoding and decoding with numpy matrices of pieces."""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.common import PieceSplitter

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Texts cut and encoded together.
TEXTS_AT_ONCE = 512
#: Bytes from which a piece is merged on its own: rounds over a matrix cost the square of its width.
LONG_PIECE = 1024
#: Rank of a pair that does not merge, and the id in padding.
NO_RANK, PAD = np.int32(2**31 - 1), np.int32(-1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file (base64, space, rank)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.ranks_of_pairs = pairs
        bits = max(4, int(len(pairs) * 2).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._ranks = np.full(1 << bits, NO_RANK, np.int32)
        keys, values = np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int32)
        slots = self._slots(keys)
        while len(keys):  # each free slot takes its first key; the others move on by one
            free = self._keys[slots] == -1
            taken, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self._keys[taken], self._ranks[taken] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self._shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, NO_RANK where they do not merge or one is padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = np.full(keys.shape, NO_RANK, np.int32)
        open_ = np.flatnonzero(keys != -2)
        while len(open_):
            at = slots[open_]
            there = self._keys[at]
            hit = there == keys[open_]
            found[open_[hit]] = self._ranks[at[hit]]
            open_ = open_[~hit & (there != -1)]
            slots[open_] = (slots[open_] + 1) & self._mask
        return found


class ByteBpe:
    """Encodes texts to token ids and back; ids are the ranks of the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._table = PairTable(ranks)
        self._pieces = PieceSplitter()
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._tokens = np.full(max(ranks.values()) + 1, None, object)
        self._tokens[[*ranks.values()]] = [*ranks]
        every = np.arange(256)
        left, right = self._bytes[every.repeat(256)], self._bytes[np.tile(every, 256)]
        self._byte_pairs = self._table.rank(left, right).reshape(256, 256)
        self._known: dict[str, bytes] = {}  # a piece's ids as int32 bytes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The int32 ids of each text."""
        cut = [self._pieces(text) for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        merge: dict[str, bytes] = {}
        for piece in set().union(*cut) - self._known.keys():
            raw = piece.encode()
            whole = self._ranks.get(raw)
            if whole is None:
                merge[piece] = raw
            else:
                self._known[piece] = np.int32(whole).tobytes()
        self._known.update(zip(merge, self.merge([*merge.values()]), strict=True))
        known = self._known.__getitem__
        return [np.frombuffer(b"".join(map(known, pieces)), np.int32) for pieces in cut]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, merging its leftmost pair of lowest rank until none merges."""
        out = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) >= LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault(len(piece) // 4 * 4 + 4, []).append(i)  # room for some padding
        for width, rows in buckets.items():
            step = max(1, 4_000_000 // width)
            for at in range(0, len(rows), step):
                self._merge_matrix([*rows[at : at + step]], width, pieces, out)
        return out

    def _merge_matrix(self, rows: list[int], width: int, pieces: list[bytes], out: list) -> None:
        flat = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in rows]), np.uint8)
        flat = flat.reshape(len(rows), width)
        ids = self._bytes[flat]
        sizes = np.array([len(pieces[i]) for i in rows])
        ids[np.arange(width) >= sizes[:, None]] = PAD
        where = np.array(rows)
        ranks = self._byte_pairs[flat[:, :-1], flat[:, 1:]]
        ranks[np.arange(1, width) >= sizes[:, None]] = NO_RANK
        while len(where):
            every = np.arange(len(where))
            best = ranks.argmin(axis=1)  # the first of equals: the leftmost
            lowest = ranks[every, best]
            done = lowest == NO_RANK
            if done.any():
                ended = ids[done]
                size = (4 * (ended >= 0).sum(axis=1)).tolist()
                raw, step = ended.tobytes(), 4 * ids.shape[1]  # padding stands last in a row
                for k, i in enumerate(where[done].tolist()):
                    out[i] = raw[k * step : k * step + size[k]]
            ids, ranks, where, best, lowest = (x[~done] for x in (ids, ranks, where, best, lowest))
            if not len(where):
                return
            # Every row left merges one pair, so the matrix narrows by one column.
            every = np.arange(len(where))
            ids[every, best] = lowest
            keep = np.ones(ids.shape, bool)
            keep[every, best + 1] = False
            ids = ids[keep].reshape(len(where), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(where), -1)
            for side in (-1, 0):  # only pairs beside the new token changed
                near = best + side
                ok = np.flatnonzero((near >= 0) & (near < ids.shape[1] - 1))
                near = near[ok]
                ranks[ok, near] = self._table.rank(ids[ok, near], ids[ok, near + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, from a heap of (rank, position)."""
        pairs = self._table.ranks_of_pairs
        ids = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]

        def rank(i: int) -> int | None:
            return pairs.get(ids[i] << 32 | ids[after[i]]) if after[i] < len(ids) else None

        heap = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if ids[i] < 0 or rank(i) != r:
                continue  # one side has merged otherwise since
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (new := rank(j)) is not None:
                    heapq.heappush(heap, (new, j))
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._tokens[ids].tolist())


@lru_cache(maxsize=2)
def _bpe(ranks_file: bytes) -> ByteBpe:
    lines = map(bytes.split, ranks_file.splitlines())
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})


class BpeColumns:
    """``encode`` and ``decode`` as column functions for one vocabulary file.

    ``encode`` gives the ids of a text as array<int>; null and empty texts have
    none.  ``decode`` gives the bytes of such an array; null stays null.
    The file is read here, once, and broadcast: it has the vocabulary's size.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            bpe, parts = _bpe(shared.value), []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids = bpe.encode([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
                sizes = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                parts.append(pa.ListArray.from_arrays(sizes, np.concatenate(ids)))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            bpe = _bpe(shared.value)
            rows = (bpe.decode(row.values.to_numpy()) if row.is_valid else None for row in ids)
            return pa.array(rows, pa.binary())

        # So marked, ids that several columns use are worked out once; else Spark
        # would run the encoder again within each call of the decoder.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

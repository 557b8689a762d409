"""Token ids of documents in compressed shards that open one document at a time.

A written folder holds two Parquet tables:

* ``dictionary``: one zstandard dictionary and its SHA-256 hash;
* ``shards``: rows of about ``SHARD_BYTES``, in ascending document order.  ``data``
  is the documents' compressed id arrays back to back; ``index`` tells each
  document's id, its first token within the shard, its number of tokens, and the
  offset and length of its bytes in ``data``.  ``dictionary_hash`` names the
  dictionary that opens them.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.common import LETTERS, NUMBERS, SPACES, byte_letters

#: Texts from which the shared dictionary is trained; they only steer compression.
DICTIONARY_TEXTS, DICTIONARY_CHARS, DICTIONARY_BYTES = 1_000, 10_000, 64 * 1024
SHARD_BYTES = 1024 * 1024
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 300_000

SHARD_SCHEMA = (
    "part int, shard int, dictionary_hash string, n_tokens long, first_doc long, last_doc long, "
    "index array<struct<doc_id: long, start: long, n_tokens: long, offset: long, length: long>>, "
    "data binary"
)


#: How the tokenizer cuts lower-cased text, for characters below U+0250.
WORD_PATTERN = rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+"


#: Capitals below U+0250 whose small letters lie beyond, where that pattern does not know them.
FAR_CAPITALS = "".join(c for c in map(chr, range(0x250)) if max(c.lower()) >= "\u0250")


class WordEncoder:
    """Serialises texts to little-endian ids with a lower-casing word tokenizer.

    Its pieces never cross white space, and Latin texts need no normalisation but
    lower case.  So those are cut here and the library's model merges every distinct
    piece once; the library encodes all other texts, and special strings, whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        largest = max(self._tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id)
        self.dtype = np.dtype("<u2" if largest < 2**16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._model, self._letters = self._tokenizer.model, byte_letters()
        special = [re.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
        self._whole = re.compile("|".join([f"[\u0250-\U0010ffff{FAR_CAPITALS}]", *special])).search
        self._cut = re.compile(WORD_PATTERN).findall
        self._known: dict[str, bytes] = {}

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        spelled = piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(self._letters)
        return array(self.dtype.char, [token.id for token in self._model.tokenize(spelled)]).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        cut = [None if self._whole(text) else self._cut(text.lower()) for text in (t or "" for t in texts)]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        for piece in set().union(*filter(None, cut)) - self._known.keys():
            self._known[piece] = self._encode_piece(piece)
        known = self._known.__getitem__
        return [
            (self._encode_whole(text) if pieces is None else b"".join(map(known, pieces))) + self._end
            for text, pieces in zip(texts, cut, strict=True)
        ]


def _shard_writer(
    tokenizer_json: str, end_id: int, dictionary: bytes
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json, end_id)
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        part, shard = TaskContext.get().partitionId(), 0
        index: list[dict] = []
        data, tokens = bytearray(), 0

        def close() -> pa.RecordBatch:
            ids = [x["doc_id"] for x in index if x["doc_id"] is not None]
            row = {
                "part": part, "shard": shard, "dictionary_hash": hashlib.sha256(dictionary).hexdigest(),
                "n_tokens": tokens, "first_doc": min(ids, default=None), "last_doc": max(ids, default=None),
                "index": index, "data": bytes(data),
            }
            return pa.RecordBatch.from_pylist([row], SHARD_ARROW)

        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                for doc_id, raw in zip(some[0].to_pylist(), encoder(some[1].to_pylist()), strict=True):
                    packed, n = pack(raw), len(raw) // encoder.dtype.itemsize
                    index.append({"doc_id": doc_id, "start": tokens, "n_tokens": n, "offset": len(data), "length": len(packed)})
                    data += packed
                    tokens += n
                    if len(data) >= SHARD_BYTES:
                        yield close()
                        index, data, tokens, shard = [], bytearray(), 0, shard + 1
        if index:
            yield close()

    return write


_ENTRY = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "offset", "length")])
SHARD_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("shard", pa.int32()), ("dictionary_hash", pa.string()),
        ("n_tokens", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
        ("index", pa.list_(_ENTRY)), ("data", pa.binary()),
    ]
)


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, text_col: str) -> bytes:
    """A zstandard dictionary from the id arrays of about ``DICTIONARY_TEXTS`` texts, drawn by hash.

    It only steers compression, so at most ``DICTIONARY_CHARS`` characters of a text are used.
    Fewer texts than zstandard can train from give an empty dictionary.
    """
    one_in = max(1, docs.count() // DICTIONARY_TEXTS)
    drawn = docs.where(F.pmod(F.xxhash64(text_col), F.lit(one_in)) == 0).select(F.left(F.col(text_col), F.lit(DICTIONARY_CHARS)))
    texts = [row[0] for row in drawn.limit(DICTIONARY_TEXTS).collect()]
    samples = WordEncoder(tokenizer_json, end_id)(texts) if texts else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write shards by ascending id.

    Null and empty texts hold the end id alone.  Rows with a null id come first;
    repeated ids are all kept, in the order of their texts' hashes.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    dictionary = train_dictionary(docs, tokenizer_json, end_id, text_col)
    spark = docs.sparkSession
    digest = hashlib.sha256(dictionary).hexdigest()
    width = WordEncoder(tokenizer_json, end_id).dtype.itemsize
    spark.createDataFrame(
        [(digest, width, bytearray(dictionary))], "dictionary_hash string, id_bytes int, dictionary binary"
    ).write.parquet(f"{path}/dictionary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The hash splits a repeated id over partitions and settles the order of its rows.
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_shard_writer(tokenizer_json, end_id, dictionary), SHARD_SCHEMA).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a written folder: doc_id, start, n_tokens, ids (little-endian uint32).

    ``start`` counts the ids of all documents before.  With ``doc_ids`` only the
    shards that can hold them are read, and only those documents are decompressed.
    """
    dictionaries = {
        row.dictionary_hash: (row.id_bytes, bytes(row.dictionary))
        for row in spark.read.parquet(f"{path}/dictionary").collect()
    }
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    # Totals per part are as many as the write had tasks; within a part a window adds them up.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))
    starts = (
        shards.select("part", "shard", "n_tokens")
        .withColumn("ahead", F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens"))
        .join(before, "part")
        .select("part", "shard", (F.col("part_start") + F.col("ahead")).alias("first_token"))
    )
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        low, high = min(wanted, default=0), max(wanted, default=-1)
        shards = shards.where((F.col("last_doc") >= low) & (F.col("first_doc") <= high))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = {}
        for batch in batches:
            for k in range(len(batch)):
                digest, first, index, data = (column[k] for column in batch.columns)
                digest, first, data = digest.as_py(), first.as_py(), memoryview(data.as_buffer())
                width, dictionary = dictionaries[digest]
                if digest not in unpack:
                    if hashlib.sha256(dictionary).hexdigest() != digest:
                        raise ValueError(f"the dictionary stored as {digest} has another hash")
                    unpack[digest] = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
                rows = []
                for entry in index.as_py():
                    if wanted is None or entry["doc_id"] in wanted:
                        packed = data[entry["offset"] : entry["offset"] + entry["length"]]
                        ids = np.frombuffer(unpack[digest].decompress(packed), f"<u{width}").astype("<u4")
                        rows.append((entry["doc_id"], first + entry["start"], entry["n_tokens"], ids.tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        shards.join(starts, ["part", "shard"])
        .select("dictionary_hash", "first_token", "index", "data")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    )

import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexitally.llm import byte_bpe, token_counts, token_files
from lexitally.llm.common import PIECE_PATTERN, tokenizer_file
from lexitally.session import scratch_dir

from .rows import collected, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def by_id(pairs):
    return sorted(pairs, key=lambda p: (p[0] is None, p[0] or 0, str(p[1:])))


def test_counts_equal_the_library(spark):
    docs = documents(spark)
    path = tokenizer_file("byte_bpe_50k.json")
    counted = docs.select("doc_id", token_counts.token_count(spark, F.col("text"), path).alias("n")).collect()
    library = Tokenizer.from_file(path)
    expected = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in collected(docs)]
    assert by_id((r.doc_id, r.n) for r in counted) == by_id(expected)


def test_proven_strings_are_one_token_each():
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        proven = token_counts.whole_tokens(file.read())
    library = Tokenizer.from_file(path)
    assert len(proven) > 40_000
    assert all(len(library.encode(s, add_special_tokens=False).ids) == 1 for s in sorted(proven)[::50])


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    docs = documents(spark)
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.BpeColumns(spark, path)
    rows = docs.select("doc_id", "text", bpe.encode(F.col("text")).alias("ids"))
    rows = rows.select("*", bpe.decode(F.col("ids")).alias("decoded")).collect()
    library = tiktoken.Encoding("own", pat_str=PIECE_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_matrix_and_heap_merge_alike():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    pieces = [b"the" * n + b"re" for n in range(1, 60)] + [b"aaaaaaa", b" interesting", b"\xff\xfe\x00"]
    assert bpe.merge(pieces) == [bpe._merge_long(piece) for piece in pieces]


def test_word_ids_equal_the_library_for_every_latin_character():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), 2)
    texts = [text for c in map(chr, range(0x250)) for text in (c, f"a{c}b", f"{c}{c} X{c} 1{c}")]
    texts += ["ƏLIYEV PROSPEKTI", "Straße ŒUVRE ǅungla"]
    for text, ids in zip(texts, encoder(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_token_files_round_trip(spark):
    docs = documents(spark)
    path, tokenizer = scratch_dir(spark, "tokens"), tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, 2)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer)
    expected = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in collected(docs)]
    assert by_id((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == by_id(expected)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    some = token_files.read_token_files(spark, path, [5, 7]).select("doc_id", F.crc32("ids").alias("crc")).collect()
    assert sorted((r.doc_id, r.crc) for r in some) == sorted((r.doc_id, zlib.crc32(r.ids)) for r in rows if r.doc_id in (5, 7))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert docs.select(token_counts.token_count(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json"))).collect() == []
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, path).collect() == []

"""Token counts of whole texts, with a shortcut for pieces that are one token."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.common import PieceSplitter, byte_letters

#: Merged pieces that a worker remembers before it starts afresh.
REMEMBERED = 200_000


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Vocabulary strings proven to encode alone as exactly one token.

    A vocabulary may hold strings that no merge order reaches, so each string
    is encoded once and kept only if one token comes back.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer_json).model
    back = {letter: byte for byte, letter in byte_letters().items()}
    proven = set()
    for spelled in json.loads(tokenizer_json)["model"]["vocab"]:
        if all(c in back for c in spelled) and len(model.tokenize(spelled)) == 1:
            try:
                proven.add(bytes(back[c] for c in spelled).decode())
            except UnicodeDecodeError:
                pass  # part of a character: no piece of a text can equal it
    return frozenset(proven)


class TokenCounter:
    """Counts tokens: one for each proven piece, merges only for the rest."""

    def __init__(self, tokenizer_json: str, proven: frozenset[str]):
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(tokenizer_json).model
        self._proven = proven
        self._pieces = PieceSplitter()
        self._letters = byte_letters()
        self._merged: dict[str, int] = {}
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, special))) if special else None

    def _merge(self, piece: str) -> int:
        n = self._merged.get(piece)
        if n is None:
            if len(self._merged) >= REMEMBERED:
                self._merged.clear()
            spelled = piece.encode().decode("latin-1").translate(self._letters)
            n = self._merged[piece] = len(self._model.tokenize(spelled))
        return n

    def __call__(self, text: str | None) -> int:
        parts = self._special.split(text or "") if self._special else [text or ""]
        total = len(parts) - 1  # each special string between two parts is one token
        for part in parts:
            pieces = self._pieces(part)
            rest = [p for p in pieces if p not in self._proven]
            total += len(pieces) - len(rest) + sum(map(self._merge, rest))
        return total


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str, proven: frozenset[str]) -> TokenCounter:
    return TokenCounter(tokenizer_json, proven)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text`` under a byte-level BPE tokenizer file (.json).

    Special strings inside a text count as the one token they name; none is
    added.  Null and empty texts have 0 tokens.  The file is read here, once;
    workers get it and the proven strings as a broadcast of the vocabulary's size.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared = spark.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(*shared.value)
        return pa.array([counter(t.as_py()) for t in texts], pa.int64())

    return count(text)

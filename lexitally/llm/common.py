"""Small helpers that the operators of this package share."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import scratch_dir


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recount, and
    the planner knows the table's size, so it broadcasts only what is small.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


#: How byte-level vocabularies cut a text before merging bytes within each piece.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Letters, numbers and white space below U+0250, for the same pattern in ``re``.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = (
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)


class PieceSplitter:
    """Cuts texts into the pieces that a byte-level tokenizer merges within.

    Latin texts, most of them, take ``re``, the fastest.  ``regex`` has every
    alphabet, but knows newer letters and digits than the tokenizer libraries:
    they agree below U+0558 and on U+2000 to U+2BFF, so a text with any other
    character is cut by the ``tokenizers`` library itself.
    """

    def __init__(self):
        from tokenizers import Regex, pre_tokenizers

        self._latin = re.compile(LATIN_PATTERN).findall
        self._find = regex.compile(PIECE_PATTERN).findall
        self._beyond_latin = re.compile("[\u0250-\U0010ffff]").search
        self._unsure = re.compile("[\u0558-\u1fff\u2c00-\U0010ffff]").search
        self._library = pre_tokenizers.Split(Regex(PIECE_PATTERN), "isolated")

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self._beyond_latin(text):
            return self._latin(text)
        if self._unsure(text):
            return [piece for piece, _ in self._library.pre_tokenize_str(text)]
        return self._find(text)

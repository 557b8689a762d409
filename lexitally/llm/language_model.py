"""Language-model scores of texts: interpolated modified Kneser-Ney over pairs of words.

The model is counted by Spark and lies in three folders of sorted arrays, which workers memory-map:

* ``words``: the hash of every word, with running totals of their counts.  A word's
  place among the hashes is its number;
* ``pairs``: the numbers (below 2^31) of two neighbouring words in one key, with their count;
* ``weights``: for every word, the share that it leaves to the shorter context when it
  stands before (times its count), and its probability in the shorter context.

With ``c`` for counts, ``D`` for the discount of a count, and ``w`` after ``v``::

    p(w | v) = (c(v w) - D(c(v w))) / c(v) + left(v) * p(w)
    p(w)     = (b(w) - D'(b(w))) / pairs + left' / (words + 1)

where ``b(w)`` is the number of different words before ``w``.  Unknown words together have
the probability of a word that was never seen.  Longer contexts are left out: nearly every
triple of words is a new one, so their arrays would outgrow the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.common import stored
from lexitally.llm.hash_arrays import HashArrays, Sums, share, write_arrays
from lexitally.session import scratch_dir

#: Stands behind the last word of a text, and thus before the first; no word holds a blank.
END = b" "
END_HASH = np.array([xxhash.xxh64_intdigest(END)], np.uint64).view(np.int64)[0]
#: Characters of texts that are worked on together.
BATCH_CHARS = 4_000_000
#: Different words that a task counts before it passes them on.
HELD_WORDS = 4_000_000
#: Bytes of text whose words or pairs one task merges.
SHARD_BYTES = 64 * 1024 * 1024


def batches_of(texts: list[str | None]) -> Iterator[list[str]]:
    """``texts`` in parts of about ``BATCH_CHARS``, null as an empty text."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= BATCH_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hashes, at, lengths``: the ascending hashes of all words, each token's place among them, tokens per text."""
    words: list[bytes] = []
    lengths = []
    for text in texts:
        own = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
        words += own
        words.append(END)
        lengths.append(len(own) + 1)
    number = {word: n for n, word in enumerate(dict.fromkeys(words))}
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number)).view(np.int64)
    hashes, place = np.unique(hashes, return_inverse=True)
    return hashes, place[np.fromiter(map(number.__getitem__, words), np.int64, len(words))], np.array(lengths)


class Words(HashArrays):
    """The memory-mapped words of the training texts."""

    def __init__(self, shared: str):
        super().__init__(shared, ["<i8"])
        totals = [int(columns[1][-1]) for columns in self.blocks]
        #: Tokens before each block, and of all.
        self.tokens_ahead = np.cumsum([0, *totals])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``number, count, before`` of ascending hashes: -1, 0 for unknown words; ``before`` counts the tokens of lower hashes."""
        block, row = self.find(hashes)
        upto = self.values(block, row)[0]
        previous = self.values(block, np.where(row > 0, row - 1, -1))[0]
        number = np.where(row >= 0, self.ahead[block] + row, -1)
        return number, upto - previous, self.tokens_ahead[block] + previous


def _counted(columns: list[np.ndarray], names: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], list(names))


def count_words(texts: DataFrame, n_shards: int, path: str) -> None:
    """Write the words of ``text`` with their running totals."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Sums()

        def known() -> pa.RecordBatch:
            hashes, n = found.merged()
            shard = ((hashes.astype(np.float64) / 2**64 + 0.5) * n_shards).astype(np.int64)
            return _counted([np.minimum(shard, n_shards - 1), hashes, n], ("shard", "key", "n"))

        for batch in batches:
            for some in batches_of(batch[0].to_pylist()):
                hashes, at, _ = tokens(some)
                found.add([hashes, np.bincount(at, minlength=len(hashes))])
                if found.keys > HELD_WORDS:
                    yield known()
                    found = Sums()
        if found.rows:
            yield known()

    write_arrays(texts.mapInArrow(count, "shard long, key long, n long"), n_shards, path, lambda sums: [np.cumsum(sums[0])])


def count_pairs(texts: DataFrame, n_shards: int, words: str, path: str) -> None:
    """Write all pairs of neighbouring words with their counts.

    A shard holds as many tokens as any other: the followers of a frequent word are split by their numbers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words(words)
        for batch in batches:
            for some in batches_of(batch[0].to_pylist()):
                hashes, at, _ = tokens(some)
                number, frequency, before = known.look_up(hashes)
                end = number[np.searchsorted(hashes, END_HASH)]
                of = number[at]
                keys, n = np.unique(np.concatenate([[end], of[:-1]]) << 32 | of, return_counts=True)
                first = np.searchsorted(number, keys >> 32)  # every word is known here
                place = before[first] + frequency[first] * ((keys & 0xFFFFFFFF) / len(known))
                shard = (place * (n_shards / known.tokens_ahead[-1])).astype(np.int64)
                yield _counted([np.minimum(shard, n_shards - 1), keys, n], ("shard", "key", "n"))

    write_arrays(texts.mapInArrow(count, "shard long, key long, n long"), n_shards, path, lambda sums: [sums[0].astype("<f4")])


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from the numbers of things counted once to four times.

    Texts too few for the estimate take a half of a count at most.
    """
    if not all(n):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0, k) for k in (1, 2, 3))])


def _per_block(spark: SparkSession, pairs: str, work, schema: str) -> DataFrame:
    """``work`` over the mapped blocks of ``pairs``, one task for a few of them."""
    n_blocks = len(HashArrays(pairs, ["<f4"]).blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = HashArrays(pairs, ["<f4"]).blocks
        for batch in batches:
            for b in batch[0].to_pylist():
                yield work(*blocks[b])

    return spark.range(0, n_blocks, 1, max(1, n_blocks)).mapInArrow(run, schema)


@dataclass(frozen=True)
class KneserNey:
    """Names of the mapped folders, and the numbers that every worker needs."""

    words: str
    pairs: str
    weights: str
    discount: np.ndarray
    unknown: float

    def score(self, text: Column) -> Column:
        """``struct<n_tokens, n_known, train_tokens, base_score, score>`` of whole texts, with their end.

        Both scores are log10 probabilities, ``base_score`` by single words with one added to every
        count.  Null and empty texts are their end alone.
        """
        fields = "n_tokens long, n_known long, train_tokens long, base_score double, score double"

        @F.pandas_udf(fields)
        def scores(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            words, pairs = Words(self.words), HashArrays(self.pairs, ["<f4"])
            weights = HashArrays(self.weights, ["<f4", "<f4"])
            for part in parts:
                rows = [self._score(some, words, pairs, weights) for some in batches_of(part.tolist())]
                names = [field.split()[0] for field in fields.split(", ")]
                columns = map(np.concatenate, zip(*rows, strict=True)) if rows else [[]] * len(names)
                yield pd.DataFrame(dict(zip(names, columns, strict=True)))

        return scores(text)

    def _score(self, texts: list[str], words: Words, pairs: HashArrays, weights: HashArrays) -> list[np.ndarray]:
        hashes, at, lengths = tokens(texts)
        number, count, _ = words.look_up(hashes)
        total = int(words.tokens_ahead[-1])
        known = number >= 0
        left, alone = np.ones(len(hashes)), np.full(len(hashes), self.unknown)
        left[known], alone[known] = weights.values(*weights.find(number[known]))
        left[known] /= count[known]

        end = np.searchsorted(hashes, END_HASH)
        before = np.concatenate([[end], at[:-1]])
        both = known[before] & known[at]
        keys, place = np.unique(np.where(both, number[before] << 32 | number[at], -1), return_inverse=True)
        seen = pairs.values(*pairs.find(keys))[0].astype(np.float64)[place]
        kept = seen - self.discount[np.minimum(seen, 3).astype(int)]
        model = np.log10(kept / np.maximum(count[before], 1) + left[before] * alone[at])
        base = np.log10((count[at] + 1) / (total + len(words) + 1))

        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return [
            lengths, np.add.reduceat(known[at].astype(np.int64), starts), np.full(len(lengths), total),
            np.add.reduceat(base, starts), np.add.reduceat(model, starts),
        ]


def train_kneser_ney(docs: DataFrame, text_col: str = "text") -> KneserNey:
    """Count all words and pairs of ``docs`` and store the model in the cluster's shared folder.

    Null texts count as empty ones, and repeated rows each time.  Without any rows every word is unknown.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "language-model")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_shards = 1 + size // SHARD_BYTES
    count_words(texts, n_shards, f"{path}/words")
    words = share(spark, f"{path}/words")
    count_pairs(texts, n_shards, words, f"{path}/pairs")
    pairs = share(spark, f"{path}/pairs")

    def frequencies(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        of = np.bincount(np.minimum(n, 5).astype(int), minlength=6)
        return _counted([of[k : k + 1] for k in (1, 2, 3, 4)], ("n1", "n2", "n3", "n4"))

    def around(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """Per word, the different words behind it by their count (1, 2, more), and those before it."""
        first, at = np.unique(keys >> 32, return_inverse=True)
        by_count = [np.bincount(at[some], minlength=len(first)) for some in (n == 1, n == 2, n > 2)]
        second, before = np.unique(keys & 0xFFFFFFFF, return_counts=True)
        none, zeros = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
        columns = [np.concatenate(c) for c in ((first, second), *((b, zeros) for b in by_count), (none, before))]
        return _counted(columns, ("word", "one", "two", "more", "before"))

    def sums(*names: str) -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]

    of_pairs = _per_block(spark, pairs, frequencies, "n1 long, n2 long, n3 long, n4 long").agg(*sums("n1", "n2", "n3", "n4")).first()
    near = _per_block(spark, pairs, around, "word long, one long, two long, more long, before long")
    near = stored(near.groupBy("word").agg(*sums("one", "two", "more", "before")), "word-contexts")
    b = F.col("before")
    kinds = [F.count_if(b == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    of_words = near.agg(*kinds, F.count("*").alias("words"), F.coalesce(F.sum(b), F.lit(0)).alias("pairs")).first()
    discount, discount_alone = discounts([*of_pairs]), discounts([*of_words][:4])

    # Every word of the training texts has words before and behind it, so each has its weights.
    n1, n2, n_words, n_pairs = of_words.n1, of_words.n2, of_words.words, of_words.pairs
    left_alone = float(discount_alone @ [0, n1, n2, n_words - n1 - n2]) / n_pairs if n_pairs else 1.0
    unknown = left_alone / (n_words + 1)
    taken = F.element_at(F.array(*map(F.lit, discount_alone.tolist())), F.least(b, F.lit(3)).cast("int") + 1)
    left = F.col("one") * float(discount[1]) + F.col("two") * float(discount[2]) + F.col("more") * float(discount[3])
    shard = F.floor(F.col("word") * n_shards / max(n_words, 1))
    weights = near.select(shard.alias("shard"), F.col("word").alias("key"), left.alias("left"), ((b - taken) / max(n_pairs, 1) + unknown).alias("alone"))
    write_arrays(weights, n_shards, f"{path}/weights", lambda sums: [v.astype("<f4") for v in sums])
    return KneserNey(words, pairs, share(spark, f"{path}/weights"), discount, unknown)

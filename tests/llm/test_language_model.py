import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitally.llm import hash_arrays, language_model

from .rows import collected, documents, prose


def words_of(text):
    return [*(w.decode() for w in (text or "").encode().lower().split()), " "]


class PlainModel:
    """The same model by plain counting."""

    def __init__(self, texts):
        self.count, self.pairs = Counter(), Counter()
        for words in map(words_of, texts):
            self.count.update(words)
            self.pairs.update(zip([" ", *words], words))
        self.before = Counter(w for _, w in self.pairs)
        self.discount = self.discounts(self.pairs.values())
        self.discount_alone = self.discounts(self.before.values())

    @staticmethod
    def discounts(counts):
        n = Counter(counts)
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 0.5, 0.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) for k in (1, 2, 3))]

    def alone(self, w):
        left = sum(self.discount_alone[min(b, 3)] for b in self.before.values()) / len(self.pairs) if self.pairs else 1
        own = self.before[w] - self.discount_alone[min(self.before[w], 3)]
        return own / max(len(self.pairs), 1) + left / (len(self.count) + 1)

    def p(self, w, v):
        if not self.count[v]:
            return self.alone(w)
        left = sum(self.discount[min(n, 3)] for (a, _), n in self.pairs.items() if a == v)
        own = self.pairs[v, w] - self.discount[min(self.pairs[v, w], 3)]
        return (own + left * self.alone(w)) / self.count[v]

    def score(self, text):
        words = words_of(text)
        return sum(math.log10(self.p(w, v)) for w, v in zip(words, [" ", *words]))

    def base(self, text):
        total = sum(self.count.values())
        return sum(math.log10((self.count[w] + 1) / (total + len(self.count) + 1)) for w in words_of(text))


@pytest.mark.parametrize("block_rows", [50, 1 << 20])
def test_scores_equal_plain_counting(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hash_arrays, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(language_model, "BATCH_CHARS", 2_000)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 10 * block_rows)
    docs = documents(spark)
    training = docs.where("doc_id is null or doc_id % 3 != 0")
    model = language_model.train_kneser_ney(training)
    plain = PlainModel([text for _, text in collected(training)])
    # Some context's probabilities, with that of an unknown word, add up to one.
    assert sum(plain.p(w, "the") for w in [*plain.count, "never seen"]) == pytest.approx(1)
    rows = docs.select("text", model.score(F.col("text")).alias("s")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = words_of(row.text)
        assert (row.s.n_tokens, row.s.n_known) == (len(words), sum(plain.count[w] > 0 for w in words))
        assert row.s.train_tokens == sum(plain.count.values())
        assert row.s.base_score == pytest.approx(plain.base(row.text), rel=1e-9)
        assert row.s.score == pytest.approx(plain.score(row.text), rel=1e-5)


def test_unseen_texts_are_likelier_than_by_single_words(spark):
    # Made up: the next word mostly follows from the one before.
    texts = [" ".join(f"w{(start * 7**k) % 101}" for k in range(60)) for start in range(1, 101)]
    model = language_model.train_kneser_ney(documents(spark, texts[:80]))
    held = documents(spark, texts[80:]).select(model.score(F.col("text")).alias("s")).select("s.*").collect()
    assert all(row.score > row.base_score / 2 for row in held)


def test_tables_without_rows(spark):
    model = language_model.train_kneser_ney(documents(spark, []))
    row = documents(spark, [prose(1, 9)]).select(model.score(F.col("text")).alias("s")).first().s
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
    assert documents(spark, []).select(model.score(F.col("text"))).collect() == []

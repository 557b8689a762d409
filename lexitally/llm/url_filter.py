"""URL filtering by host and path rules, and by character models of accepted and rejected URLs."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass


import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.common import lower_ascii

#: Longest context of the models, and URLs of each verdict that they are fitted to.
ORDER, TRAIN_URLS = 5, 10_000


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct ``text, verdict``; null if none does."""
    chosen = F.lit(None).cast("struct<text: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


class MarkovModel:
    """Character model of variable order, smoothed from short contexts to long ones.

    A context of n characters gives its estimate the weight of its count, against
    the estimate of the next shorter context (Witten-Bell); characters never seen
    share the weight that is left.
    """

    def __init__(self, urls: list[str]):
        self.counts: dict[str, Counter] = {}
        for url in urls:
            text = "\2" * ORDER + url + "\3"
            for i in range(ORDER, len(text)):
                for n in range(ORDER + 1):
                    self.counts.setdefault(text[i - n : i], Counter())[text[i]] += 1
        self.totals = {context: (sum(c.values()), len(c)) for context, c in self.counts.items()}

    def log_probability(self, url: str) -> float:
        """Mean log-probability of a character, the end included."""
        text = "\2" * ORDER + url + "\3"
        total = 0.0
        for i in range(ORDER, len(text)):
            p = 1 / 65_536
            for n in range(ORDER + 1):
                context = text[i - n : i]
                if context not in self.totals:
                    break  # longer contexts were not seen either
                seen, kinds = self.totals[context]
                p = (self.counts[context][text[i]] + kinds * p) / (seen + kinds)
            total += math.log(p)
        return total / (len(text) - ORDER)


@dataclass
class UrlModel:
    """Accepts a URL whose accepted-to-rejected log-ratio reaches the threshold."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    def ratio(self, url: str | None) -> float:
        return self.accepted.log_probability(url or "") - self.rejected.log_probability(url or "")

    @classmethod
    def fit(cls, accepted: list[str], rejected: list[str]) -> UrlModel:
        """Models from four fifths of the URLs; the others set the threshold.

        The threshold makes the mean of both error rates smallest on the held-out
        fifth.  Without URLs of one kind, all are accepted.
        """
        held = [urls[::5] for urls in (accepted, rejected)]
        kept = [[u for i, u in enumerate(urls) if i % 5] for urls in (accepted, rejected)]
        model = cls(*map(MarkovModel, kept))
        if not accepted or not rejected:
            model.threshold = -math.inf
            return model
        good, bad = ([model.ratio(u) for u in urls] for urls in held)
        cuts = sorted({*good, *bad})
        errors = {
            (low + high) / 2: sum(x < high for x in good) / len(good) + sum(x >= high for x in bad) / len(bad)
            for low, high in zip([cuts[0] - 1, *cuts], cuts, strict=False)
        }
        model.threshold = min(errors, key=lambda cut: (errors[cut], abs(cut)))
        return model


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    The longest fitting rule decides.  URLs without one are judged by models of
    the URLs that the rules accept and reject, fitted to at most ``TRAIN_URLS`` of
    each, drawn by the URLs' hashes.  Null URLs and those without ``://`` have an empty
    host and path, and are judged as they stand.
    """
    url = F.col("url")
    judged = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select(
        "page_id", "url", host_of(url).alias("host"), path_of(url).alias("path")
    )
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))

    def drawn(verdict: str) -> list[str]:
        fitting = judged.where(F.col("fit.verdict") == verdict).select("url")
        return [row.url for row in fitting.orderBy(F.xxhash64("url")).limit(TRAIN_URLS).collect()]

    shared = pages.sparkSession.sparkContext.broadcast(UrlModel.fit(drawn("allow"), drawn("block")))

    @F.arrow_udf("boolean")
    def accepted(urls: pa.Array, ruled: pa.Array) -> pa.Array:
        model = shared.value
        return pa.array(
            [None if r else model.ratio(u) >= model.threshold for u, r in zip(urls.to_pylist(), ruled.to_pylist(), strict=True)],
            pa.bool_(),
        )

    by_model = F.when(accepted(url, F.col("fit").isNotNull()), "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path", F.col("fit.text").alias("rule"), F.coalesce(F.col("fit.verdict"), by_model).alias("verdict")
    )

"""Tokenizers and keyword matchers as Spark column expressions.

Matching is built-in expressions (regular expressions and higher-order array
functions), so it runs inside the JVM next to the scan.  Only the few lines whose
substring hits depend on the order of deletions go to Python.

Two matching modes exist and they deliberately disagree:

* **word** — every character outside ``A-Z``/``a-z`` separates words
  (digits, ``_``, accented letters included); a word equal to a keyword,
  ignoring ASCII case, is a hit.  ``State_politics`` hits, ``transports``
  does not.
* **substring** — text is split at runs of space, tab, CR, LF and FF, each
  token is lower-cased, and for each keyword *in list order*, while the token
  contains it, one hit is counted and its leftmost occurrence deleted.  Later
  keywords see the shortened token, so ``politicsports`` gives one
  ``politics`` and no ``sports``, while ``spsportsorts`` gives two ``sports``.

Both matchers return, per input row, an ``array<bigint>`` of hit counts
aligned with the keyword array, so that a row is never exploded into one row
per token just to be filtered away again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white space the substring matcher splits on.
WHITESPACE_SPLIT = "[ \t\n\r\f]+"
LETTER_RUN = "[A-Za-z]+"
BOM = "\ufeff"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_quote(s: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def word_pattern(keywords: Sequence[str]) -> str:
    """Regex that matches exactly the letter runs equal to one of ``keywords``.

    ``(?i)`` without Java's UNICODE_CASE flag folds ASCII case only, so a
    Kelvin sign or a dotted capital I never turns into a keyword letter; the
    look-arounds make a match a whole run of ASCII letters.  The first of them
    passes over all characters that begin no keyword.
    """
    if not keywords:
        raise ValueError("at least one keyword is required")
    alternation = "|".join(_java_quote(k) for k in sorted(set(keywords), key=lambda k: (-len(k), k)))
    begins = "".join(_java_quote(c) for c in sorted({k[0] for k in keywords}))
    return f"(?i)(?=[{begins}])(?<![A-Za-z])(?:{alternation})(?![A-Za-z])"


def letter_tokens(text: Column | str) -> Column:
    """``array<string>`` of the lower-cased runs of ASCII letters in ``text``."""
    return F.transform(F.regexp_extract_all(_as_col(text), F.lit(LETTER_RUN), 0), F.lower)


def letter_token_count(text: Column | str) -> Column:
    """Number of letter runs in ``text`` (0 for null)."""
    return F.coalesce(F.regexp_count(_as_col(text), F.lit(LETTER_RUN)), F.lit(0)).cast("bigint")


def whitespace_tokens(text: Column | str) -> Column:
    """``array<string>`` of lower-cased white-space-delimited tokens, empties dropped."""
    parts = F.split(F.lower(_as_col(text)), WHITESPACE_SPLIT, -1)
    return F.filter(parts, lambda t: t != "")


def word_hits(text: Column | str, keywords: Sequence[str]) -> Column:
    """``array<string>`` of the keyword words in ``text``, lower-cased, in text order.

    One regular-expression pass per row: only hits leave the expression.
    """
    matches = F.regexp_extract_all(_as_col(text), F.lit(word_pattern(keywords)), 0)
    return F.transform(matches, F.lower)


def count_per_keyword(hits: Column, keywords: Column) -> Column:
    """Align a list of hit strings with ``keywords``: ``array<bigint>`` of counts."""
    return F.transform(
        keywords, lambda k: F.size(F.filter(hits, lambda h: h == k)).cast("bigint")
    )


def word_counts(text: Column | str, keywords: Sequence[str]) -> Column:
    """Whole-word hits of each keyword in ``text`` as ``array<bigint>``; the text is searched once for all of them."""
    from lexitally.functions.keywords import keyword_array

    zeros = F.array_repeat(F.lit(0).cast("bigint"), len(keywords))
    counts = bound(word_hits(text, keywords), lambda hits: count_per_keyword(hits, keyword_array(keywords)))
    return F.when(_as_col(text).isNull(), zeros).otherwise(counts)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _is_bordered(k: str) -> bool:
    return any(k[:j] == k[-j:] for j in range(1, len(k)))


def _stack_consume(token: str, k: str) -> tuple[str, int]:
    """Leftmost deletion as a stack: push characters, pop ``k`` whenever the stack ends with it.

    Each character is pushed once and popped at most once, so this is
    linear in the token (times ``len(k)`` for the comparison).
    """
    width, last, n = len(k), k[-1], 0
    stack: list[str] = []
    push = stack.append
    for ch in token:
        push(ch)
        if ch == last and len(stack) >= width and "".join(stack[-width:]) == k:
            del stack[-width:]
            n += 1
    return "".join(stack), n


def consume_one(token: str, k: str, is_bordered: bool | None = None) -> tuple[str, int]:
    """Delete ``k`` from ``token`` leftmost-first while it occurs: ``(rest, deletions)``.

    Fast path (one ``str.replace``), exact when the replaced string holds no
    ``k`` and ``k`` cannot overlap itself across two neighbouring matches
    (it is unbordered, or all gaps between matches are at least
    ``len(k) - 1`` long); otherwise the linear stack algorithm.
    """
    if k not in token:
        return token, 0
    rest = token.replace(k, "")
    if k not in rest:
        if is_bordered is None:
            is_bordered = _is_bordered(k)
        if not is_bordered or all(len(p) >= len(k) - 1 for p in token.split(k)[1:-1]):
            return rest, (len(token) - len(rest)) // len(k)
    return _stack_consume(token, k)


def consume_counts(token: str, keywords: Sequence[str]) -> list[int]:
    """Consuming hits of each keyword, in list order, in one lower-cased token."""
    out = []
    for k in keywords:
        token, n = consume_one(token, k)
        out.append(n)
    return out


def quick_substring_counts(lowered: Column, keywords: Sequence[str]) -> Column:
    """``struct<n: array<bigint>, exact: boolean>``: hits by replacing each keyword in the whole line.

    Keywords hold no white space, so no match crosses two tokens.  Replacing all
    occurrences at once equals deleting them one by one unless the keyword still
    occurs afterwards, or it ends with its own prefix and two occurrences stand so
    close that what lies between could complete a match; ``exact`` is false then.
    For a keyword that does not occur, the line is searched once and nothing else is done.
    """

    def step(line: Column, left: Sequence[str], counts: list[Column], exact: Column) -> Column:
        if not left:
            return F.struct(F.array(*counts).alias("n"), exact.alias("exact"))
        k = left[0]

        def after(rest: Column) -> Column:
            n = ((F.octet_length(line) - F.octet_length(rest)) / len(k.encode())).cast("bigint")
            sure = ~rest.contains(k)
            if _is_bordered(k):
                sure &= ~line.rlike(f"(?s){_java_quote(k)}.{{0,{len(k) - 2}}}{_java_quote(k)}")
            return step(rest, left[1:], [*counts, n], exact & ((F.octet_length(line) == F.octet_length(rest)) | sure))

        return bound(F.replace(line, F.lit(k), F.lit("")), after)

    return step(lowered, list(keywords), [], F.lit(True))


def token_by_token(lowered: Column, keyword_lists: Sequence[Sequence[str]]) -> Column:
    """Hits of each list's keywords in Arrow batches, one deletion after the other; null stays null."""
    lists = [list(ks) for ks in keyword_lists]
    every = sorted({k for ks in lists for k in ks})

    def count(line: str | None) -> list[list[int]] | None:
        if line is None:
            return None
        tokens = [t for t in re.split("[ \t\n\r\f]+", line) if any(k in t for k in every)]
        return [[sum(n) for n in zip(*(consume_counts(t, ks) for t in tokens), strict=True)] for ks in lists]

    @F.arrow_udf("array<array<bigint>>")
    def counts(lines: pa.Array) -> pa.Array:
        return pa.array([count(line.as_py()) for line in lines], pa.list_(pa.list_(pa.int64())))

    return counts(lowered)


def strip_bom(text: Column) -> Column:
    """``text`` without one leading U+FEFF."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def python_word_counts(text: str | None, keywords: Sequence[str]) -> list[int]:
    """Plain-Python statement of word matching, for tests and small checks."""
    if text is None:
        return [0] * len(keywords)
    words = re.sub("[^A-Za-z]+", " ", text).lower().split(" ")
    return [sum(1 for w in words if w == k) for k in keywords]


def python_substring_counts(text: str | None, keywords: Sequence[str]) -> list[int]:
    """Plain-Python statement of consuming substring matching."""
    counts = [0] * len(keywords)
    if text is None:
        return counts
    for token in re.split("[ \t\n\r\f]+", text.lower()):
        for i, k in enumerate(keywords):
            while k in token:
                j = token.index(k)
                token = token[:j] + token[j + len(k):]
                counts[i] += 1
    return counts


def substring_hits(df: DataFrame, keys: Sequence[str], text: str, keyword_lists: Sequence[Sequence[str]]) -> DataFrame:
    """Consuming substring hits per row, for one or more keyword lists.

    Returns ``keys..., list, k, n``: for list number ``list`` (0-based) and
    its keyword number ``k``, ``n >= 1`` hits in the row.  Text is lower-cased,
    filtered and counted in the JVM, for those lists alone that have a keyword in the line; only lines for
    which that is not exact reach Python, the others go there as null.
    """
    lists = [list(ks) for ks in keyword_lists]
    lowered = df.select(*keys, F.lower(F.col(text)).alias("_t"))

    def holds(keywords: Iterable[str]) -> Column:
        return reduce(or_, (F.col("_t").contains(k) for k in keywords), F.lit(False))

    hit = lowered.where(holds(sorted({k for ks in lists for k in ks})))
    counted = [F.when(holds(ks), quick_substring_counts(F.col("_t"), ks)) for ks in lists]
    quick = hit.select("*", F.array(*counted).alias("_quick"))
    odd = quick.select(*keys, "_quick", F.when(F.exists("_quick", lambda q: ~q["exact"]), F.col("_t")).alias("_odd"))
    slow = odd.select(*keys, "_quick", token_by_token(F.col("_odd"), lists).alias("_slow"))
    counts = slow.select(*keys, F.posexplode(F.coalesce("_slow", F.col("_quick")["n"])).alias("list", "_n"))
    return counts.select(*keys, "list", F.posexplode("_n").alias("k", "n")).where(F.col("n") > 0)

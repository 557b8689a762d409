"""Personal data: exact formats, and look-alikes that boosted trees accept."""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.common import bound, stored

#: Formats with certain checks.  Java would try every start within a long run of
#: characters, so repeats are possessive and a run is entered at its start only.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: High-recall generators for the text between valid spans: any long number, any token
#: with an at sign or its spelled-out form.
#: The usual groups of digits come first: numbers side by side are then proposed one by one.
GROUPED = (
    r"[0-9]{4}(?:[ .-][0-9]{4}){3}", r"(?:1[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", r"0[0-9](?:[ .-][0-9]{2}){4}",
)
LOOSE = {
    "number": rf"(?:(?:{'|'.join(GROUPED)})(?![0-9])|\(?[0-9](?:[ ().-]{{0,3}}+[0-9]){{6,}}+)",
    "address": r"(?<![^\s@<>()\[\]])[^\s@<>()\[\]]++(?:@| ?[\[(]at[\])] ?)[^\s@<>()\[\]]++",
}
KINDS = [*FORMATS, *LOOSE]
#: Words before a span that announce one.
HINTS = r"(?i)(?:phone|tel|fax|call|mobile|cell|contact|mail|card|visa|account|whatsapp)\W{0,3}$"
#: The country code of an international phone number, with its plus sign.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .-]*"
#: Long numbers of another sort: dates, also with an hour, lists of years, amounts, and fractions.
_YEAR, _MONTH, _DAY = "(?:1[5-9]|20)[0-9]{2}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
OTHER_NUMBERS = (
    rf"^(?:{_YEAR}[-. ]{_MONTH}[-. ]{_DAY}|{_DAY}[-. ]{_MONTH}[-. ]{_YEAR}|{_MONTH}[-. ]{_DAY}[-. ]{_YEAR}"
    rf"|{_YEAR}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01]))(?:[ -]+[0-9]{{1,6}})?$"
    rf"|^{_YEAR}(?:[ .()-]+{_YEAR})+$|^[1-9][0-9]?(?:[ .][0-9]{{3}}){{2,}}$|^[0-9]{{1,2}}\.[0-9]{{5,}}$"
)
#: What stands before a number that names a thing, or that is part of a longer word.
OTHER_NAMES = r"(?i)(?:\b(?:order|invoice|ticket|isbn|issn|serial|version|build|id|item|article|patent)\W{0,3}|[\p{L}_/#])$"
#: Made-up spans, ``#`` for any digit and ``=`` for a card's check digit: the trees know these forms even where a corpus has no valid span.
PERSONAL = ["(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "##########", "1 ### ### ####", "0## ########",
            "0### ######", "0# ## ## ## ##", "0#.##.##.##.##", "0## #### ####", "### ### ###", "###-####", "a.b## [at] mail#.example.org",
            "4### #### #### ###=", "5###-####-####-###=", "4###.####.####.###=", "5##############="]
IMPERSONAL = ["19##-1#-0#", "0#.1#.20##", "20##1#0#", "19##-20##", "# ### ###", "#.########", "####################", "a## [at] noon"]
#: The least share of the made-up spans among all that the trees learn from, and the precision that their threshold must reach.
MADE_UP_SHARE, PRECISION = 0.1, 0.95
#: Scores are told apart in so many steps for the threshold; a power of two, so that no score is rounded up.
SCORE_STEPS = 1 << 14
#: Array items and characters handled together, so that the time for long texts grows with their length.
BLOCK = 2_048


def may_hold(text: Column, kind: str) -> Column:
    """A cheap test without which a text cannot hold ``kind``."""
    if kind == "email":
        return text.contains("@")
    if kind == "address":
        return text.contains("@") | text.contains("at]") | text.contains("at)")
    return text.contains("+") if kind == "phone" else text.rlike("[0-9][^A-Za-z]{0,3}[0-9]")


def is_valid(kind: str, hit: Column) -> Column:
    """The check beyond the format of ``FORMATS``; loose kinds have none and are never valid."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }.get(kind, F.lit(False))


def cut(text: Column, kind: str) -> Column:
    """The text as array of ``gap, hit``; the last gap has a null hit."""
    pattern = (FORMATS | LOOSE)[kind]
    pieces = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    whole = F.array(F.struct(text, F.lit(None).cast("string")))
    kinds = "array<struct<gap: string, hit: string>>"
    return F.when(may_hold(text, kind), pieces.cast(kinds)).otherwise(whole.cast(kinds))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` (a sum or a maximum) over each number of an array and all before it."""

    def fold(some: Column) -> Column:  # copies the array for every item, hence the blocks
        return F.aggregate(some, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(step(F.element_at(done, -1), v))))

    def joined(blocks: Column) -> Column:
        def all_blocks(firsts: Column) -> Column:
            return F.transform(blocks, lambda block, n: F.transform(F.slice(block, 2, BLOCK), lambda v: step(F.get(firsts, n), v)))

        return F.flatten(bound(fold(F.transform(blocks, lambda block: F.element_at(block, -1))), all_blocks))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return bound(F.transform(starts, lambda i: fold(F.slice(values, i, BLOCK))), joined)


def located(text: Column, kind: str, offset: Column) -> Column:
    """Hits of one kind as array of ``start, kind, end, valid, hit, before, after``; ``kind`` is the place in ``KINDS``."""

    def placed(pieces: Column) -> Column:
        def span(piece: Column, end: Column, after: Column) -> Column:
            hit = piece["hit"]
            return F.struct(
                (offset + end - F.length(hit)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (offset + end).alias("end"),
                is_valid(kind, hit).alias("valid"), hit.alias("hit"), F.right(piece["gap"], F.lit(24)).alias("before"), after.alias("after"),
            )

        hits = F.slice(pieces, 1, F.size(pieces) - 1)
        ends = running(F.transform(hits, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda a, b: a + b)
        return bound(ends, lambda e: F.transform(hits, lambda p, i: span(p, F.get(e, i), F.left(F.get(pieces, i + 1)["gap"], F.lit(1)))))

    return bound(cut(text, kind), placed)


def parts(text: Column, spans: Column) -> Column:
    """The text around ``spans`` as array of ``start, text, kind``.

    Spans are ordered by start; those that overlap count as one.  ``kind`` is that of the
    span behind a part, and null for the last part.
    """

    def between(blocks: Column, start: Column, end: Column) -> Column:
        def piece(n: Column) -> Column:
            first = F.greatest(start - n * BLOCK, F.lit(0))
            return F.substring(F.get(blocks, n), first + 1, F.greatest(end - n * BLOCK - first, F.lit(0)))

        return F.array_join(F.transform(F.sequence((start / BLOCK).cast("int"), (end / BLOCK).cast("int")), piece), "")

    def around(tops: Column) -> Column:
        last = F.struct(F.length(text).alias("start"), F.lit(None).cast("int").alias("kind"))
        stops = F.concat(F.transform(spans, lambda s: F.struct(s["start"], s["kind"])), F.array(last))
        passed = F.transform(stops, lambda s, i: F.struct(F.coalesce(F.get(tops, i - 1), F.lit(0)).alias("start"), s["start"].alias("end"), s["kind"].alias("kind")))
        apart = F.filter(passed, lambda p: p["start"] <= p["end"])
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return bound(blocks, lambda b: F.transform(apart, lambda p: F.struct(p["start"], between(b, p["start"], p["end"]).alias("text"), p["kind"])))

    whole = F.array(F.struct(F.lit(0).alias("start"), text.alias("text"), F.lit(None).cast("int").alias("kind")))
    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, whole).otherwise(bound(ends, around))


def candidates(text: Column) -> Column:
    """Valid spans of ``text`` by start and kind, then the loose ones between them, as in ``located``."""

    def with_loose(valid: Column) -> Column:
        def loose(part: Column) -> Column:
            return F.concat(*[located(part["text"], kind, part["start"]) for kind in LOOSE])

        return F.concat(valid, F.flatten(F.transform(parts(text, valid), loose)))

    every = F.concat(*[F.filter(located(text, kind, F.lit(0)), lambda s: s["valid"]) for kind in FORMATS])
    return bound(F.sort_array(every), with_loose)


def passes_luhn(digits: Column) -> Column:
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def is_refuted(span: Column) -> Column:
    """Whether a loose span is certainly something else: no host behind the at sign, or a number of another sort."""
    hit, word = span["hit"], F.lit(r"^\p{L}")
    other = hit.rlike(OTHER_NUMBERS) | span["before"].rlike(OTHER_NAMES) | F.coalesce(F.regexp_like(span["after"], word), F.lit(False))
    too_long = hit.rlike("^[0-9]{16,}$") & ~passes_luhn(hit)
    return F.when(span["kind"] == KINDS.index("address"), ~hit.rlike(r"\.\p{L}{2,}\W*$")).otherwise(other | too_long)


def disguised(span: Column) -> Column:
    """A valid span as loose spans show it: a phone without plus sign, without country code, and with a zero for it; a card with dots."""
    hit = span["hit"]
    national = F.regexp_replace(hit, COUNTRY_CODE, "")
    phones = F.filter(F.array(F.substring(hit, 2, 99), national, F.concat(F.lit("0"), national)), lambda p: p.rlike(f"^{LOOSE['number']}$"))
    card = F.array(hit, F.translate(hit, " -", ".."))
    same = F.when(span["kind"] == KINDS.index("ip"), F.array().cast("array<string>")).when(span["kind"] == KINDS.index("card"), card).otherwise(F.array(hit))
    return F.when(span["kind"] == KINDS.index("phone"), phones).otherwise(same)


def features(hit: Column, before: Column) -> list[Column]:
    """Format and context of a candidate; an at sign and its spelled-out form are the same."""
    hit = F.regexp_replace(hit, r" ?[\[(]at[\])] ?", "@")
    only = F.regexp_replace(hit, "[^0-9]", "")
    digits = F.length(only)
    numbers = [
        digits, F.length(hit), F.length(hit) - digits,
        F.length(F.regexp_extract(hit, "^[^0-9]*([0-9]*)", 1)), F.length(F.regexp_extract(hit, "([0-9]*)[^0-9]*$", 1)),
        F.size(F.split(hit, "[^0-9]+")), F.size(F.split(hit, r"\.")), F.size(F.split(hit, "-")),
        hit.contains("(").cast("int"), hit.contains("@").cast("int"), hit.rlike(r"\.\p{L}{2,}\W*$").cast("int"),
        before.rlike(HINTS).cast("int"), before.rlike(r"[\w/=#-]$").cast("int"), passes_luhn(only).cast("int"),
    ]
    return [number.cast("double") for number in numbers]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as plain data: ``(feature, threshold, low, high)`` or a leaf's value."""

    trees: list[tuple[float, tuple | float]]
    threshold: float

    def rate(self, values: Column) -> Column:
        """The probability of a personal span with these ``features``."""

        def answer(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, low, high = node
            return F.when(values[feature] <= threshold, answer(low)).otherwise(answer(high))

        margin = reduce(lambda a, b: a + b, [answer(tree) * weight for weight, tree in self.trees], F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def probability(self, hit: Column, before: Column) -> Column:
        return bound(F.array(*features(hit, before)), self.rate)

    def accepts(self, hit: Column, before: Column) -> Column:
        return self.probability(hit, before) >= self.threshold


def examples(spark: SparkSession) -> DataFrame:
    """``hit, before, label`` of the made-up spans, each with several digits."""
    rnd = random.Random(7)
    forms = [(form, label) for label, some in ((1, PERSONAL), (0, IMPERSONAL)) for form in some for _ in range(12)]

    def made_up(form: str) -> str:
        text = "".join(str(rnd.randint(0, 9)) if c == "#" else c for c in form)
        digits = [int(c) for c in reversed(text) if c.isdigit()]
        check = -sum(d if i % 2 else d // 5 + 2 * d % 10 for i, d in enumerate(digits)) % 10
        return text.replace("=", str(check))

    rows = [(made_up(form), "", label) for form, label in forms]
    return spark.createDataFrame(rows, "hit string, before string, label int")


def train_spans(found: DataFrame) -> SpanModel:
    """Trees that tell disguised valid spans from refuted ones, fitted to the ``candidates`` column of ``found``.

    Loose spans that no check proves or refutes have no label: they take no part here, so
    they may be as frequent as they like.  All others do, and ``examples`` too.  Spans whose features
    are equal become one row that weighs as much as they; both labels weigh the same.  Half of the spans
    set the threshold: the lowest score of a valid span from which ``PRECISION`` are valid.
    """
    names = [f"f{i}" for i in range(len(features(F.col("hit"), F.col("before"))))]
    spans = found.select(F.explode("candidates").alias("s"))
    proved = spans.where("s.valid").select(F.explode(disguised(F.col("s"))).alias("hit"), "s.before", F.lit(1).alias("label"))
    refuted = spans.where(~F.col("s.valid") & is_refuted(F.col("s"))).select("s.hit", "s.before", F.lit(0).alias("label"))
    labelled = proved.unionByName(refuted).withColumn("made_up", F.lit(False))
    rows = labelled.unionByName(examples(found.sparkSession).withColumn("made_up", F.lit(True)))
    values = [column.alias(name) for column, name in zip(features(F.col("hit"), F.col("before")), names, strict=True)]
    held = (F.pmod(F.xxhash64("hit", "before"), F.lit(2)) == 0).alias("held")
    alike = rows.select(F.col("label").cast("double").alias("label"), "made_up", held, *values)
    alike = stored(alike.groupBy(*alike.columns).agg(F.count("*").alias("n")), "span-features")

    sizes = {(row.held, row.label, row.made_up): row.n for row in alike.groupBy("held", "label", "made_up").agg(F.sum("n").alias("n")).collect()}
    weight = F.lit(None).cast("double")
    for part in (False, True):
        for label in (0.0, 1.0):
            real, made_up = sizes.get((part, label, False), 0), sizes[part, label, True]
            each = max(1.0, MADE_UP_SHARE * real / made_up)  # of the made-up spans; a real one counts once
            for kind, one in ((False, 1.0), (True, each)):
                same = (F.col("held") == part) & (F.col("label") == label) & (F.col("made_up") == kind)
                weight = F.when(same, F.col("n") * (one / (real + each * made_up))).otherwise(weight)
    weighted = alike.withColumn("weight", weight)  # adds up to 1 for each label, in either half
    scale = sum(n for (part, _, _), n in sizes.items() if not part)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(weighted.where("not held").withColumn("weight", F.col("weight") * scale))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="weight").fit(vectors)

    def plain(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), float(split.threshold()), plain(node.leftChild()), plain(node.rightChild())

    trees = [(float(w), plain(tree._java_obj.rootNode())) for w, tree in zip(model.treeWeights, model.trees, strict=True)]
    values = F.array(*names)
    score = F.floor(SpanModel(trees, 0.0).rate(values) * SCORE_STEPS) / SCORE_STEPS
    scored = weighted.where("held").groupBy(score.alias("score")).agg(
        F.sum(F.col("weight") * F.col("label")).alias("valid"), F.sum(F.col("weight") * (1 - F.col("label"))).alias("wrong")
    )
    valid = wrong = 0.0
    threshold = 1.0  # no score is as high
    for row in scored.orderBy(F.desc("score")).collect():  # at most SCORE_STEPS rows
        valid, wrong = valid + row.valid, wrong + row.wrong
        if row.valid and valid >= PRECISION * (valid + wrong):
            threshold = row.score
    return SpanModel(trees, threshold)


def personal_spans(found: Column, model: SpanModel) -> Column:
    """``start, kind, end, added`` by start and kind, of the valid and the accepted ones among ``candidates``."""
    names = [*FORMATS]

    def span(s: Column) -> Column:
        is_card = s["hit"].rlike("^[0-9]{12,}$") | (F.length(F.regexp_replace(s["hit"], "[^0-9]", "")) > 15)
        number = F.when(is_card, names.index("card")).otherwise(names.index("phone"))
        kind = F.when(s["valid"], s["kind"]).when(s["kind"] == KINDS.index("address"), names.index("email")).otherwise(number)
        return F.struct(s["start"], kind.alias("kind"), s["end"], (~s["valid"]).alias("added"))

    chosen = F.filter(found, lambda s: F.when(s["valid"], True).when(is_refuted(s), False).otherwise(model.accepts(s["hit"], s["before"])))
    return F.sort_array(F.transform(chosen, span))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, candidates`` of every document, written once."""
    found = candidates(F.coalesce(F.col(text_col), F.lit("")))
    return stored(docs.select(F.col(id_col).alias("doc_id"), found.alias("candidates")), "candidates")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every document, null and empty ones included.

    ``spans`` is an array of ``start, kind, end, added`` by start and kind (the place in
    ``FORMATS``), whose offsets count code points: all valid spans, and between them the look-alikes that the
    trees accept (``added``; long numbers count as cards from 12 unbroken or 16 digits, else as phones).
    """
    found = find_candidates(docs, id_col, text_col)
    return found.select("doc_id", personal_spans(F.col("candidates"), train_spans(found)).alias("spans"))


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with each valid or accepted span of the text replaced by its kind, as in ``[EMAIL]``.

    Spans are those of the original text; where some overlap, the kind of the first stands for
    all.  All rows and columns stay; null texts stay null.
    """
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in FORMATS])
    text = F.col(f"doc.`{text_col}`")
    found = docs.select(F.struct("*").alias("doc"), candidates(F.coalesce(docs[text_col], F.lit(""))).alias("candidates"))
    chosen = found.select("doc", personal_spans(F.col("candidates"), model).alias("spans"))
    around = chosen.select("doc", parts(text, F.col("spans")).alias("parts"))
    pieces = F.transform("parts", lambda p: F.concat(p["text"], F.coalesce(F.get(labels, p["kind"]), F.lit(""))))
    redacted = around.select("doc", F.when(text.isNotNull(), F.array_join(pieces, "")).alias("redacted"))
    return redacted.select(*[F.col("redacted" if name == text_col else f"doc.`{name}`").alias(name) for name in docs.columns])


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``redact`` with trees fitted to the candidates of ``docs``."""
    return redact(docs, train_spans(find_candidates(docs, id_col, text_col)), text_col)

"""Phrase index, SimHash, licences and personal data against plain Python versions."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from lexitally.llm import licenses, personal_data, phrase_index, queries, simhash
from lexitally.llm.common import stored
from lexitally.llm.components import connected_components
from lexitally.llm.license_texts import LICENSE_TEXTS

from .rows import ODD_TEXTS, collected, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def order(rows):
    return sorted(rows, key=str)


def test_leaks_equal_a_scan_of_all_windows(spark):
    passages = [prose(100 + i, 30) for i in range(6)]
    texts = [prose(i, 80) for i in range(15)] + ODD_TEXTS
    texts += [f"{prose(1, 20)} {passages[0]} {prose(2, 9)}", passages[1].upper(), passages[2][:60], f"Tiny item here. {passages[3]}{passages[3]}"]
    items = [*enumerate(passages), (0, passages[4]), (7, "tiny ITEM"), (8, None), (9, "..."), (None, passages[0]), (10, passages[0])]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = phrase_index.find_leaks(docs, benchmark).collect()
    expected = []
    for doc_id, text in collected(docs):
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            sought = words(item)
            n = min(10, len(sought))
            windows = {tuple(sought[i : i + n]) for i in range(len(sought) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= {str(item_id)} - {"None"}
        expected.append((doc_id, len(own), len(hit), sorted(names)))
    assert order((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found) == order(expected)
    assert sum(1 for e in expected if e[2]) >= 3
    docs = docs.withColumns({name: F.lit("clash") for name in ("leaked_text", "key")})
    kept = phrase_index.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert order(r.doc_id for r in kept.collect()) == order(e[0] for e in expected if not e[2])


def test_phrases_that_repeat_themselves(spark):
    # Made-up texts of one or two words over and over, long enough to stall if every place met every other.
    benchmark = spark.createDataFrame([("one", "go " * 4000), ("two", "tick tock " * 1000 + "end")], "item_id string, text string")
    texts = ["go " * 20_000 + "stop", "so go go go", "tock tick " * 5000, "x " + "tock tick " * 4 + "tock end go"]
    found = phrase_index.find_leaks(documents(spark, texts), benchmark).where("n_words > 0").collect()
    assert {(r.n_words, r.n_hit, *r.item_ids) for r in found} == {
        (20_001, 20_000, "one"), (4, 0), (10_000, 10_000, "two"), (12, 10, "two"),
    }


def test_near_phrases_allow_other_words_between(spark):
    texts = ["alpha quick brown beta fox", "fox alpha brown", "fox " + "filler " * 30 + "brown quick", None]
    phrases, _ = phrase_index.read_phrases(spark.createDataFrame([(1, "Quick brown fox")], "i long, t string"), "i", "t")
    index = phrase_index.build_index(documents(spark, texts), phrases)
    near = phrase_index.near_phrases(index, phrases, 5).join(index.lengths(), "row")
    assert {r.doc_id for r in near.collect()} == {0, None, 1}  # the first text and its repeated rows


def test_leaks_of_empty_tables(spark):
    docs, none = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.find_leaks(docs, none).collect() == []
    assert {r.n_hit for r in phrase_index.find_leaks(documents(spark, ["a b"]), none).collect()} == {0}


def plain_simhash(text, n):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + n]) for i in range(len(own) - n + 1)] or [" ".join(own)] * bool(own)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all_pairs(spark):
    base = prose(3, 400)
    near = [base.replace(" ", f" w{i} ", 1) for i in range(12)]
    docs = documents(spark, [prose(i, 60) for i in range(10)] + [base, base] + near + ODD_TEXTS)
    rows = [(i, plain_simhash(t, 3)) for i, t in collected(docs)]
    root = [*range(len(rows))]
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (rows[a][1] ^ rows[b][1]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    expected = [
        (i, f"{h:016x}", min((rows[b][0] for b in range(len(rows)) if root[b] == root[a] and rows[b][0] is not None), default=None))
        for a, (i, h) in enumerate(rows)
    ]
    assert order(map(tuple, simhash.near_duplicate_groups(docs, 3, 2).collect())) == order(expected)
    kept = simhash.drop_near_duplicates(docs, 3, 2)
    assert kept.columns == docs.columns
    assert order(r.doc_id for r in kept.collect()) == order({e[2] for e in expected})
    assert simhash.near_duplicate_groups(documents(spark, []), 3, 2).collect() == []
    assert simhash.drop_near_duplicates(documents(spark, []), 3, 2).collect() == []


def test_links_reach_all_pairs_within_two_bits(spark):
    rnd = random.Random(5)
    start = [rnd.getrandbits(64) for _ in range(4)]
    values = {s ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))) for s in start for _ in range(60)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    roots = dict(simhash.group_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2).collect())
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                assert roots[a] == roots[b]
    with pytest.raises(ValueError, match="even"):
        simhash.linked_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(5, i) for i in range(6, 40)] + [(7, 7), (1, 40), (39, 40)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in range(5, 41)}}


def test_licenses_match_whole_units_in_any_spelling(spark):
    mit, gpl = LICENSE_TEXTS["MIT"][0], LICENSE_TEXTS["GPL-3.0-or-later"][0]
    texts = [
        "Copyright (c) 2020 Some One\n\n" + mit.upper().replace(",", " ;"),
        "Prose before.\nreleased under the mit licence\nprose behind",
        f"Some prose.\n\n{gpl}\n\nMore prose",
        mit[:-30],
        None,
        "",
    ]
    docs = documents(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"])
    found = licenses.find_licenses(docs.select("doc_id", F.element_at(F.array(*map(F.lit, texts)), F.col("doc_id").cast("int") + 1).alias("text")), licenses.known_licenses(spark))
    assert order(map(tuple, found.collect())) == order(
        [(0, "text", "MIT", 1), (1, "line", "MIT", 1), (2, "paragraph", "GPL-3.0-or-later", 1)]
    )
    assert licenses.find_licenses(documents(spark, []), licenses.known_licenses(spark)).collect() == []


def test_licenses_of_several_paragraphs_are_found_within_a_text(spark):
    mit, bsd, apache = (LICENSE_TEXTS[name][0] for name in ("MIT", "BSD-3-Clause", "Apache-2.0"))
    known = licenses.known_licenses(spark)
    full = {r.license_id: r.text for r in known.collect() if len(r.text) > 5000}
    header = "".join(f"# {line}\n" for line in apache.split("\n"))
    texts = [f"# Tool\n\nUsage.\n\n## License\n\nMIT License\n\n{mit}", f"BSD 3-Clause License\n\n{bsd}", f"{header}\nimport os\n", mit.replace("\n\n", "\n\nNo.\n\n"), *full.values()]
    found = licenses.find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), known)
    expected = [(0, "passage", "MIT", 1), (1, "passage", "BSD-3-Clause", 1), (2, "passage", "Apache-2.0", 1)]
    assert len(full) == 7
    assert order(map(tuple, found.collect())) == order(expected + [(4 + i, "text", name, 1) for i, name in enumerate(full)])


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(p) <= 255 for p in h.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda h: 12 <= len(d := re.sub("[^0-9]", "", h)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 9 <= len(re.sub("[^0-9]", "", h)) <= 15),
    }
    spans = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(checks.values()) for m in re.finditer(p, text or "") if ok(m[0])]
    return sorted(spans)


#: Made-up personal data, and strings that come close to it.
MADE_UP = ["a.b@mail.example.com", "x@y", "_@a.b_c@d-e.f.g.", "é@x.yz", "1.2.3.4", "001.2.3.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
           "4111111111111112", "4111-1111-1111-1111-", "+1 (437) 555-0689", "+49 1.2.3.4", "+12", "(437) 555-0689", "🙂", "+4111111111111111",
           "user [at] host.org", "2021-03-04", "00000000000000"]


def test_certain_spans_equal_plain_patterns(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(MADE_UP) + rnd.choice((" ", "", "\n", " word ", "..", "é")) for _ in range(rnd.randint(1, 12))) for _ in range(150)]
    docs = documents(spark, texts + ODD_TEXTS + ["1" * 20_000, "a." * 20_000 + "@", "1 " * 20_000, "+1" + " " * 20_000])
    found = personal_data.find_personal_data(docs).collect()
    got = [(r.doc_id, [(s.start, s.kind, s.end) for s in r.spans if not s.added]) for r in found]
    assert order(got) == order((i, plain_spans(t)) for i, t in collected(docs))
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []


def test_certain_spans_are_counted_by_kind(spark, scratch):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices(MADE_UP, k=rnd.randint(1, 9))) for _ in range(60)]
    documents(spark, texts + ODD_TEXTS).write.parquet(f"{scratch}/documents.parquet")
    found = queries.personal_spans(spark, scratch).collect()
    got = [(r.doc_id, [r.n_email, r.n_ip, r.n_card, r.n_phone]) for r in found]
    wanted = [(i, [sum(kind == k for _, kind, _ in plain_spans(t)) for k in range(4)]) for i, t in collected(documents(spark, texts + ODD_TEXTS))]
    assert order(got) == order(wanted)


def test_every_labelled_span_shapes_the_trees(spark, monkeypatch):
    """Rare valid spans count, however many others there are: the weights add up to all of them."""
    texts = [f"Call +1 (437) 555-{1000 + i} now" for i in range(6000)] + ["card 4111 1111 1111 1111 x"] * 3  # made up
    kept = {}

    def keep(df, name):
        kept[name] = stored(df, name)
        return kept[name]

    found = personal_data.find_candidates(documents(spark, texts))
    monkeypatch.setattr(personal_data, "stored", keep)
    personal_data.train_spans(found)
    learned = kept["span-features"].where("label = 1 and not made_up")
    phones = sum(len(plain_spans(text)) for _, text in collected(documents(spark, texts)) if "Call" in (text or ""))
    assert learned.agg({"n": "sum"}).first()[0] == 3 * phones + 2 * 3
    assert learned.count() < 20


def test_look_alikes_are_accepted_and_redacted(spark):
    rnd = random.Random(4)

    def phone():
        return f"({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}"

    texts = [f"Call +1 {phone()} now, order {rnd.randint(10**7, 10**8)} of 2021" for _ in range(300)] + [f"Call {phone()} now"] * 3
    docs = documents(spark, texts)
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert len(spans[5]) == 1
    redacted = personal_data.redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert redacted.where("doc_id = 5 and text like 'Call [PHONE] now, order%'").count() == 1
    assert [len(spans[i]) for i in range(300, 303)] == [1, 1, 1]
    assert redacted.where("doc_id >= 300 and text = 'Call [PHONE] now'").count() == 3


def test_look_alikes_are_found_where_no_span_is_valid(spark):
    texts = [f"Ring (437) 555-{i} or write to user{i} [at] host.org, order {i}{i}, on 2021-03-04" for i in range(1000, 1040)]  # made up
    redacted = personal_data.redact_personal_data(documents(spark, texts)).where("doc_id = 7").first().text
    assert redacted.startswith("Ring [PHONE] or write to [EMAIL]")
    assert redacted.endswith(" order 10071007, on 2021-03-04")


def test_overlapping_spans_are_replaced_as_a_whole(spark):
    filler = "é🙂 word " * 1000
    texts = ["Call +33.1.42.68.53.00 now", f"{filler}+33.1.42.68.53.00{filler}a@b.org", "a@b.org" + ", 1.2.3.4" * 5000, None, ""]  # made up
    wanted = ["Call [PHONE] now", f"{filler}[PHONE]{filler}[EMAIL]", "[EMAIL]" + ", [IP]" * 5000, None, ""]
    redacted = collected(personal_data.redact_personal_data(documents(spark, texts)))
    assert order(redacted) == order(collected(documents(spark, wanted)))


def test_numbers_side_by_side_are_all_redacted(spark):
    texts = [  # made up, with card numbers that providers publish for trials
        "cards 4111 1111 1111 1111 5500 0000 0000 0004 end", "Call 437-555-0189 437-555-0190 now", "card 4111.1111.1111.1111 x",
        "Call 1 437-555-0189 1 437-555-0190 now", "in 2012 2013 2014 2015 and 2016 it rained",
    ]
    wanted = ["cards [CARD] [CARD] end", "Call [PHONE] [PHONE] now", "card [CARD] x", "Call [PHONE] [PHONE] now", texts[4]]
    redacted = collected(personal_data.redact_personal_data(documents(spark, texts)))
    assert order(redacted) == order(collected(documents(spark, wanted)))

"""Documents that the tests make up: prose, copies, odd rows, and clashing extra columns."""

import random

WORDS = "the of and river table seven glass tion München naïve année 12 x's don't 3rd 中文 🙂 É".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, kind string, pos int"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    made = ["".join(rnd.choice(("an", "ther", "ou", "st", "ing", "é")) for _ in range(rnd.randint(1, 4))) for _ in range(40)]
    return "".join(rnd.choice(WORDS + made) + rnd.choice((" ", " ", " ", ", ", ".\n", "\t", "  ")) for _ in range(n))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "A", ".", "a b", "́x ͅ \x1c\x85\xa0y", "x" * 3000, "ab" * 2500, " " * 2000 + "end",
             "<|endoftext|>", "a<|endoftext|> b <|startoftext|>", "ᲊ Ꟛ ՘ \U00011de0 12", "İ ß ſ K", "é é"]


def documents(spark, texts=None):
    """Rows with null and repeated ids; the last columns clash with names that operators use inside."""
    if texts is None:
        texts = [prose(i, 5 + 37 * i % 300) for i in range(40)] + ODD_TEXTS
    rows = [(i, text) for i, text in enumerate(texts)]
    if rows:
        rows += [(None, texts[0]), (None, None), (0, texts[0]), (1, texts[0])]
    return spark.createDataFrame([(i, t, None, None, None, "r", "k", 1) for i, t in rows], SCHEMA)


def collected(df):
    return [(row.doc_id, row.text) for row in df.select("doc_id", "text").collect()]

"""Near-duplicate groups by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.common import stored
from lexitally.llm.components import connected_components

HASH_SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
#: Shingles whose bits are counted together.
SHINGLES_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: each bit is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = [*map(b" ".join, zip(*shifted, strict=False))]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles[at : at + SHINGLES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(shingles)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of every whole text; null and wordless texts get 0."""

    @F.arrow_udf("long")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return hashes(text)


def ball(radius: int) -> list[int]:
    """Masks of all fingerprints within ``radius`` bits, varied segment by segment."""
    flips = [
        1 << (segment * SEGMENT_BITS + bit) for segment in range(SEGMENTS) for bit in range(SEGMENT_BITS)
    ]
    masks = [sum(chosen) for n in range(radius + 1) for chosen in combinations(flips, n)]
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all ``fingerprint`` rows within ``max_bits`` of each other.

    Every fingerprint enters a table under each value that lies within half of
    ``max_bits`` of it, varying one segment and keeping the others.  Two
    fingerprints meet under a common value exactly if they differ in at most
    ``max_bits`` bits.  One value has at most as many fingerprints as the ball has
    members (65 for 2 bits), however many near copies there are, and each links
    to the value's smallest one, so links grow in proportion to the fingerprints.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.explode(F.array(*map(F.lit, ball(max_bits // 2))))
    entries = fingerprints.select("fingerprint", masks.alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("key"), "fingerprint"
    )
    first = F.min("fingerprint").over(Window.partitionBy("key"))
    links = entries.select(F.col("fingerprint").alias("b"), first.alias("a")).where("a != b")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def group_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, root``: equal roots for fingerprints that links connect."""
    linked = connected_components(linked_fingerprints(fingerprints, max_bits))
    return fingerprints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id that
    links of up to ``max_bits`` differing bits reach.  Repeated rows stay; ids that
    are null take no part in the smallest one, which is null if a group has no other.
    """
    hashed = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    groups = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = stored(group_fingerprints(groups.select("fingerprint"), max_bits), "fingerprint-roots")
    firsts = stored(roots.join(groups, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component_id")), "group-ids")
    ids = stored(roots.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint-ids")
    return hashed.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Null ids count as largest; of repeated rows exactly one stays.  All columns stay.
    """
    numbered = stored(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            fingerprint(docs[text_col], shingle_words).alias("fingerprint"),
        ),
        "fingerprinted",
    )
    order = F.struct(F.col(f"doc.`{id_col}`").isNull(), F.col(f"doc.`{id_col}`"), F.col("row"))
    groups = numbered.groupBy("fingerprint").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    groups = stored(groups, "fingerprint-groups")
    roots = stored(group_fingerprints(groups.select("fingerprint"), max_bits), "fingerprint-roots")
    whole = roots.join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    copied = stored(whole.where("n > 1").select("root", F.col("first.row").alias("kept")), "copied-groups")
    firsts = stored(roots.join(copied, "root").select("fingerprint", "kept"), "kept-rows")
    # The rows that go are far fewer than those that stay, so the texts need no shuffle for longer.
    copies = stored(numbered.select("row", "fingerprint").join(firsts, "fingerprint").where("row != kept").select("row"), "copies")
    return numbered.join(copies, "row", "left_anti").select("doc.*")

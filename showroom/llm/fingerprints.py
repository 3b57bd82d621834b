"""SimHash fingerprints of texts, and all pairs of them within a Hamming distance.

Each term votes with its weight for the bits that are set in its hash, and the
majority gives the bits of the fingerprint, so similar texts differ in few bits.
Votes are sums over the terms of a text, two bits to a 64-bit counter, which
Spark reduces next to the data; a text of any length is one row of counters
afterwards.  Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Longer terms say more about a text than short ones, up to this many letters.
HEAVIEST = 12


def term_weight(term: Column) -> Column:
    """Square of the number of letters, so that short common words do not decide the fingerprint; 0 for null."""
    length = F.least(F.coalesce(F.length(term), F.lit(0)), F.lit(HEAVIEST)).cast("long")
    return length * length


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", out: str = "fingerprint") -> DataFrame:
    """One 64-bit fingerprint for each combination of ``keys``, from the whole text beside it.

    Null, empty and blank texts have fingerprint 0.  Rows with equal keys are read
    as one text.
    """
    terms = texts.select(*keys, F.explode_outer(F.split(F.col(text), r"\s+")).alias("_term"))
    hashed = terms.select(*keys, F.xxhash64("_term").alias("_hash"),
                          term_weight(F.col("_term")).alias("_weight"))
    pair = F.lit(0x0000000100000001)
    votes = hashed.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *[
        F.sum(F.col("_weight") * F.shiftrightunsigned("_hash", i).bitwiseAND(pair)).alias(f"_votes{i}")
        for i in range(BITS // 2)])

    def bit(i: int) -> Column:
        both = F.col(f"_votes{i % 32}")
        count = F.shiftrightunsigned(both, 32) if i >= 32 else both.bitwiseAND(F.lit(0xFFFFFFFF))
        value = (1 << i) if i < 63 else -(1 << 63)
        return F.when(2 * count > F.col("_all"), F.lit(value)).otherwise(F.lit(0).cast("long"))

    return votes.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS))).alias(out))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1.0 - F.bit_count(a.bitwiseXOR(b)) / BITS


# Fingerprints with equal keys in a table; where more meet, they are told apart by further bits.
MEETING = 256


def _masks(bits: list[int], blocks: int, equal: int) -> list[int]:
    """The bits cut into ``blocks``, and a mask for each choice of ``equal`` of them, as signed numbers."""
    cuts = [len(bits) * i // blocks for i in range(blocks + 1)]
    parts = [sum(1 << b for b in bits[cuts[i]:cuts[i + 1]]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, equal)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def near_pairs(prints: DataFrame, radius: int = 3, blocks: int = 5, fingerprint: str = "fingerprint",
               meeting: int = MEETING) -> DataFrame:
    """All pairs of different fingerprints with at most ``radius`` different bits: ``a < b, distance``.

    The bits are cut into ``blocks``.  Two such fingerprints are equal in at least
    ``blocks - radius`` of them, so there is one table for each choice of that many
    blocks, keyed by them, and only rows with equal keys meet.  Where more than
    ``meeting`` would, the other bits are cut and chosen from in the same way, so a
    large group of similar texts is split and no pair is lost.  Each fingerprint
    takes part once, however many texts share it; null takes no part.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be below the number of blocks")
    equal = blocks - radius
    first = _masks(list(range(BITS)), blocks, equal)
    second = [_masks([b for b in range(BITS) if not m >> b & 1], blocks, equal) for m in first]
    distinct = prints.select(F.col(fingerprint).alias("print")).where("print is not null").distinct().checkpoint()
    keyed = distinct.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in first]))
                            .alias("table", "key"))
    crowded = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > meeting).drop("rows")
    more = F.element_at(F.array(*[F.array(*map(F.lit, masks)) for masks in second]), F.col("table") + 1)
    split = (keyed.join(crowded, ["table", "key"], "left_semi").select("print", "table", "key", F.posexplode(more).alias("part", "mask"))
             .select("print", "table", "part", F.col("key").bitwiseOR(F.col("print").bitwiseAND(F.col("mask"))).alias("key")))
    rows = keyed.join(crowded, ["table", "key"], "left_anti").select("print", "table", F.lit(-1).alias("part"), "key").unionByName(split)
    a, b = rows.alias("a"), rows.alias("b")
    distance = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    meets = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("table", "part", "key")]
    near = (F.col("a.print") < F.col("b.print")) & (distance <= radius)
    return (a.join(b, reduce(lambda x, y: x & y, [*meets, near]))
            .select(F.col("a.print").alias("a"), F.col("b.print").alias("b"), distance.alias("distance")).distinct())


def near_counts(prints: DataFrame, radius: int = 3, fingerprint: str = "fingerprint") -> DataFrame:
    """``fingerprint, others``: for each fingerprint with any, how many others are within ``radius`` bits."""
    pairs = near_pairs(prints, radius, fingerprint=fingerprint)
    return (pairs.select(F.explode(F.array("a", "b")).alias(fingerprint))
            .groupBy(fingerprint).agg(F.count(F.lit(1)).alias("others")))

"""Order-independent document fingerprints that can be updated by addition.

A text is a multiset of paragraphs. Each paragraph hashes to a wide vector and
a text's fingerprint is the sum of its paragraphs' vectors modulo 2^32 in every
lane. Texts with the same paragraphs in any order have equal fingerprints, and
adding or deleting a paragraph adds or subtracts its vector, without the rest
of the text.

The lanes are: the number of units; eight lanes of the paragraph's own hash,
which tell different multisets apart; and 64 lanes to which every unit of
the paragraph, a few words long, adds +1 or -1. The squared length of the difference of two such
sums estimates how many units the texts do not share, which gives
fingerprints a likeness and not only equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = 1 << 32
HASHES = 4
SIGNS = 64
FIRST_SIGN = 1 + 2 * HASHES
#: Units end at sentence marks and after words with one of these last letters. The text itself
#: thus decides where it is cut, also without any mark, and a change moves only the cuts near it.
UNIT_END = (r"[.!?\n\u3002\uff01\uff1f\uff0c\u3001\u061f\u0964]+|"
            r"(?<=[enrstENRST\u0430\u0435\u0438\u043e])[^\p{L}\p{N}]*\s[^\p{L}\p{N}]*")


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One fingerprint per distinct ``keys``: the key columns and ``lanes`` array<bigint>.

    A null text counts as an empty one. Rows that share all keys are summed, so
    a text may come in several rows (chunks that end at paragraph ends). Sums
    combine before the shuffle: one row per text leaves each task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    paragraphs = F.split(text, "\n", -1)
    sentences = F.split(text, UNIT_END, -1)
    units = docs.select(*keys, F.posexplode(F.array(paragraphs, sentences)).alias(
        "__kind", "__units")).select(*keys, "__kind", F.explode("__units").alias("__unit"))
    # Paragraphs fill the hashes and sentences the signs; what is 0 adds nothing below.
    whole = F.col("__kind") == 0
    units = units.select(
        *keys, F.when(whole, 0).otherwise(1).alias("__one"),
        *[F.when(whole, F.xxhash64(F.lit(k), "__unit")).otherwise(0).alias(f"__h{k}")
          for k in range(HASHES)],
        F.when(whole, 0).otherwise(F.xxhash64(F.lit(HASHES), "__unit")).alias("__s"))
    sums = [F.sum("__one").alias("__n")]
    for k in range(HASHES):
        sums.append(F.sum(F.col(f"__h{k}").bitwiseAND(MODULUS - 1)).alias(f"__l{2 * k}"))
        sums.append(F.sum(F.shiftrightunsigned(f"__h{k}", 32)).alias(f"__l{2 * k + 1}"))
    # Each of these counts the ones of two bits, in the halves of a 64-bit sum.
    for k in range(SIGNS // 2):
        sums.append(F.sum(F.shiftrightunsigned("__s", k).bitwiseAND(MODULUS + 1)).alias(f"__b{k}"))
    found = units.groupBy(*keys).agg(*sums)
    ones = [F.col(f"__b{k}").bitwiseAND(MODULUS - 1) for k in range(SIGNS // 2)]
    ones += [F.shiftrightunsigned(f"__b{k}", 32) for k in range(SIGNS // 2)]
    lanes = [F.col("__n"), *[F.col(f"__l{k}") for k in range(2 * HASHES)],
             *[2 * n - F.col("__n") for n in ones]]
    return found.select(*keys, F.array(*[F.pmod(x, F.lit(MODULUS)) for x in lanes]).alias("lanes"))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of both texts together or, with ``sign`` -1, of ``a`` without ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(MODULUS)))


def as_text(lanes: Column) -> Column:
    """All lanes in hexadecimal, eight digits each."""
    return F.array_join(F.transform(lanes, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of units that two texts have in common, from 0 to 1.

    It compares the squared length of the difference with the squared lengths of
    both vectors of signs. Equal fingerprints give 1; otherwise the estimate's
    standard error is about a sixth.
    """
    def signed(x: Column) -> Column:
        return F.when(x >= MODULUS // 2, x - MODULUS).otherwise(x)

    def length(lanes: Column) -> Column:
        return F.aggregate(F.slice(lanes, FIRST_SIGN + 1, SIGNS), F.lit(0.0),
                           lambda total, x: total + F.pow(signed(x), F.lit(2.0)))

    both = F.greatest(length(a) + length(b), F.lit(1.0))
    return F.when(a == b, 1.0).otherwise(
        F.greatest(F.lit(0.0), 1 - length(combined(a, b, -1)) / both))

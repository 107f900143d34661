"""Blocks of IPv4 addresses that contain each other.

Two blocks share an address only if one covers the other, that is if its
leading bits are the start of the other's. So each block looks up its 33
possible covers by equality, and no two blocks are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = "(0|[1-9][0-9]{0,2})"
BLOCK = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}/(0|[1-9][0-9]?)\z"


def parse_block(text: Column) -> tuple[Column, Column]:
    """The leading bits of a block as a number, and how many they are; null unless it is address, slash and length."""
    part = lambda i: F.regexp_extract(text, BLOCK, i).try_cast("long")
    length = part(5)
    valid = (length <= 32) & (part(1) < 256) & (part(2) < 256) & (part(3) < 256) & (part(4) < 256)
    address = ((part(1) * 256 + part(2)) * 256 + part(3)) * 256 + part(4)
    return F.when(valid, F.floor(address / F.pow(F.lit(2.0), 32 - length))), F.when(valid, length)


def block_text(bits: Column, length: Column) -> Column:
    """A block written as its lowest address and its length."""
    address = (bits * F.pow(F.lit(2.0), 32 - length)).cast("long")
    octet = lambda i: F.shiftright(address, 8 * i).bitwiseAND(F.lit(255)).cast("string")
    return F.concat(F.concat_ws(".", octet(3), octet(2), octet(1), octet(0)), F.lit("/"), length.cast("string"))


def overlaps(blocks: DataFrame, network: str, cidr: str) -> DataFrame:
    """Add ``overlaps`` and ``widest`` to every row.

    ``overlaps`` counts the other rows of the same ``network`` whose block
    shares an address with this one, equal ones too; ``widest`` is the largest
    of the network's blocks that covers it, perhaps itself. Both are null where
    ``cidr`` is no valid block. Rows may repeat; each counts.
    """
    bits, length = parse_block(F.col(cidr))
    rows = blocks.withColumn("bits", bits).withColumn("length", length)
    found = rows.filter("length is not null").groupBy(F.col(network).alias("network"), "bits", "length").agg(F.count("*").alias("n"))
    covers = found.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "length")).alias("cover_length"))
    covers = covers.withColumn("cover_bits", F.floor(F.col("bits") / F.pow(F.lit(2.0), F.col("length") - F.col("cover_length"))))
    # Everything within a block, itself included, summed before any join.
    within = covers.groupBy("network", F.col("cover_bits").alias("bits"), F.col("cover_length").alias("length")).agg(F.sum("n").alias("within"))
    cover = found.select("network", F.col("bits").alias("cover_bits"), F.col("length").alias("cover_length"), F.col("n").alias("cover_n"))
    above = covers.join(cover, ["network", "cover_bits", "cover_length"]).groupBy("network", "bits", "length").agg(
        F.sum("cover_n").alias("above"), F.min(F.struct("cover_length", "cover_bits")).alias("widest")
    )
    # The row's own block stands in both sums, and the row itself is no other.
    result = above.join(within, ["network", "bits", "length"]).join(found, ["network", "bits", "length"]).select(
        F.col("network").alias(network), "bits", "length", (F.col("above") + F.col("within") - F.col("n") - 1).alias("overlaps"),
        block_text(F.col("widest.cover_bits"), F.col("widest.cover_length")).alias("widest"),
    )
    return rows.join(result, [network, "bits", "length"], "left").drop("bits", "length")

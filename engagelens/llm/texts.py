"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits in the filter of ids (8 MB).
FILTER_BITS = 2**26


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column used inside a lambda would otherwise be computed again for every
    element the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def spaced_words(text: Column) -> Column:
    """The text as `` Word word Word `` with one space around every word.

    Words are runs of ASCII letters, digits and all characters beyond ASCII.
    A null text or one without words gives a single space.
    """
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(
        F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")))


def count_words(spaced: Column) -> Column:
    """Number of words in a text made by ``spaced_words``."""
    return (F.length(F.regexp_replace(spaced, "[^ ]+", "")) - 1).cast("long")


def perhaps_among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` with a column ``perhaps``, which is false only where ``ids`` do not hold the row's id.

    The ids are hashed into a filter of fixed size that every task receives, so
    an exact join needs to shuffle only the rows that pass.  More ids let more
    other rows pass.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    filled = (ids.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_bit"))
              .repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(filled), "_part", "left")
            .withColumn("perhaps", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
            .drop("_part", "_bits"))

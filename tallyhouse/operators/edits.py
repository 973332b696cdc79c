"""Find each string's most frequent neighbour at edit distance 1, without pairwise comparison.

An edit inserts, deletes or replaces one character, or transposes two adjacent ones. Each string gets
one join key per position and edit type, built from the position and the text around the edit. Two
strings are one edit apart if and only if they share a key, so only the top string per key is needed.
The cost grows with the total length of the vocabulary, regardless of how many strings are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import digest
from tallyhouse.operators.joins import lookup_join

# An edit's width is the number of characters removed to build its key: 0 for an insertion, 1 for a
# substitution or deletion, and 2 for a transposition. Insertions and deletions share keys.
INSERTION, SWAP = 0, 2
# Long strings are processed in segments of this many characters, with the remainder replaced by a hash.
SEGMENT_LENGTH = 64


def find_most_frequent_neighbours(vocabulary: DataFrame, min_ratio: float) -> DataFrame:
    """Return each string's most frequent neighbour, if it is at least ``min_ratio`` times as frequent.

    ``vocabulary`` holds distinct values of ``text`` with a ``frequency`` of 1 or more, and is read
    several times. The result adds ``neighbour`` and ``neighbour_frequency``. Ties are broken by
    ascending code-point order.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A neighbour must be more frequent than the text itself: use a ratio above 1."
        )
    texts = vocabulary.select("text", "frequency", digest("text").alias("id"))
    # Strings with the same key and width differ only in the removed characters (`lifted`), so those break ties.
    most_frequent = F.min(F.struct(-F.col("frequency"), "lifted", "id", "frequency"))
    top_per_key = (
        _build_edit_keys(texts.filter(F.col("frequency") >= min_ratio))
        .groupBy("key", "width")
        .agg(most_frequent.alias("leader"))
        .select(
            "key",
            F.col("leader.id").alias("neighbour_id"),
            F.col("leader.frequency").alias("neighbour_frequency"),
        )
    )
    candidates = (
        _build_edit_keys(texts)
        .join(top_per_key, "key")
        .filter(F.col("neighbour_frequency") >= min_ratio * F.col("frequency"))
        .select("id", "neighbour_id", "neighbour_frequency")
        .distinct()
    )
    neighbour_texts = texts.select(
        F.col("id").alias("neighbour_id"), F.col("text").alias("neighbour")
    )
    return (
        lookup_join(candidates, neighbour_texts, "neighbour_id")
        .groupBy("id")
        .agg(
            F.min(
                F.struct(
                    -F.col("neighbour_frequency"), "neighbour", "neighbour_frequency"
                )
            ).alias("best")
        )
        .join(texts, "id")
        .select("text", "frequency", "best.neighbour", "best.neighbour_frequency")
    )


def _build_edit_keys(texts: DataFrame) -> DataFrame:
    text = F.col("text")
    width = F.col("width")
    start = F.col("start")
    offset = F.col("offset")
    last_position = F.length(text) - width
    segments = (
        texts.withColumn(
            "width",
            F.explode(
                F.sequence(F.lit(INSERTION), F.least(F.lit(SWAP), F.length(text)))
            ),
        )
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), last_position, F.lit(SEGMENT_LENGTH))),
        )
        .withColumn("stretch", F.substr(text, start + 1, width + SEGMENT_LENGTH))
        .withColumn(
            "elsewhere", F.sha1(_remove_substring(text, start, width + SEGMENT_LENGTH))
        )
        .withColumn(
            "offset",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.lit(SEGMENT_LENGTH - 1), last_position - start)
                )
            ),
        )
        .withColumn("lifted", F.substr("stretch", offset + 1, width))
    )
    swapped_pair = F.when(
        width == SWAP, F.least("lifted", F.reverse("lifted"))
    ).otherwise("")
    key_parts = (
        start + offset,
        width == SWAP,
        F.col("elsewhere"),
        swapped_pair,
        _remove_substring(F.col("stretch"), offset, width),
    )
    key = digest(F.concat_ws(" ", *(part.cast("string") for part in key_parts)))
    return segments.select("id", "frequency", "width", "lifted", key.alias("key"))


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    return F.concat(F.left(text, start), F.substr(text, start + length + 1))

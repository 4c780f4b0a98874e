"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Sketches of any
two texts, however unequal their lengths, therefore sample the same shingles, their union is
the sketch of both texts, and the share of one found in the other estimates containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.llm.storage import as_literal, count_at_most, in_blocks, let

SHINGLE_WORDS = 5
FRACTION = 1 / 8


def sketch(text: Column, fraction: float = FRACTION, words_each: int = SHINGLE_WORDS) -> Column:
    """The ascending distinct shingle hashes of ``text`` that lie in the lowest ``fraction`` of the range.

    A text of fewer than ``words_each`` words is one shingle. A text with words but no hash
    under the threshold keeps its smallest one, so that only texts without words (and NULL)
    have an empty sketch.
    """
    limit = F.lit(-(2**63) + int(fraction * 2**64))
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - (words_each - 1), F.lit(1)))
    hashes = let(words, lambda w: F.when(F.size(w) > 0, F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, words_each)))))
    low = lambda h: let(F.filter(h, lambda x: x < limit), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(F.array(F.array_min(h))))
    return F.coalesce(let(hashes, lambda h: F.when(h.isNotNull(), F.array_sort(F.array_distinct(low(h))))), F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """Containment of the smaller sketch in the larger, 0 to 1; two empty sketches are alike."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(hashes: Column) -> Column:
    """A sketch as lower-case hexadecimal numbers, one space apart."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def with_next_row(docs: DataFrame, id_column: str, carried: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next``, a struct of the ``carried`` columns of the row with the next higher id.

    After the highest id comes the lowest. NULL ids count as lowest, and rows with equal ids
    follow each other by a hash of their carried columns. Ids are cut into ranges at
    quantiles and every range is sorted by itself; the first row of each range is also dealt
    to the range before it, where it closes the gap.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    lowest, cuts = docs.select(key.alias("k")).agg(F.min("k"), F.percentile_approx("k", steps or [0.5], 50 * ranges)).first()
    if lowest is None:
        return docs.withColumn("next", F.struct(*carried))
    bounds = sorted({lowest, *cuts})
    own = (count_at_most(as_literal(in_blocks(bounds)), F.col("_key")) - 1).cast("int")
    first = F.array(*[F.lit(b) for b in bounds])
    before = F.pmod(F.col("_range") - 1, F.lit(len(bounds)))
    homes = F.when(F.col("_key") == F.get(first, F.col("_range")), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = (
        docs.withColumn("_key", key)
        .withColumn("_range", own)
        .withColumn("_guest", F.explode(homes))
        .withColumn("_range", F.when(F.col("_guest") == 1, before).otherwise(F.col("_range")))
    )
    order = Window.partitionBy("_range").orderBy("_guest", "_key", F.xxhash64(*carried))
    return dealt.withColumn("next", F.lead(F.struct(*carried)).over(order)).where("_guest = 0").drop("_key", "_range", "_guest")


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", fraction: float = FRACTION) -> DataFrame:
    """Fingerprint every text, an edited form of it and compare both with the next document.

    The edited form gives up its last quarter of characters (rounded down) for as many from
    the start of the next document by ascending id; after the last comes the first. Returns
    the id, ``n_chars``, ``edited_text``, the sketches ``sketch`` and ``edited_sketch`` as
    arrays, and ``near_edited`` and ``near_next``, the likeness of the document's sketch to
    the edited text's and to the next document's. A NULL text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(id_column, text.alias("text")).withColumn("sketch", sketch(F.col("text"), fraction))
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.text", F.lit(1), cut))
    return (
        with_next_row(slim, id_column, ["text", "sketch"])
        .select(id_column, F.length("text").cast("long").alias("n_chars"), "sketch", edited.alias("edited_text"), likeness(F.col("sketch"), F.col("next.sketch")).alias("near_next"))
        .withColumn("edited_sketch", sketch(F.col("edited_text"), fraction))
        .withColumn("near_edited", likeness(F.col("sketch"), F.col("edited_sketch")))
    )

"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

A long text keeps many hashes and a short one few, at the same rate, so two fingerprints can
be compared however unequal their texts are: the hashes of a passage are in the fingerprint
of every text that holds it. Fingerprints of parts merge into that of the whole. So that
short texts can be compared too, the ``LEAST`` smallest hashes are kept in any case.

All functions are column expressions on sorted arrays of hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.idranges import id_range

FRACTION = 8
LEAST = 64
SHINGLE_WORDS = 5
RANGE_ROWS = 1000

_TOP = 2**63 - 1
_LIMIT = -(2**63) + 2**64 // FRACTION


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column) -> Column:
    """The text's fingerprint: distinct hashes of its five-word shingles, ascending.

    Words are lower-cased runs without ASCII white space; fewer than five words make one
    shingle. A null or blank text has an empty fingerprint.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))

    def sketch(all_: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(all_, lambda h: h < F.lit(_LIMIT))))
        return _let(
            low,
            lambda kept: F.when(F.size(kept) >= LEAST, kept).otherwise(
                F.slice(F.sort_array(F.array_distinct(all_)), 1, LEAST)
            ),
        )

    return _let(words, lambda w: F.when(F.size(w) > 0, _let(hashes(w), sketch)).otherwise(F.array().cast("array<long>")))


def _horizon(a: Column) -> Column:
    """Up to which hash a fingerprint is complete."""
    return F.when(F.size(a) < LEAST, F.lit(_TOP)).otherwise(F.greatest(F.lit(_LIMIT), F.element_at(a, -1)))


def _compare(a: Column, b: Column, share) -> Column:
    def cut(limit: Column) -> Column:
        x, y = F.filter(a, lambda h: h <= limit), F.filter(b, lambda h: h <= limit)
        return share(F.size(F.array_intersect(x, y)), F.size(x), F.size(y))

    return _let(F.least(_horizon(a), _horizon(b)), cut)


def likeness(a: Column, b: Column) -> Column:
    """Estimated shared part of all shingles of two texts, 0 to 1; 1 for two without words."""
    return _compare(a, b, lambda both, x, y: F.when(x + y == 0, 1.0).otherwise(both / (x + y - both)))


def containment(a: Column, b: Column) -> Column:
    """Estimated part of the first text's shingles that the second has, 0 to 1."""
    return _compare(a, b, lambda both, x, y: F.when(x == 0, 1.0).otherwise(both / x))


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together, from their fingerprints."""
    limit = F.least(_horizon(a), _horizon(b))
    return _let(limit, lambda top: F.filter(F.array_sort(F.array_union(a, b)), lambda h: h <= top))


def as_text(a: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the document with the next smaller ``doc_id``; after the last, the first.

    Documents are ordered within ranges of ids. The one that follows a range is looked up
    among the few that begin one.
    """
    ranged = docs.withColumn("_range", id_range(docs, RANGE_ROWS))
    tops = ranged.groupBy("_range").agg(F.max("doc_id").alias("_top"))
    order = Window.orderBy("_range")  # one row for each thousand documents
    ends = tops.select(
        "_range", F.coalesce(F.lag("_top").over(order), F.max("_top").over(Window.partitionBy())).alias("_follows")
    )
    heads = docs.join(F.broadcast(ends.withColumnRenamed("_range", "_at")), F.col("doc_id") == F.col("_follows")).select(
        F.col("_at").alias("_range"), F.struct(*columns).alias("_head")
    ).dropDuplicates(["_range"])
    down = Window.partitionBy("_range").orderBy(F.desc("doc_id"))
    led = ranged.withColumn("_next", F.lead(F.struct(*columns)).over(down)).join(heads, "_range", "left")
    after = F.coalesce("_next", "_head")
    return led.select(*docs.columns, *[after.getField(c).alias(f"next_{c}") for c in columns])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how like they are to an edited version and to the next text.

    The edited text has its last third replaced by the beginning of the next document. Null
    texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("print", fingerprint(F.col("text"))), ["text", "print"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.length("text") - third)), F.substring("next_text", F.lit(1), third)
    )
    both = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", "next_print", edited.alias("_edited"))
    both = both.select("*", F.sha2("_edited", 256).alias("edited_sha256"), fingerprint(F.col("_edited")).alias("_print"))
    return both.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def run_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table with their edited and next texts."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""I-Match document fingerprints over random parts of a lexicon of medium-frequent terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMON, RARE = 0.1, 0.005
SLOTS = 1 << 21
PARTS = 32


def _terms(text: Column) -> Column:
    """Distinct lower-cased terms of a text, as hashes."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _slot(term: Column) -> Column:
    return term.bitwiseAND(F.lit(SLOTS - 1))


def band_lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """The terms found in 0.5 % to 10 % of all documents, as one row with the bit set ``lexicon``.

    A document frequency between two shares is an inverse document frequency in a
    band: function words and rare or misspelt terms say little about what a text
    is. All documents are counted. With ``t`` distinct terms to a document, at most
    ``t / 0.005`` terms can be this frequent, whatever the number of documents, so
    the set has a fixed size; two terms share a bit now and then, and are then kept
    or left out together.
    """
    total = docs.agg(F.count("*").alias("n"))
    seen = (docs.select(F.explode(_terms(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("n")))
    kept = seen.where((F.col("n") >= total.scalar() * RARE) & (F.col("n") <= total.scalar() * COMMON))
    slot = _slot(F.col("term"))
    words = kept.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    every = docs.sparkSession.range(SLOTS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))),
                                 lambda w: w["bits"]).alias("lexicon"))


def _add_fingerprint(df: DataFrame, lexicon: DataFrame, name: str, text: str) -> DataFrame:
    """Add ``name``: a struct of ``level`` and the hashes of ``2 ** level`` (fine) and twice as many parts (finer).

    Each step is a column of its own, so that Spark works it out once. The lexicon
    is used in one place only: so it is looked up there and not copied into rows.
    """
    def known(term: Column) -> Column:
        word = F.element_at(F.col("_lexicon"), (F.shiftright(_slot(term), 6) + 1).cast("int"))
        return F.getbit(word, term.bitwiseAND(F.lit(63)).cast("int")) == 1

    df = (df.withColumn("_lexicon", lexicon.scalar())
          .select(*df.columns, F.filter(_terms(F.col(text)), known).alias("_inside"))
          .withColumn("_chosen", F.when(F.size("_inside") > 0, F.col("_inside")).otherwise(_terms(F.col(text))))
          # A second hash, so that a term's part does not follow from its place in the lexicon.
          .withColumn("_drawn", F.array_sort(F.transform("_chosen", lambda t: F.xxhash64(t, F.lit("part")))))
          .withColumn("_level", F.floor(F.log2(F.greatest(F.size("_drawn"), F.lit(1)))).cast("int")))
    nothing = F.array_repeat(F.array().cast("array<long>"), PARTS)
    for parts, level in (("_fine", F.col("_level")), ("_finer", F.col("_level") + 1)):
        df = (df.withColumn("_mask", F.pow(F.lit(2.0), level).cast("long") - 1)
              .withColumn("_near", F.filter("_drawn", lambda t: t.bitwiseAND(F.col("_mask")) < PARTS))
              .withColumn(parts, F.when(F.size("_near") == 0, nothing).otherwise(F.transform(
                  F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")),
                  lambda part: F.filter("_near", lambda t: t.bitwiseAND(F.col("_mask")) == part))))
              .withColumn(parts, F.transform(parts, lambda held: F.when(F.size(held) > 0, F.xxhash64(held)))))
    return (df.withColumn(name, F.struct(F.col("_level").alias("level"), F.col("_fine").alias("fine"),
                                         F.col("_finer").alias("finer")))
            .drop("_inside", "_chosen", "_drawn", "_level", "_mask", "_near", "_fine", "_finer"))


def with_fingerprints(df: DataFrame, lexicon: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps new names to the columns they are made from.

    The terms within the lexicon's band are dealt into random parts of the
    lexicon, and the sorted distinct terms of each part are hashed. How many parts
    there are follows from the number of terms, so that a part holds about one of
    the text's terms: a change to the text then spoils only some of the hashes.
    A text with no term in the band uses all its terms; null and blank texts have
    a fingerprint without hashes. Equal texts have equal fingerprints.
    """
    for name, text in texts.items():
        df = _add_fingerprint(df, lexicon, name, text)
    return df


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as one string; empty parts are left out."""
    parts = [F.array_join(F.transform(fingerprint[size], lambda h: F.lower(F.hex(h))), ".", "")
             for size in ("fine", "finer")]
    return F.concat_ws("/", fingerprint["level"].cast("string"), *parts)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the parts in which either text has terms, at a number of parts both have; 0 to 1.

    Two texts without any terms are alike (1); texts whose numbers of terms lie
    too far apart are not (0).
    """
    def equal(x: Column, y: Column) -> Column:
        both = F.zip_with(x, y, lambda p, q: F.when(p.isNotNull() | q.isNotNull(), F.coalesce(p == q, F.lit(False)).cast("int")))
        used = F.filter(both, lambda v: v.isNotNull())
        return F.when(F.size(used) == 0, 1.0).otherwise(F.aggregate(used, F.lit(0), lambda s, v: s + v) / F.size(used))

    return (F.when(a["level"] == b["level"], equal(a["finer"], b["finer"]))
            .when(a["level"] + 1 == b["level"], equal(a["finer"], b["fine"]))
            .when(a["level"] == b["level"] + 1, equal(a["fine"], b["finer"])).otherwise(0.0))

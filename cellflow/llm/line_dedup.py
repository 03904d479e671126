"""Removal of repeated passages of whole lines.

Every two neighbouring lines of a text are a chunk, and so is each line of many
words by itself. Chunks overlap, so a passage holds the same chunks wherever it
stands and whatever surrounds it. Chunks that occur more than once in the corpus
are compared byte by byte; the lines of all but the first occurrence are removed.

Only DataFrame functions are used. Hashes alone are shuffled to find the
repeated chunks, and only those chunks' texts are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.frames import fresh_name, stored

#: a line of more words is a passage by itself
SHORT_LINE_WORDS = 50


def _chunk_hashes(lines: Column, short_line_words: int) -> Column:
    """For each line, the hash of it and the next one, and its own if it is long; NULL where there is no such chunk."""
    long = rf"^\s*+(?:\S++\s++){{{short_line_words}}}\S"
    marks = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("hash"), x.rlike(long).alias("long")))
    return F.zip_with(
        marks,
        F.slice(F.transform(lines, lambda x: F.xxhash64(x)), 2, F.greatest(F.size(lines), F.lit(0))),
        lambda x, after: F.struct(
            F.when(after.isNotNull(), F.xxhash64(x["hash"], after)).alias("pair"), F.when(x["long"], x["hash"]).alias("single")
        ),
    )


def remove_repeated_chunks(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", short_line_words: int = SHORT_LINE_WORDS
) -> DataFrame:
    """Documents without later copies of passages, and a column ``removed_lines`` (numbered if taken).

    A passage is a run of two lines or more, or one line of more than ``short_line_words`` words.
    The occurrence with the smallest (id, text hash, place) comes first; NULL ids
    precede others. The first occurrence of a line is never removed. Rows that agree
    in id and text count as one document and get the same result. NULL and empty
    texts stay as they are.
    """
    out = fresh_name(documents, "removed_lines")
    lines, digest, gone = (fresh_name(documents, n) for n in ("line_list", "text_hash", "gone"))
    removal_id, removal_digest = (fresh_name(documents, n) for n in ("removal_id", "removal_digest"))
    marked = documents.withColumn(digest, F.xxhash64(F.col(text_col)))
    texts = marked.select(F.col(id_col).alias("id"), F.col(digest).alias("digest"), F.split(F.col(text_col), "\n", -1).alias("lines"))

    # the outer form: a filter on the chunks themselves would hash the lines once more
    hashed = texts.select("id", "digest", F.posexplode_outer(_chunk_hashes(F.col("lines"), short_line_words)).alias("place", "chunk"))
    sizes = F.array(*(F.struct(F.lit(n).alias("n"), F.col(f"chunk.{c}").alias("hash")) for n, c in ((2, "pair"), (1, "single"))))
    places = stored(hashed.select("id", "digest", "place", F.inline(sizes)).where("hash is not null"), "chunk-places")
    repeated = places.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1").select("hash")
    chosen = places.join(repeated, "hash").groupBy(F.col("id").alias("chosen_id"), F.col("digest").alias("chosen_digest"))
    chosen = chosen.agg(F.collect_set(F.struct("place", "n", "hash")).alias("chosen"))

    def with_text(c: Column) -> Column:
        after = F.when(c["n"] == 2, F.get("lines", c["place"] + 1))
        return F.struct(c["place"].alias("place"), c["n"].alias("n"), c["hash"].alias("hash"), F.concat_ws("\n", F.get("lines", c["place"]), after).alias("chunk"))

    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("digest") == F.col("chosen_digest"))
    found = marked.select(F.col(id_col).alias("id"), F.col(digest).alias("digest"), F.col(text_col).alias("text")).join(chosen, same)
    found = found.withColumn("lines", F.split("text", "\n", -1)).select("id", "digest", F.transform("chosen", with_text).alias("chosen"))
    candidates = stored(found.select("id", "digest", F.explode_outer("chosen").alias("c")).select("id", "digest", "c.*"), "repeated-chunks")

    where = F.struct("id", "digest", "place")
    first = candidates.groupBy("hash", "chunk").agg(F.min(where).alias("first"))
    later = candidates.join(first, ["hash", "chunk"]).where(~where.eqNullSafe(F.col("first")))
    # of equal lines in a row, the second also belongs to the first occurrence
    overlaps = (F.col("n") == 2) & where.eqNullSafe(F.struct("first.id", "first.digest", (F.col("first.place") + 1).alias("place")))
    removals = (
        later.select("id", "digest", F.explode(F.sequence(F.col("place") + overlaps.cast("int"), F.col("place") + F.col("n") - 1)).alias("line"))
        .groupBy(F.col("id").alias(removal_id), F.col("digest").alias(removal_digest))
        .agg(F.collect_set("line").alias(gone))
    )
    joined = marked.join(
        removals, F.col(id_col).eqNullSafe(F.col(removal_id)) & (F.col(digest) == F.col(removal_digest)), "left"
    )
    changed = F.col(gone).isNotNull()
    joined = joined.withColumn(lines, F.when(changed, F.split(F.col(text_col), "\n", -1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return joined.withColumns(
        {text_col: F.when(changed, text).otherwise(F.col(text_col)), out: F.when(changed, F.size(gone)).otherwise(0).cast("bigint")}
    ).select(*documents.columns, out)


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with repeated chunks removed, without those of which nothing but white space is left."""
    out = fresh_name(documents, "removed_lines")
    left = remove_repeated_chunks(documents, id_col, text_col)
    return left.where((F.col(out) == 0) | F.col(text_col).rlike(r"\S")).select(*documents.columns)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and the number of lines removed."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(documents)

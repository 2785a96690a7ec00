"""Removal of repeated lines across a corpus by an exact set-similarity join of all lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.llm.setjoin import Rule, repeating_sets
from solarspark.llm.shared import stored


def repeated_lines(docs: DataFrame, k: int = 5, at_least: int = 80, over: int = 100, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Lines to remove: those that equal or resemble an earlier one, wherever that stands.

    A line's set holds its distinct runs of ``k`` words, A-Z lower-cased; a shorter line counts as
    one run, so it only links with lines of the same words. Lines without words stay. Lines link when
    over * intersection >= at_least * union. Earlier means a smaller (document id, line number); a
    line that is only like a later one stays. Returns doc, text_hash, lines (numbers from 0): one row
    per document that loses lines; rows equal in id and text are one document.
    """
    units, repeating = repeating_sets(docs, Rule(k, at_least, over, True), doc_id, text)
    place = F.struct("doc", "line", "text_hash")
    sets = units.groupBy("set").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    sets = sets.join(repeating.withColumn("repeats", F.lit(True)), "set", "left").where("repeats OR first <> last")
    sets = stored(sets.select("set", F.when(F.col("repeats").isNull(), F.col("first")).alias("keep")), "lines")
    return (units.join(sets, "set").where(F.col("keep").isNull() | (place != F.col("keep")))
            .groupBy("doc", "text_hash").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, k: int = 5, at_least: int = 80, over: int = 100, doc_id: str = "doc_id",
                        text: str = "text", removed: str = "n_removed") -> DataFrame:
    """``docs`` with later repeats of lines removed from ``text``, and ``removed``, their number.

    Lines end at \\n. Documents that repeat nothing keep their text as it is, and so do null and
    empty texts and rows without an id. A document that repeats others in full is left with an
    empty text or its blank lines.
    """
    gone = repeated_lines(docs, k, at_least, over, doc_id, text).select(
        F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("lines").alias("_gone"))
    both = docs.join(gone, (docs[doc_id].cast("long") == gone["_doc"]) & (F.xxhash64(docs[text]) == gone["_hash"]), "left")
    lines = F.split(F.col(text), "\n", -1)
    left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), "_gone")
    # The outer array hands the split lines to the inner function once, not once per line.
    kept = F.transform(F.array(lines), lambda x: F.array_join(F.transform(left, lambda i: x[i.cast("int")]), "\n"))[0]
    return both.select(*(F.when(F.col("_gone").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else docs[c] for c in docs.columns),
                       F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias(removed))

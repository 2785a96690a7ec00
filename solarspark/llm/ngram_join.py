"""Near-duplicate documents by n-gram Jaccard similarity: a grouped prefix join over all texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.llm.setjoin import Rule, similar_sets
from solarspark.llm.shared import stored


def near_duplicates(docs: DataFrame, k: int = 5, at_least: int = 80, over: int = 100, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """For every document the smallest id it reaches through links of similar word sets.

    A document's set holds its distinct runs of ``k`` words, A-Z lower-cased; shorter texts count
    as one run. Two documents link when over * intersection >= at_least * union.

    Returns doc_id, n_shingles, component_id, copies (documents with the very same set), one row
    per input row. Null and empty texts have an empty set and link with nothing. Rows that repeat
    an id are documents of their own with that id. A row without an id has null results.
    """
    units, groups = similar_sets(docs, Rule(k, at_least, over), doc_id, text)
    sets = units.where("n > 0").groupBy("set").agg(F.min("doc").alias("least"), F.count("*").alias("copies"))
    placed = stored(sets.join(groups, "set", "left").withColumn("root", F.coalesce("root", "set")), "placed")
    # Only groups that join different sets need their smallest id worked out.
    least = placed.join(groups.select("root").distinct(), "root", "left_semi").groupBy("root").agg(F.min("least").alias("component_id"))
    placed = placed.join(least, "root", "left").select("set", "copies", F.coalesce("component_id", "least").alias("component_id"))
    found = units.join(placed, "set", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"))
    none = F.lit(None).cast("long")
    return found.union(docs.where(F.col(doc_id).isNull()).select(none, none, none, none))

"""Pairs of texts within a few edits of each other, without comparing every two texts of a group.

**Rare letter groups.** One edit changes at most ``GRAM`` of a text's letter groups of ``GRAM`` characters. So of two texts within ``edits`` edits,
each lacks at most ``edits * GRAM`` groups of the other. Sort the groups of both by how rare they are. The rarest one that they share
then has at most so many before it in either text. It is enough to compare texts that share one of their ``edits * GRAM + 1`` rarest
groups, however common the words that most texts begin with.

**Short texts** may have too few groups to share one. Two such texts are compared if deleting up to ``edits`` characters from each can
make them equal, which is so for every pair within that many edits.

No pair is lost: both keys only pick candidates, and the exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _shortened(texts: Column) -> Column:
    """The texts of an array, and each with any one character left out."""
    def each(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, each))))


def similar_pairs(texts: DataFrame, group: str, text: str, edits: int = 2) -> DataFrame:
    """(group, a, b, edits): each pair of different texts a < b of one group that are at most ``edits`` edits apart.

    ``texts`` are distinct and not null. An edit adds, drops or replaces one character.
    """
    kept = edits * GRAM + 1
    rows = texts.select(F.col(group).alias("group"), F.col(text).alias("text"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("text") - GRAM + 1, F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col("text"), i, F.lit(GRAM))))
    with_grams = rows.withColumn("grams", grams)
    single = with_grams.select("group", "text", F.explode("grams").alias("gram"))
    counts = single.groupBy("group", "gram").agg(F.count("*").alias("n"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "gram"))), 1, kept)
    keys = (single.join(counts, ["group", "gram"]).groupBy("group", "text").agg(rarest.alias("rare"))
            .select("group", "text", F.explode("rare.gram").alias("key"), F.lit("gram").alias("kind")))
    short = F.array("text")
    for _ in range(edits):
        short = _shortened(short)
    keys = keys.unionByName(with_grams.where(F.size("grams") < kept).select("group", "text", F.explode(short).alias("key"), F.lit("short").alias("kind")))
    other = keys.select("group", "kind", "key", F.col("text").alias("b"))
    near = F.abs(F.length("a") - F.length("b")) <= edits
    return (keys.withColumnRenamed("text", "a").join(other, ["group", "kind", "key"]).where((F.col("a") < F.col("b")) & near)
            .select("group", "a", "b", F.levenshtein("a", "b", edits).alias("edits")).where("edits >= 0").distinct()
            .withColumnRenamed("group", group))

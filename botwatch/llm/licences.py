"""Find licences and licence notices anywhere in texts, by the word pairs they share with known wordings."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.licence_texts import TEMPLATES

DICE = 0.8


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and line breaks only part them."""
    return F.split(F.regexp_replace(F.lower(text), r"^[^\p{L}\p{N}]+", ""), r"[^\p{L}\p{N}]+")


def pairs_of(text: str) -> list[str]:
    """Neighbouring words of a template."""
    own = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(own, own[1:])]


def telling_words(pairs: set[str], dice: float) -> set[str]:
    """Long words of a template, at least one of which stands in every text that is similar enough.

    Such a text lacks at most a known share of the template's pairs; these words touch more than that.
    """
    chosen: set[str] = set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if sum(not chosen.isdisjoint(p.split()) for p in pairs) > len(pairs) * (1 - dice / (2 - dice)):
            break
        chosen.add(word)
    return chosen


def scan(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, dice: float = DICE) -> DataFrame:
    """One row per document row (doc_id, text) and place that reads like a known licence.

    A place runs from one word pair that it shares with a wording to another, over at most
    as many pairs as the wording has, whatever the line breaks. Its similarity is the Dice
    coefficient of distinct word pairs (pairs foreign to the wording count each time), ``dice``
    at least. Wordings that share too few pairs to reach it are left out early. Of places that
    overlap, the most similar stays, then the longest wording, then the first licence by name.

    Returns doc_id, first_word (from 1), n_words, licence and similarity. Null and empty texts have
    no such places; repeated rows are judged each on its own; other columns are ignored.
    """
    known, telling = [], set()
    for licence, wordings in sorted((templates or TEMPLATES).items()):
        for pairs in filter(None, map(pairs_of, wordings)):
            telling |= telling_words(set(pairs), dice)
            known += [{"pair": p, "wording": len(known), "licence": licence, "n_pairs": len(pairs), "n_distinct": len(set(pairs))}
                      for p in sorted(set(pairs))]
    spark = docs.sparkSession
    shared = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(known)), "array<struct<pair string, wording int, licence string, n_pairs int, n_distinct int>>")))

    found = (docs.select("doc_id", words(F.col("text")).alias("words"))
             .where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(telling))).cast("array<string>")))
             .withColumn("row", F.monotonically_increasing_id()))
    after = F.slice("words", F.lit(2), F.size("words"))
    hits = (found.select("row", "doc_id", F.posexplode(F.zip_with("words", after, lambda a, b: F.concat(a, F.lit(" "), b))).alias("at", "pair"))
            .join(F.broadcast(shared), "pair")
            # One unit is a little less than the wording's length, so one frame fits all wordings.
            .withColumn("place", F.col("at") / (F.col("n_pairs") - 0.5)))

    same = Window.partitionBy("row", "wording").orderBy("place")
    fewest = F.col("n_distinct") * (dice / (2 - dice))
    again = Window.partitionBy("row", "wording", "pair").orderBy("at")

    def extend(best: Column, hit: Column) -> Column:
        """The most similar place from one start, after the next shared pair."""
        common = best["common"] + F.when(hit["before"] >= F.col("at"), 0).otherwise(1)
        foreign = hit["at"] - F.col("at") - best["hits"]
        similarity = 2.0 * common / (common + foreign + F.col("n_distinct"))
        return F.struct(common.alias("common"), (best["hits"] + 1).alias("hits"),
                        F.greatest(best["similarity"], similarity).alias("similarity"),
                        F.when(similarity > best["similarity"], hit["at"]).otherwise(best["end"]).alias("end"))

    nothing = F.struct(F.lit(0).alias("common"), F.lit(0).alias("hits"), F.lit(0.0).alias("similarity"), F.lit(0).alias("end"))
    spans = (hits.withColumn("near", F.count("*").over(same.rangeBetween(-1, 1))).where(F.col("near") >= fewest)
             .withColumn("before", F.lag("at").over(again))
             .withColumn("inside", F.collect_list(F.struct("at", "before")).over(same.rangeBetween(0, 1)))
             .where(F.size("inside") >= fewest)
             .withColumn("span", F.aggregate("inside", nothing, extend))
             .select("row", "doc_id", "wording", "licence", "n_pairs", "at", "place", "span.end", "span.similarity")
             .where(F.col("similarity") >= dice)
             .withColumn("rank", F.struct("similarity", -F.col("at")))
             .withColumn("best", F.max("rank").over(same.rangeBetween(-1, 1))).where("rank = best"))
    ordered = Window.partitionBy("row").orderBy("at", "end", "wording")
    apart = F.coalesce(F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)) < F.col("at"), F.lit(True))
    return (spans.withColumn("apart", apart.cast("int")).withColumn("notice", F.sum("apart").over(ordered))
            .groupBy("row", "doc_id", "notice")
            .agg(F.min(F.struct(-F.col("similarity"), -F.col("n_pairs"), "licence", "at", "end", "similarity")).alias("top"))
            .select("doc_id", (F.col("top.at") + 1).cast("long").alias("first_word"),
                    (F.col("top.end") - F.col("top.at") + 2).cast("long").alias("n_words"), "top.licence", "top.similarity"))

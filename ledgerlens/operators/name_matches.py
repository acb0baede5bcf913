"""Registry rows whose legal names have nearly the same words.

Two sets of words that are alike enough have a certain number of words in
common, which follows from their sizes.  With the rarest words first, the first
common one stands early enough in both sets for the others to come after it.
Only names of two such sizes that meet in such an early word are compared, so
words that most names have bring hardly any names together.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_accents
from ledgerlens.operators.components import registry_entity_groups

SIMILARITY = 0.8


def candidate_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """name_a and name_b of the sets of words that may reach the threshold; ``names`` has name and words."""
    each = names.select("name", F.size("words").alias("size"), F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    ranked = each.join(counts, "word").groupBy("name", "size").agg(F.array_sort(F.collect_list(F.struct("names", "word"))).alias("ranked"))
    # Bounds are a little wider than exact, so that rounding never hides a word.
    sizes = F.sequence(F.ceil(F.col("size") * threshold - 1e-9).cast("int"), F.floor(F.col("size") / threshold + 1e-9).cast("int"))
    common = F.ceil((F.col("size") + F.col("size_b")) * threshold / (1 + threshold) - 1e-9).cast("int")
    early = F.slice("ranked", F.lit(1), F.col("size") - common + 1)
    keyed = ranked.withColumn("size_b", F.explode(sizes)).select("name", "size", "size_b", F.explode(early["word"]).alias("word"))
    other = keyed.select(F.col("name").alias("name_b"), F.col("size").alias("size_b"), F.col("size_b").alias("size"), "word")
    met = keyed.join(other, ["word", "size", "size_b"]).where(F.col("name") < F.col("name_b"))
    return met.select(F.col("name").alias("name_a"), "name_b").distinct()


def match_names(registry: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """id_a, id_b and similarity (words in both names / words in either) of all pairs that reach the threshold.

    Case, accents, punctuation, order and repeated words do not count.  Rows
    with the same words are compared with others once, all together.
    """
    words = F.array_distinct(F.regexp_extract_all(strip_accents(F.lower("razao_social")), F.lit(r"([\p{L}\p{Nd}]+)")))
    named = registry.select("id", F.array_sort(words).alias("words")).where(F.size("words") > 0)
    named = named.withColumn("name", F.sha2(F.array_join("words", " "), 256)).persist(StorageLevel.MEMORY_AND_DISK)
    names = named.select("name", "words").dropDuplicates(["name"])
    pairs = candidate_pairs(names, threshold)
    a, b = (names.select(F.col("name").alias(f"name_{s}"), F.col("words").alias(f"words_{s}")) for s in "ab")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similar = pairs.join(a, "name_a").join(b, "name_b").select(
        "name_a", "name_b", (shared / (F.size("words_a") + F.size("words_b") - shared)).alias("similarity")
    ).where(F.col("similarity") >= threshold)
    same = names.select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity"))
    one, two = (named.select(F.col("name").alias(f"name_{s}"), F.col("id").alias(s)) for s in "ab")
    rows = similar.unionByName(same).join(one, "name_a").join(two, "name_b")
    rows = rows.where((F.col("name_a") != F.col("name_b")) | (F.col("a") < F.col("b")))
    return rows.select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "similarity")


def match_insurers_by_name(registry: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """:func:`match_names`, and whether registration numbers or tax ids already link the two rows."""
    groups = registry_entity_groups(registry).select("id", "group_id").persist(StorageLevel.MEMORY_AND_DISK)
    a, b = (groups.select(F.col("id").alias(f"id_{s}"), F.col("group_id").alias(f"group_{s}")) for s in "ab")
    known = (F.col("group_a") == F.col("group_b")).alias("known")
    return match_names(registry, threshold).join(a, "id_a").join(b, "id_b").select("id_a", "id_b", "similarity", known)

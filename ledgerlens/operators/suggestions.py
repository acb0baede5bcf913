"""The closest wording in the registry's names for a search term that found nothing.

Wordings are all runs of consecutive words in the names.  Terms and wordings
are compared by edit distance, without case, accents and spacing, but not each
with each.  Strings at most two edits apart share a key:

* short ones share what is left after deleting up to two characters of each;
* of three equally long stretches at the start of a longer one, at least one
  is untouched, and moved by at most two places.

Only pairs with a common key get a distance.  Terms that have no wording
within two edits are then compared with the wordings whose length allows a
smaller distance than replacing the whole term.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_accents, strip_whitespace
from ledgerlens.operators.search import NAME_COLUMNS, match_terms

EDITS = 2
#: Shortest terms that have stretches of a length.
STRETCHES = {12: 4, 18: 6, 30: 10}
#: Parts that the wordings of one length are dealt out to, as most have few lengths.
PARTS = 16


def folded(text: Column) -> Column:
    """Text as it is compared: lower case, no accents, single spaces between words."""
    return F.regexp_replace(strip_whitespace(strip_accents(F.lower(text))), r"(?U)\s+", " ")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?U)(\S+\s*)"))


def wordings(registry: DataFrame, most_words: int) -> DataFrame:
    """Different runs of up to ``most_words`` words in the names: form, words, and the smallest text with that form."""
    names = registry.select(F.explode(F.array_distinct(F.array(*[F.lower(c) for c in NAME_COLUMNS]))).alias("name"))
    tokens = names.where("name is not null").select(_words(F.col("name")).alias("tokens")).where(F.size("tokens") > 0)
    starts = tokens.select("tokens", F.explode(F.sequence(F.lit(1), F.size("tokens"))).alias("start"))
    longest = F.least(F.lit(most_words), F.size("tokens") - F.col("start") + 1)
    runs = starts.select("tokens", "start", F.explode(F.sequence(F.lit(1), longest)).alias("words"))
    text = strip_whitespace(F.array_join(F.slice("tokens", F.col("start"), F.col("words")), ""))
    return runs.select("words", text.alias("text")).distinct().groupBy(folded(F.col("text")).alias("form"), "words").agg(F.min("text").alias("text"))


def _keys(form: Column, shift: int) -> Column:
    """Keys of a form; two forms at most ``EDITS`` edits apart share one if one has shift 0 and the other ``EDITS``."""
    size = F.length(form)

    def shorter(texts: Column) -> Column:
        cut = lambda t: F.when(F.length(t) > 0, F.transform(
            F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
        )).otherwise(F.array(F.lit("")))
        return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, cut))))

    left = F.array(form)
    for _ in range(EDITS):
        left = shorter(left)
    keys = F.when(size < min(STRETCHES) + shift, F.transform(left, lambda t: F.concat(F.lit("-"), t))).otherwise(F.array().cast("array<string>"))
    ends = [*list(STRETCHES)[1:], 1 << 30]
    for (shortest, width), end in zip(STRETCHES.items(), ends, strict=True):
        found = [
            F.concat(F.lit(f"{width}.{place}:"), F.substring(form, place * width + moved + 1, width))
            for place in range(EDITS + 1) for moved in range(-shift, shift + 1) if place * width + moved >= 0
        ]
        fits = (size >= shortest - shift) & (size < end + shift)
        keys = F.concat(keys, F.when(fits, F.array(*found)).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(keys)


def _nearest(pairs: DataFrame) -> DataFrame:
    """Each term's wording with the smallest distance, then the smallest text."""
    distance = F.levenshtein("term", "form")
    best = pairs.groupBy("term", "term_words").agg(F.min(F.struct(distance.alias("distance"), "text")).alias("best"))
    return best.select("term", "term_words", "best.distance", F.col("best.text").alias("suggestion"))


def nearest_wordings(terms: DataFrame, choices: DataFrame) -> DataFrame:
    """(term, term_words, distance, suggestion) for distinct folded terms and the wordings they may become."""
    fits = F.col("words") <= F.col("term_words")
    keyed = terms.select("*", F.explode(_keys(F.col("term"), 0)).alias("key"))
    index = choices.select("*", F.explode(_keys(F.col("form"), EDITS)).alias("key"))
    near = _nearest(keyed.join(index, "key").where(fits & (F.levenshtein("term", "form", EDITS) >= 0)))
    near = near.persist(StorageLevel.MEMORY_AND_DISK)
    rest = terms.join(near, ["term", "term_words"], "left_anti")
    # Becoming the shortest word takes this many edits at most, and a difference in length takes as many as it is.
    shortest = choices.where("words = 1").agg(F.coalesce(F.min(F.length("form")), F.lit(0))).scalar()
    size, part = F.length("term"), F.pmod(F.xxhash64("form"), F.lit(PARTS)).cast("int")
    sizes = F.explode(F.sequence(F.lit(0), size + F.greatest(size, shortest)))
    spread = rest.select("*", sizes.alias("size")).select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    far = spread.join(choices.select("*", F.length("form").alias("size"), part.alias("part")), ["size", "part"]).where(fits)
    return near.unionByName(_nearest(far))


def suggest_terms(missed: DataFrame, registry: DataFrame) -> DataFrame:
    """``missed`` (filtro, requests) with the closest wording of the registry's names, its distance and its hits.

    A wording may have as many words as the term.  Of equally close ones the
    first by code point is taken, as it is written in the name but in lower
    case.  ``hits`` are the rows that a search for it finds.  A term without
    words has no suggestion.
    """
    form = folded(F.col("filtro"))
    terms = missed.select("filtro", "requests", form.alias("term"), F.size(_words(form)).alias("term_words"))
    terms = terms.persist(StorageLevel.MEMORY_AND_DISK)
    asked = terms.where("term_words > 0").select("term", "term_words").distinct()
    most = terms.agg(F.coalesce(F.max("term_words"), F.lit(0))).first()[0]
    choices = wordings(registry, most).persist(StorageLevel.MEMORY_AND_DISK)
    found = nearest_wordings(asked, choices).persist(StorageLevel.MEMORY_AND_DISK)
    chosen = found.select(F.col("suggestion").alias("filtro")).distinct()
    hits = match_terms(chosen, registry).groupBy(F.col("filtro").alias("suggestion")).agg(F.count(F.lit(1)).alias("hits"))
    return terms.join(found.join(hits, "suggestion", "left"), ["term", "term_words"], "left").select(
        "filtro", "requests", "suggestion", F.col("distance").cast("int").alias("distance"), "hits"
    )

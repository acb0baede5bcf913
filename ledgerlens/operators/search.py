"""Registry name search and batch answering of logged search terms.

A search keeps the registry rows whose legal name (``razao_social``) or
trade name (``nome_fantasia``) contains the term, ignoring letter case by
Unicode lower-casing.  The term is always bound as a value: ``%`` and ``_``
act as wildcards unless ``literal=True``, and every other character matches
itself.

Answering many terms at once avoids comparing every term with every name:
each term is anchored on its most selective character n-gram (up to three
characters of a literal run), names are indexed by their n-grams, and only
names sharing a term's anchor are checked with the full pattern.  Terms made
only of wildcards match on name length alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import like_pattern, like_pattern_col, strip_whitespace

NAME_COLUMNS = ("razao_social", "nome_fantasia")
GRAM = 3


def name_matches(pattern: Column | str) -> Column:
    """Legal or trade name matches the ``ILIKE`` pattern; NULL names never match."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    out = None
    for c in NAME_COLUMNS:
        m = F.coalesce(F.ilike(F.col(c), p), F.lit(False))
        out = m if out is None else (out | m)
    return out


def search_registry(registry: DataFrame, term: str | None = None, literal: bool = False) -> DataFrame:
    """Registry rows whose legal or trade name contains the term.

    No term, or an empty one, keeps every row.  The plan is a scan and a
    filter; there is no shuffle.
    """
    if term is None or term == "":
        return registry
    return registry.filter(name_matches(like_pattern(term, literal)))


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, a key per column, NULL written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def _term_grams(terms: DataFrame) -> DataFrame:
    """(filtro, gram) candidate anchors of each term, or ``_u`` for wildcard-only terms."""
    low = F.lower(F.col("filtro"))
    runs = F.filter(F.split(low, "[%_]"), lambda r: F.length(r) > 0)
    grams = F.flatten(
        F.transform(
            runs,
            lambda r: F.when(F.length(r) < GRAM, F.array(r)).otherwise(
                F.transform(F.sequence(F.lit(1), F.length(r) - GRAM + 1), lambda i: F.substring(r, i, GRAM))
            ),
        )
    )
    underscores = F.length(low) - F.length(F.replace(low, F.lit("_"), F.lit("")))
    return terms.select("filtro", F.array_distinct(grams).alias("_grams"), underscores.alias("_u"))


def _name_grams(registry: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """(id, gram) for every substring of the given lengths of the lower-cased names."""
    names = F.array_compact(F.array(*[F.lower(F.col(c)) for c in NAME_COLUMNS]))

    def grams_of(s):
        starts = F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1)))
        return F.flatten(F.transform(starts, lambda i: F.array(*[F.substring(s, i, n) for n in lengths])))

    # A substring taken near the end of a name is shorter than asked; keep
    # only grams of the requested lengths.
    wanted = F.array(*[F.lit(n) for n in lengths])
    all_grams = F.array_distinct(
        F.filter(F.flatten(F.transform(names, grams_of)), lambda g: F.array_contains(wanted, F.length(g)))
    )
    return registry.select("id", F.explode(all_grams).alias("gram"))


def match_terms(terms: DataFrame, registry: DataFrame) -> DataFrame:
    """(filtro, id) for every term and every registry row the search returns for it.

    ``terms`` holds distinct, non-empty ``filtro`` values.  Each pair is
    produced once; duplicate registry rows each give their own pair.

    Names are indexed only by the gram lengths the terms use (three
    characters, plus one or two for terms whose literal runs are that
    short), and gram frequencies are counted only for grams some term uses.
    """
    spec = _term_grams(terms)
    anchored = spec.filter(F.size("_grams") > 0).select("filtro", F.explode("_grams").alias("gram"))
    # At most GRAM distinct lengths reach the driver.
    lengths = tuple(sorted(r[0] for r in anchored.select(F.length("gram")).distinct().collect()))
    name_grams = _name_grams(registry, lengths) if lengths else None

    pairs = None
    if name_grams is not None:
        used = anchored.select("gram").distinct()
        freq = name_grams.join(used, "gram", "left_semi").groupBy("gram").agg(F.count(F.lit(1)).alias("_freq"))
        # A term whose gram appears in no name cannot match anything.
        rated = anchored.join(freq, "gram")
        best = rated.groupBy("filtro").agg(
            F.min_by("gram", "_freq").alias("gram"), F.count(F.lit(1)).alias("_seen")
        )
        total = anchored.groupBy("filtro").agg(F.count(F.lit(1)).alias("_needed"))
        best = best.join(total, "filtro").filter(F.col("_seen") == F.col("_needed")).select("filtro", "gram")
        candidates = best.join(name_grams, "gram").select("filtro", "id")
        names = registry.select("id", *NAME_COLUMNS)
        checked = candidates.join(names, "id").filter(name_matches(like_pattern_col("filtro")))
        pairs = checked.select("filtro", "id")

    # Wildcard-only terms: '_' needs one character each, '%' any run.  Terms
    # are grouped by underscore count, which is at most the longest name
    # length for any term that can match, so the broadcast side is bounded by
    # the registry's longest name.
    wild = spec.filter(F.size("_grams") == 0).select("filtro", "_u")
    longest = F.greatest(*[F.coalesce(F.length(F.col(c)), F.lit(-1)) for c in NAME_COLUMNS])
    lengths_df = registry.select("id", longest.alias("_len")).filter(F.col("_len") >= 0)
    max_len = lengths_df.agg(F.max("_len")).scalar()
    needs = wild.select("_u").distinct().filter(F.col("_u") <= max_len)
    wild_ids = lengths_df.join(F.broadcast(needs), F.col("_len") >= F.col("_u")).select("_u", "id")
    wild_pairs = wild.join(wild_ids, "_u").select("filtro", "id")
    return wild_pairs if pairs is None else pairs.unionByName(wild_pairs)


def non_blank_terms(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty ``filtro`` values, exact text."""
    return requests.select("filtro").filter(F.col("filtro").isNotNull() & (F.col("filtro") != "")).distinct()


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (log lines written twice are identical)."""
    return requests.dropDuplicates(["request_id"])


def normalized_term(c: Column | str = "filtro") -> Column:
    """Term trimmed of white space and lower-cased; NULL when blank."""
    t = F.lower(strip_whitespace(c))
    return F.when(t != "", t)

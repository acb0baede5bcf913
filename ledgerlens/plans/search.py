"""Registry search jobs and analyses of the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.periods import clock_hour
from ledgerlens.operators import search as ops
from ledgerlens.operators.suggestions import suggest_terms
from ledgerlens.plans.sql_fragments import (
    REGISTRY_COLUMNS_SQL,
    TERM_MATCHES_SQL,
)
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import SEARCH_REQUESTS, read_table, registry

DEFAULT_TERM = None


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_REQUESTS)


def search_registry(spark: SparkSession, folder: str, term: str | None = DEFAULT_TERM) -> DataFrame:
    """Registry rows whose legal or trade name contains the term, ignoring case."""
    return ops.search_registry(registry(spark, folder), term)


def search_registry_literal(spark: SparkSession, folder: str, term: str | None = DEFAULT_TERM) -> DataFrame:
    """Registry name search where '%' and '_' match only themselves."""
    return ops.search_registry(registry(spark, folder), term, literal=True)


def export_search_json(spark: SparkSession, folder: str, term: str | None = DEFAULT_TERM,
                       out_path: str | None = None) -> DataFrame:
    """Write the search result as a JSON-lines folder and return its records."""
    records = ops.to_json_records(ops.search_registry(registry(spark, folder), term))
    path = out_path or f"{new_work_dir(spark, 'search-json')}/result"
    records.write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("json"))


def answer_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct logged term against the registry, as (filtro, id) matches."""
    terms = ops.non_blank_terms(_requests(spark, folder))
    return ops.match_terms(terms, registry(spark, folder))


def search_hits_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Number of registry rows each logged request returned."""
    reg = registry(spark, folder)
    requests = ops.dedupe_requests(_requests(spark, folder))
    hits = ops.match_terms(ops.non_blank_terms(requests), reg).groupBy("filtro").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    everything = reg.select(F.count(F.lit(1))).scalar()
    joined = requests.join(hits, "filtro", "left")
    blank = F.col("filtro").isNull() | (F.col("filtro") == "")
    count = F.when(blank, everything).otherwise(F.coalesce(F.col("_hits"), F.lit(0)))
    return joined.select("request_id", "requested_at", "filtro", count.cast("long").alias("hits"))


def zero_result_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Terms the search answered with nothing, with how often they were asked."""
    requests = _requests(spark, folder)
    terms = ops.non_blank_terms(requests)
    answered = ops.match_terms(terms, registry(spark, folder)).select("filtro").distinct()
    empty = terms.join(answered, "filtro", "left_anti")
    asked = requests.join(empty, "filtro", "left_semi")
    return asked.groupBy("filtro").agg(
        F.count_distinct("request_id").alias("requests"), F.max("requested_at").alias("last_requested")
    )


def suggest_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """For every term that found nothing, the closest wording in the registry's names."""
    return suggest_terms(zero_result_searches(spark, folder).select("filtro", "requests"), registry(spark, folder))


def search_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per term, terms compared ignoring case and surrounding spaces."""
    requests = ops.dedupe_requests(_requests(spark, folder))
    return requests.groupBy(ops.normalized_term().alias("term")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests, blank requests and distinct terms per clock hour of de-duplicated requests."""
    hour = clock_hour("requested_at")
    blank = ops.normalized_term().isNull()
    return requests.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(blank, 1).otherwise(0)).cast("long").alias("blank"),
        F.count_distinct(F.when(~blank, F.col("filtro"))).alias("terms"),
    )


def search_requests_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Search traffic per clock hour."""
    return hourly_counts(ops.dedupe_requests(_requests(spark, folder)))


def approx_top_search_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most requested terms and their counts.

    Counts are exact (one aggregation over request ids per term, combined
    map-side), which satisfies any error bound; only the k largest reach the
    final merge.
    """
    freq = search_term_frequency(spark, folder).filter(F.col("term").isNotNull())
    top = freq.orderBy(F.col("requests").desc(), F.col("term").asc()).limit(k)
    return top.select("term", F.col("requests").cast("double").alias("requests"))


# DuckDB SQL stating what the jobs above return, used by the tests.

# With no term the search returns every registry row.
SEARCH_REGISTRY_SQL = f"""
SELECT {REGISTRY_COLUMNS_SQL} FROM insurers
"""

# The same search for the term 'saúde'.
SEARCH_REGISTRY_SAUDE_SQL = f"""
SELECT {REGISTRY_COLUMNS_SQL} FROM insurers
WHERE lower(razao_social) LIKE '%saúde%' ESCAPE '\\' OR lower(nome_fantasia) LIKE '%saúde%' ESCAPE '\\'
"""

SEARCH_REGISTRY_LITERAL_SQL = SEARCH_REGISTRY_SQL

ANSWER_SEARCH_REQUESTS_SQL = TERM_MATCHES_SQL

SEARCH_HITS_PER_REQUEST_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
h AS (SELECT filtro, COUNT(*) AS n FROM ({TERM_MATCHES_SQL}) GROUP BY filtro)
SELECT req.request_id, req.requested_at, req.filtro,
  CASE WHEN req.filtro IS NULL OR req.filtro = '' THEN (SELECT COUNT(*) FROM insurers)
       ELSE COALESCE(h.n, 0) END AS hits
FROM req LEFT JOIN h ON req.filtro = h.filtro
"""

ZERO_RESULT_SEARCHES_SQL = f"""
SELECT filtro, COUNT(DISTINCT request_id) AS requests, MAX(requested_at) AS last_requested
FROM search_requests
WHERE filtro IS NOT NULL AND filtro <> '' AND filtro NOT IN (SELECT filtro FROM ({TERM_MATCHES_SQL}))
GROUP BY filtro
"""

SEARCH_TERM_FREQUENCY_SQL = """
SELECT NULLIF(lower(regexp_replace(filtro, '^\\s+|\\s+$', '', 'g')), '') AS term,
  COUNT(DISTINCT request_id) AS requests, MIN(requested_at) AS first_requested, MAX(requested_at) AS last_requested
FROM search_requests GROUP BY 1
"""

SEARCH_REQUESTS_HOURLY_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM search_requests)
SELECT date_trunc('hour', requested_at) AS hour_start, COUNT(*) AS requests,
  COUNT(*) FILTER (WHERE filtro IS NULL OR regexp_replace(filtro, '^\\s+|\\s+$', '', 'g') = '') AS blank,
  COUNT(DISTINCT filtro) FILTER (WHERE NOT (filtro IS NULL OR regexp_replace(filtro, '^\\s+|\\s+$', '', 'g') = '')) AS terms
FROM req GROUP BY 1
"""

APPROX_TOP_SEARCH_TERMS_SQL = f"""
SELECT term, CAST(requests AS DOUBLE) AS requests FROM ({SEARCH_TERM_FREQUENCY_SQL})
WHERE term IS NOT NULL ORDER BY requests DESC, term LIMIT 20
"""

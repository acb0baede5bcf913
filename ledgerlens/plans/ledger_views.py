"""Jobs over the stored ledger and registry: typing, cleaning, quality and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.periods import as_date, previous_quarter_bounds, quarter_of
from ledgerlens.operators import name_matches, quality, registry as reg_ops, rollup
from ledgerlens.operators.ledger import dedupe_reloaded, parse_ledger_values as typed_ledger
from ledgerlens.operators.peer_groups import peer_groups
from ledgerlens.operators.sketches import approx_claims_quantiles as claims_quantiles
from ledgerlens.operators.sketches import approx_distinct_filers_by_quarter as distinct_filers
from ledgerlens.plans.rankings import DEFAULT_AS_OF
from ledgerlens.plans.sql_fragments import (
    CLAIMS_FILTER_SQL,
    QUARTER_ROWS_SQL,
    TYPED_LEDGER_SQL,
    missing_sql,
)
from ledgerlens.session import new_work_dir
from ledgerlens.sources.sinks import append_new_rows, as_rejects, replace_table, write_table
from ledgerlens.sources.tables import LANDED_FILES, ledger, read_table, registry

TYPED_LEDGER_SCHEMA = (
    "data date, reg_ans string, cd_conta_contabil string, descricao string, "
    "vl_saldo_inicial decimal(18,2), vl_saldo_final decimal(18,2), source_file string, row_no long"
)


def parse_ledger_values(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger with typed dates and balances, trimmed keys, NULL for missing."""
    return typed_ledger(ledger(spark, folder))


def quarantine_ledger_rows(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Set aside ledger rows with an unreadable date or balance.

    They are appended to the rejects table, except those that an earlier run
    has put there.
    """
    rows = quality.quarantine_ledger_rows(ledger(spark, folder))
    path = rejects_path or f"{new_work_dir(spark, 'rejects')}/rejects"
    append_new_rows(as_rejects(rows, "row"), path, key=["source_file", "row_no", "stage", "reason"], keep_repeats=True)
    return rows.select("source_file", "row_no", "reason", "raw")


def dedupe_reloaded_ledger(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Drop copies left by loading a file twice and write the ledger that replaces the stored one."""
    deduped = dedupe_reloaded(ledger(spark, folder))
    path = out_path or f"{new_work_dir(spark, 'ledger')}/ledger_lines"
    return replace_table(deduped, path)


def write_partitioned_ledger(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the typed ledger partitioned by statement year and quarter and read it back.

    Rows without a readable date keep NULL year and quarter and land in the
    default partition of each column, so no row is lost.
    """
    typed = typed_ledger(ledger(spark, folder))
    typed = typed.withColumns({"year": F.year("data"), "quarter": F.quarter("data")})
    path = out_path or f"{new_work_dir(spark, 'ledger-typed')}/ledger"
    write_table(typed, path, partition_by=["year", "quarter"], spread_by=["source_file", "row_no"])
    schema = TYPED_LEDGER_SCHEMA + ", year int, quarter int"
    return spark.read.schema(schema).parquet(path)


def registry_current(spark: SparkSession, folder: str) -> DataFrame:
    """One registry row per trimmed registration number, the latest loaded."""
    return reg_ops.registry_current(registry(spark, folder))


def join_ledger_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its registry labels, unmatched rows kept."""
    return reg_ops.join_ledger_registry(ledger(spark, folder), registry(spark, folder))


def duplicate_registry_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers held by more than one registry row."""
    return reg_ops.duplicate_registry_keys(registry(spark, folder))


def padded_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger registration numbers written in more than one raw form."""
    return quality.padded_key_variants(ledger(spark, folder))


def repeated_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once inside the same file."""
    return quality.repeated_ledger_lines(ledger(spark, folder))


def late_statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dated in an earlier quarter than their file."""
    return quality.late_statement_rows(ledger(spark, folder))


def latest_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ledger with restated balances in place of those filed earlier."""
    return quality.latest_statements(typed_ledger(ledger(spark, folder)))


def ledger_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and defects per loaded statement file."""
    return quality.ledger_file_quality(ledger(spark, folder), registry(spark, folder))


def unmatched_ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger keys no registry row has."""
    return quality.unmatched_ledger_keys(ledger(spark, folder), registry(spark, folder))


def filing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Filed and missing quarters per registered insurer."""
    return quality.filing_coverage(ledger(spark, folder), registry(spark, folder))


def insurers_without_filings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registered insurers with no ledger line in the previous calendar quarter."""
    start, end = previous_quarter_bounds(as_of)
    return quality.insurers_without_filings(ledger(spark, folder), registry(spark, folder), start, end)


def balance_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose closing balance differs from the next quarter's opening."""
    return quality.balance_continuity_breaks(ledger(spark, folder))


def claims_accounts_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Account codes and descriptions, marked as claims or near misses."""
    return quality.claims_accounts_catalog(ledger(spark, folder))


def claims_by_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Previous-quarter claims by the insurers' registered state."""
    start, end = previous_quarter_bounds(as_of)
    return quality.claims_by_state(ledger(spark, folder), registry(spark, folder), start, end)


def landed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Files recorded as landed more than once."""
    return quality.landed_duplicates(read_table(spark, folder, LANDED_FILES))


def approx_distinct_filers_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct filing insurers per calendar quarter."""
    return distinct_filers(ledger(spark, folder))


def approx_claims_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of quarterly claims per calendar quarter."""
    return claims_quantiles(ledger(spark, folder))


def registry_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows grouped into entities through shared keys or tax ids."""
    from ledgerlens.operators.components import registry_entity_groups as groups

    return groups(registry(spark, folder))


def forecast_claims_next_quarter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each insurer's claims forecast for the reference date's quarter, from the quarters before it."""
    from ledgerlens.operators.forecast import claims_history, forecast_quarter

    day = as_date(as_of)
    return forecast_quarter(claims_history(ledger(spark, folder)), day.year * 4 + quarter_of(day) - 1)


def export_registry_to_database(spark: SparkSession, folder: str, url: str, table: str = "insurers",
                                properties: dict[str, str] | None = None, partitions: int = 8) -> DataFrame:
    """Copy the registry into a database table and read it back in parallel by id range."""
    from ledgerlens.sources.jdbc import round_trip

    return round_trip(registry(spark, folder), url, table, "id", partitions, properties)


def claims_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error per held-out quarter, next to the last-value forecast's error."""
    from ledgerlens.operators.forecast import backtest_each_quarter

    return backtest_each_quarter(ledger(spark, folder))


def loaded_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the stored ledger holds lines from: members, lines, records, dates and insurers."""
    return quality.loaded_archives(ledger(spark, folder))


def insurer_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Insurers grouped by how their balances are spread over the accounts."""
    return peer_groups(ledger(spark, folder))


def account_rollup_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Insurers' accounts whose closing balance differs from the sum of their sub-accounts."""
    return rollup.account_rollup_breaks(ledger(spark, folder))


def match_insurers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of registry rows whose legal names are nearly the same."""
    return name_matches.match_insurers_by_name(registry(spark, folder))


def write_ranking_ledger(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the ledger typed for the rankings (raw keys kept), partitioned by year and quarter.

    Rankings run on the written table give the same results as on the text
    ledger, reading only the partitions of their period and parsing nothing.
    """
    from ledgerlens.operators.ledger import ranking_layout

    path = out_path or f"{new_work_dir(spark, 'ranking-ledger')}/ledger"
    write_table(ranking_layout(ledger(spark, folder)), path, partition_by=["year", "quarter"], spread_by=["source_file", "row_no"])
    schema = (
        "data date, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial decimal(18,2), "
        "vl_saldo_final decimal(18,2), source_file string, row_no long, year int, quarter int"
    )
    return spark.read.schema(schema).parquet(path)


# DuckDB SQL stating what the jobs above return, used by the tests.

PARSE_LEDGER_VALUES_SQL = f"""
SELECT d AS data, k AS reg_ans, cd_conta_contabil, descricao, o AS vl_saldo_inicial, c AS vl_saldo_final,
       source_file, row_no
FROM ({TYPED_LEDGER_SQL})
"""

QUARANTINE_LEDGER_ROWS_SQL = f"""
SELECT source_file, row_no,
  CASE WHEN NOT {missing_sql('data')} AND d IS NULL THEN 'date' ELSE 'amount' END AS reason,
  concat_ws(';', COALESCE(data, ''), COALESCE(reg_ans, ''), COALESCE(cd_conta_contabil, ''),
            COALESCE(descricao, ''), COALESCE(vl_saldo_inicial, ''), COALESCE(vl_saldo_final, '')) AS raw
FROM ({TYPED_LEDGER_SQL})
WHERE (NOT {missing_sql('data')} AND d IS NULL)
   OR (NOT {missing_sql('vl_saldo_inicial')} AND o IS NULL)
   OR (NOT {missing_sql('vl_saldo_final')} AND c IS NULL)
"""

DEDUPE_RELOADED_LEDGER_SQL = """
SELECT DISTINCT ON (source_file, row_no) * FROM ledger_lines
"""

WRITE_PARTITIONED_LEDGER_SQL = f"""
SELECT *, CAST(year(data) AS INTEGER) AS year, CAST(quarter(data) AS INTEGER) AS quarter
FROM ({PARSE_LEDGER_VALUES_SQL})
"""

REGISTRY_CURRENT_SQL = """
SELECT * REPLACE (trim(registro_ans, ' ') AS registro_ans) FROM insurers
QUALIFY id = max(id) OVER (PARTITION BY trim(registro_ans, ' '))
"""

JOIN_LEDGER_REGISTRY_SQL = """
SELECT l.*, r.id, r.cnpj, r.razao_social, r.nome_fantasia
FROM ledger_lines l LEFT JOIN insurers r ON trim(l.reg_ans, ' ') = trim(r.registro_ans, ' ')
"""

DUPLICATE_REGISTRY_KEYS_SQL = """
SELECT trim(registro_ans, ' ') AS registro_ans, COUNT(*) AS copies, list_sort(list(id)) AS ids,
       COUNT(DISTINCT cnpj) AS distinct_cnpj, COUNT(DISTINCT razao_social) AS distinct_names
FROM insurers GROUP BY 1 HAVING COUNT(*) >= 2
"""

PADDED_KEY_VARIANTS_SQL = """
WITH g AS (SELECT trim(reg_ans, ' ') AS k, reg_ans AS raw_reg_ans, COUNT(*) AS lines
           FROM ledger_lines WHERE reg_ans IS NOT NULL GROUP BY 1, 2)
SELECT k AS reg_ans, raw_reg_ans, lines FROM g
WHERE k IN (SELECT k FROM g GROUP BY k HAVING COUNT(*) >= 2)
"""

REPEATED_LEDGER_LINES_SQL = """
SELECT source_file, data, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final,
       COUNT(*) AS copies, COUNT(DISTINCT row_no) AS row_numbers
FROM ledger_lines
GROUP BY source_file, data, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final
HAVING COUNT(*) >= 2
"""

LATE_STATEMENT_ROWS_SQL = f"""
SELECT DISTINCT ON (source_file, row_no) source_file, row_no, reg_ans, d AS statement_date,
  CAST(regexp_extract(source_file, '^[^/]*/([1-4])T([0-9]{{4}})', 2) AS INTEGER) AS file_year,
  CAST(regexp_extract(source_file, '^[^/]*/([1-4])T([0-9]{{4}})', 1) AS INTEGER) AS file_quarter,
  CAST((file_year * 4 + file_quarter - 1) - (year(d) * 4 + quarter(d) - 1) AS INTEGER) AS quarters_late
FROM ({TYPED_LEDGER_SQL})
WHERE d IS NOT NULL AND regexp_matches(source_file, '^[^/]*/[1-4]T[0-9]{{4}}')
  AND (file_year * 4 + file_quarter - 1) - (year(d) * 4 + quarter(d) - 1) >= 1
"""

LATEST_STATEMENTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (source_file, row_no) *,
    CASE WHEN k IS NOT NULL AND cd_conta_contabil IS NOT NULL AND d IS NOT NULL THEN
      TRY_CAST(regexp_extract(source_file, '^[^/]*/([1-4])T([0-9]{{4}})', 2) AS INTEGER) * 4
      + TRY_CAST(regexp_extract(source_file, '^[^/]*/([1-4])T([0-9]{{4}})', 1) AS INTEGER) END AS filed
  FROM ({TYPED_LEDGER_SQL})
)
SELECT d AS data, k AS reg_ans, cd_conta_contabil, descricao, CAST(o AS DECIMAL(18,2)) AS vl_saldo_inicial,
       CAST(c AS DECIMAL(18,2)) AS vl_saldo_final, source_file, row_no
FROM t
WHERE filed IS NULL OR NOT EXISTS (
  SELECT 1 FROM t AS later
  WHERE later.k = t.k AND later.cd_conta_contabil = t.cd_conta_contabil AND later.d = t.d AND later.filed > t.filed
)
"""

LEDGER_FILE_QUALITY_SQL = f"""
WITH t AS ({TYPED_LEDGER_SQL}),
keys AS (SELECT DISTINCT trim(registro_ans, ' ') AS rk FROM insurers)
SELECT source_file, COUNT(*) AS lines, COUNT(*) - COUNT(DISTINCT row_no) AS reloaded,
  COUNT(*) FILTER (WHERE NOT {missing_sql('data')} AND d IS NULL) AS bad_date,
  COUNT(*) FILTER (WHERE {missing_sql('data')}) AS missing_date,
  COUNT(*) FILTER (WHERE (NOT {missing_sql('vl_saldo_inicial')} AND o IS NULL)
                      OR (NOT {missing_sql('vl_saldo_final')} AND c IS NULL)) AS bad_amount,
  COUNT(*) FILTER (WHERE {missing_sql('vl_saldo_inicial')} OR {missing_sql('vl_saldo_final')}) AS missing_amount,
  COUNT(*) FILTER (WHERE reg_ans <> trim(reg_ans, ' ')) AS padded_key,
  COUNT(*) FILTER (WHERE reg_ans IS NOT NULL AND trim(reg_ans, ' ') NOT IN (SELECT rk FROM keys)) AS unknown_key
FROM t GROUP BY source_file
"""

UNMATCHED_LEDGER_KEYS_SQL = """
SELECT trim(reg_ans, ' ') AS reg_ans, COUNT(*) AS lines, COUNT(DISTINCT source_file) AS files
FROM ledger_lines
WHERE reg_ans IS NOT NULL AND trim(reg_ans, ' ') <> ''
  AND trim(reg_ans, ' ') NOT IN (SELECT trim(registro_ans, ' ') FROM insurers)
GROUP BY 1
"""

FILING_COVERAGE_SQL = f"""
WITH keys AS (SELECT DISTINCT trim(registro_ans, ' ') AS rk FROM insurers),
f AS (SELECT DISTINCT k, qi FROM ({QUARTER_ROWS_SQL})),
s AS (SELECT k, COUNT(*) AS n, MIN(qi) AS a, MAX(qi) AS b FROM f GROUP BY k)
SELECT rk AS registro_ans, CAST(COALESCE(n, 0) AS INTEGER) AS quarters_filed,
  CASE WHEN a IS NOT NULL THEN CAST(a // 4 AS VARCHAR) || '-Q' || CAST(a % 4 + 1 AS VARCHAR) END AS first_quarter,
  CASE WHEN b IS NOT NULL THEN CAST(b // 4 AS VARCHAR) || '-Q' || CAST(b % 4 + 1 AS VARCHAR) END AS last_quarter,
  CAST(CASE WHEN n IS NULL THEN 0 ELSE b - a + 1 - n END AS INTEGER) AS missing
FROM keys LEFT JOIN s ON keys.rk = s.k
"""

INSURERS_WITHOUT_FILINGS_SQL = f"""
SELECT trim(registro_ans, ' ') AS registro_ans, list_sort(list(id)) AS ids FROM insurers
WHERE trim(registro_ans, ' ') NOT IN (
  SELECT k FROM ({TYPED_LEDGER_SQL}) WHERE d >= DATE '2024-10-01' AND d < DATE '2025-01-01' AND k IS NOT NULL)
GROUP BY 1
"""

BALANCE_CONTINUITY_BREAKS_SQL = f"""
WITH t AS (SELECT * FROM ({QUARTER_ROWS_SQL.replace('FROM ledger_lines', 'FROM (SELECT DISTINCT ON (source_file, row_no) * FROM ledger_lines)')})),
g AS (SELECT k, cd_conta_contabil AS acct, y, q, qi, SUM(c) AS closing, SUM(o) AS opening
      FROM t GROUP BY k, cd_conta_contabil, y, q, qi)
SELECT a.k AS reg_ans, a.acct AS cd_conta_contabil, a.y AS year, a.q AS quarter,
  CAST(a.closing AS DECIMAL(38,2)) AS closing, CAST(b.opening AS DECIMAL(38,2)) AS next_opening,
  CAST(b.opening - a.closing AS DECIMAL(38,2)) AS difference
FROM g a JOIN g b ON a.k = b.k AND a.acct = b.acct AND b.qi = a.qi + 1
WHERE a.closing IS NOT NULL AND b.opening IS NOT NULL AND a.closing <> b.opening
""".replace("FROM ({TYPED", "FROM ({TYPED")

CLAIMS_ACCOUNTS_CATALOG_SQL = f"""
SELECT cd_conta_contabil, descricao, COUNT(*) AS lines,
  COALESCE({CLAIMS_FILTER_SQL}, false) AS is_claims,
  NOT COALESCE({CLAIMS_FILTER_SQL}, false) AND COALESCE(
    regexp_replace(upper(strip_accents(descricao)), '\\s+', '', 'g') LIKE '%EVENTOS/SINISTROSCONHECIDOSOUAVISADOS%'
    AND regexp_replace(upper(strip_accents(descricao)), '\\s+', '', 'g') LIKE '%MEDICOHOSPITALAR%', false) AS near_miss
FROM ledger_lines GROUP BY cd_conta_contabil, descricao
"""

CLAIMS_BY_STATE_SQL = f"""
SELECT r.uf, CAST(SUM(t.o - t.c) AS DOUBLE) AS claims, COUNT(DISTINCT t.k) AS insurers, COUNT(*) AS lines
FROM ({TYPED_LEDGER_SQL}) t LEFT JOIN insurers r ON t.k = trim(r.registro_ans, ' ')
WHERE t.d >= DATE '2024-10-01' AND t.d < DATE '2025-01-01' AND {CLAIMS_FILTER_SQL}
GROUP BY r.uf
"""

LANDED_DUPLICATES_SQL = """
SELECT file_name, COUNT(*) AS times, MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed
FROM landed_files GROUP BY file_name HAVING COUNT(*) >= 2
"""

# Entity groups: recursive closure over shared keys and tax ids.
REGISTRY_ENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT a.id AS src, b.id AS dst FROM insurers a JOIN insurers b
    ON trim(a.registro_ans, ' ') = trim(b.registro_ans, ' ') OR (a.cnpj IS NOT NULL AND a.cnpj = b.cnpj)
),
r(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src
),
g AS (SELECT src AS id, MIN(dst) AS group_id FROM r GROUP BY src)
SELECT id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""


def claims_by_insurer_group(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly claims per entity group of registry rows linked by key or tax id."""
    from ledgerlens.operators.balances import claims_by_quarter_exact
    from ledgerlens.operators.components import claims_by_group_quarter

    exact = claims_by_quarter_exact(ledger(spark, folder)).drop("_qidx")
    out = claims_by_group_quarter(exact, registry(spark, folder))
    return out.select("group_id", "year", "quarter", F.col("claims").cast("double").alias("claims"), "insurers", "lines")


LOADED_ARCHIVES_SQL = f"""
SELECT split_part(source_file, '/', 1) AS archive, COUNT(DISTINCT source_file) AS members, COUNT(*) AS lines,
  COUNT(DISTINCT (source_file, row_no)) AS records, MIN(d) AS first_date, MAX(d) AS last_date,
  COUNT(DISTINCT k) AS insurers
FROM ({TYPED_LEDGER_SQL}) GROUP BY 1
"""

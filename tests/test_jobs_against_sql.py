"""Jobs compared with DuckDB SQL stating their results, on the sf0.01 and odd folders."""

import math

import duckdb
import pytest

from ledgerlens.plans import ledger_views, rankings, search

CASES = {
    "CLAIMS_DEVELOPMENT_SQL": rankings.claims_development,
    "CLAIMS_RATIO_BY_INSURER_QUARTER_SQL": rankings.claims_ratio_by_insurer_quarter,
    "CLAIMS_OUTLIERS_SQL": rankings.claims_outliers,
    "TOP_CLAIMS_TRAILING_MONTHS_SQL": rankings.top_claims_trailing_months,
    "TOP_CLAIMS_PREVIOUS_QUARTER_SQL": rankings.top_claims_previous_quarter,
    "TOP_EXPENSE_PREVIOUS_YEAR_SQL": rankings.top_expense_previous_year,
    "CLAIMS_RANK_PREVIOUS_QUARTER_SQL": rankings.claims_rank_previous_quarter,
    "CLAIMS_BY_INSURER_QUARTER_SQL": rankings.claims_by_insurer_quarter,
    "EXPENSE_BY_INSURER_YEAR_SQL": rankings.expense_by_insurer_year,
    "TOP_CLAIMS_EACH_QUARTER_SQL": rankings.top_claims_each_quarter,
    "TOP_EXPENSE_EACH_YEAR_SQL": rankings.top_expense_each_year,
    "CLAIMS_MARKET_SHARE_SQL": rankings.claims_market_share,
    "CLAIMS_QUARTER_OVER_QUARTER_SQL": rankings.claims_quarter_over_quarter,
    "CLAIMS_TRAILING_FOUR_QUARTERS_SQL": rankings.claims_trailing_four_quarters,
    "BALANCE_BY_ACCOUNT_QUARTER_SQL": rankings.balance_by_account_quarter,
    "CLAIMS_RANK_MOVEMENT_SQL": rankings.claims_rank_movement,
    "PARSE_LEDGER_VALUES_SQL": ledger_views.parse_ledger_values,
    "REGISTRY_CURRENT_SQL": ledger_views.registry_current,
    "JOIN_LEDGER_REGISTRY_SQL": ledger_views.join_ledger_registry,
    "DUPLICATE_REGISTRY_KEYS_SQL": ledger_views.duplicate_registry_keys,
    "PADDED_KEY_VARIANTS_SQL": ledger_views.padded_key_variants,
    "REPEATED_LEDGER_LINES_SQL": ledger_views.repeated_ledger_lines,
    "LATE_STATEMENT_ROWS_SQL": ledger_views.late_statement_rows,
    "LATEST_STATEMENTS_SQL": ledger_views.latest_statements,
    "LEDGER_FILE_QUALITY_SQL": ledger_views.ledger_file_quality,
    "UNMATCHED_LEDGER_KEYS_SQL": ledger_views.unmatched_ledger_keys,
    "FILING_COVERAGE_SQL": ledger_views.filing_coverage,
    "INSURERS_WITHOUT_FILINGS_SQL": ledger_views.insurers_without_filings,
    "BALANCE_CONTINUITY_BREAKS_SQL": ledger_views.balance_continuity_breaks,
    "CLAIMS_ACCOUNTS_CATALOG_SQL": ledger_views.claims_accounts_catalog,
    "CLAIMS_BY_STATE_SQL": ledger_views.claims_by_state,
    "LANDED_DUPLICATES_SQL": ledger_views.landed_duplicates,
    "REGISTRY_ENTITY_GROUPS_SQL": ledger_views.registry_entity_groups,
    "LOADED_ARCHIVES_SQL": ledger_views.loaded_archives,
    "QUARANTINE_LEDGER_ROWS_SQL": ledger_views.quarantine_ledger_rows,
    "DEDUPE_RELOADED_LEDGER_SQL": ledger_views.dedupe_reloaded_ledger,
    "WRITE_PARTITIONED_LEDGER_SQL": ledger_views.write_partitioned_ledger,
    "SEARCH_REGISTRY_SQL": search.search_registry,
    "SEARCH_REGISTRY_LITERAL_SQL": search.search_registry_literal,
    "ANSWER_SEARCH_REQUESTS_SQL": search.answer_search_requests,
    "SEARCH_HITS_PER_REQUEST_SQL": search.search_hits_per_request,
    "ZERO_RESULT_SEARCHES_SQL": search.zero_result_searches,
    "SEARCH_TERM_FREQUENCY_SQL": search.search_term_frequency,
    "SEARCH_REQUESTS_HOURLY_SQL": search.search_requests_hourly,
    "APPROX_TOP_SEARCH_TERMS_SQL": search.approx_top_search_terms,
}
TABLES = ["ledger_lines", "insurers", "search_requests", "landed_files"]


def norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, 6)
        elif isinstance(v, (list, tuple)):
            v = tuple(v)
        out.append(v)
    return repr(tuple(out))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sql_name", sorted(CASES))
def test_job_matches_sql(spark, folder, duck, sql_name):
    got = sorted(norm(r) for r in CASES[sql_name](spark, folder).collect())
    module = next(m for m in (rankings, ledger_views, search) if hasattr(m, sql_name))
    expected = sorted(norm(r) for r in duck.execute(getattr(module, sql_name)).fetchall())
    assert got == expected


def test_search_for_a_term_matches_sql(spark, folder, duck):
    got = sorted(norm(r) for r in search.search_registry(spark, folder, "saúde").collect())
    expected = sorted(norm(r) for r in duck.execute(search.SEARCH_REGISTRY_SAUDE_SQL).fetchall())
    assert got == expected and got

"""SQL fragments shared by the DuckDB statements that test the ledger jobs.

The typed-ledger fragment reads dates and balances by the same rules as
:mod:`ledgerlens.functions.cleaning`; statements run over views named after
the stored tables (``ledger_lines``, ``insurers``, ...).
"""


MISSING_TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def amount_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} IN ({MISSING_TOKENS_SQL}) THEN NULL "
        f"ELSE TRY_CAST(trim(replace({col}, ',', '.'), ' ') AS DECIMAL(18,2)) END"
    )


TYPED_LEDGER_SQL = f"""
SELECT *,
  trim(reg_ans, ' ') AS k,
  COALESCE(TRY_STRPTIME(trim(data, ' '), '%Y-%m-%d'), TRY_STRPTIME(trim(data, ' '), '%d/%m/%Y'))::DATE AS d,
  {amount_sql('vl_saldo_inicial')} AS o,
  {amount_sql('vl_saldo_final')} AS c
FROM ledger_lines
"""


CLAIMS_FILTER_SQL = (
    "descricao LIKE '%EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS%' AND descricao LIKE '%MEDICO HOSPITALAR%'"
)


def ranking_sql(period_sql: str, diff: str, key: str, total: str, claims: bool, k: int = 10) -> str:
    account = f"AND {CLAIMS_FILTER_SQL}" if claims else ""
    return f"""
WITH t AS ({TYPED_LEDGER_SQL}),
g AS (
  SELECT t.reg_ans, r.cnpj, r.razao_social, SUM({diff}) AS total
  FROM t LEFT JOIN insurers r ON t.k = trim(r.registro_ans, ' ')
  WHERE t.d IS NOT NULL AND {period_sql} {account}
  GROUP BY t.reg_ans, r.cnpj, r.razao_social
)
SELECT reg_ans AS {key}, COALESCE(cnpj, 'NÃO INFORMADO') AS cnpj,
       COALESCE(razao_social, 'NÃO INFORMADO') AS razao_social, CAST(total AS DOUBLE) AS {total}
FROM g
ORDER BY total DESC NULLS FIRST, reg_ans ASC NULLS LAST, g.cnpj ASC NULLS LAST, g.razao_social ASC NULLS LAST
LIMIT {k}
"""


QUARTER_ROWS_SQL = f"""
SELECT *, year(d) AS y, quarter(d) AS q, year(d) * 4 + quarter(d) - 1 AS qi
FROM ({TYPED_LEDGER_SQL}) WHERE d IS NOT NULL
"""


CLAIMS_EXACT_SQL = f"""
SELECT k AS reg_ans, y AS year, q AS quarter, qi, SUM(o - c) AS claims
FROM ({QUARTER_ROWS_SQL}) WHERE {CLAIMS_FILTER_SQL}
GROUP BY k, y, q, qi
"""


def missing_sql(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({MISSING_TOKENS_SQL}))"


REGISTRY_COLUMNS_SQL = (
    "id, registro_ans, cnpj, razao_social, nome_fantasia, modalidade, logradouro, numero, complemento, bairro, "
    "cidade, uf, cep, ddd, telefone, fax, endereco_eletronico, representante, cargo_representante, "
    "regiao_de_comercializacao, data_registro_ans"
)


TERM_MATCHES_SQL = """
SELECT t.filtro, r.id
FROM (SELECT DISTINCT filtro FROM search_requests WHERE filtro IS NOT NULL AND filtro <> '') t
JOIN insurers r ON
  lower(r.razao_social) LIKE '%' || replace(lower(t.filtro), '\\', '\\\\') || '%' ESCAPE '\\'
  OR lower(r.nome_fantasia) LIKE '%' || replace(lower(t.filtro), '\\', '\\\\') || '%' ESCAPE '\\'
"""

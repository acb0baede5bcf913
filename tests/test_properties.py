"""Properties: parsers agree with plain Python on generated text; results ignore partitioning."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.cleaning import MISSING_TOKENS, parse_date, parse_decimal_comma
from ledgerlens.operators.balances import claims_by_insurer_quarter, expense_by_insurer_year

AMOUNT_TEXT = st.one_of(
    st.sampled_from(list(MISSING_TOKENS) + ["1.234,56", "R$ 10,00", "1,2E+5", "12,345", "-12,3", " 5 ", "1e400"]),
    st.from_regex(r"\A-?[0-9]{1,19}(,[0-9]{0,4})?\Z"),
    st.from_regex(r"\A[0-9,.eE+ -]{1,12}\Z"),
)
DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: f"{d.day}/{d.month}/{d.year}"),
    st.from_regex(r"\A ?[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]{1,4} ?\Z"),
    st.sampled_from(["ontem", "00/00/0000", "31/02/2024", "2024/10/01", ""]),
)


def python_amount(s):
    if s is None or s in MISSING_TOKENS:
        return None
    t = s.replace(",", ".").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP) \
        if abs(decimal.Decimal(t)) < decimal.Decimal("1e17") else None
    return None if v is None or abs(v) >= decimal.Decimal("1e16") else v


def python_date(s):
    t = s.strip(" ")
    for shape, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(shape, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(AMOUNT_TEXT, min_size=1, max_size=40))
def test_amounts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal_comma("s")).collect()]
    assert got == [python_amount(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [python_date(t) for t in texts]


def test_aggregates_ignore_partitioning(spark, data_dir):
    ledger = spark.read.parquet(f"{data_dir}/sf0.01/ledger_lines.parquet")
    for job in (claims_by_insurer_quarter, expense_by_insurer_year):
        one = sorted(map(repr, (tuple(r) for r in job(ledger.coalesce(1)).collect())))
        many = sorted(map(repr, (tuple(r) for r in job(ledger.repartition(13)).collect())))
        assert one == many


# Names made up for the test, with accents, quotes, wildcards and backslashes.
SEARCH_NAMES = [
    (1, "Alfa Saúde Ltda", "ALFA"), (2, "Beta D'Ouro", None), (3, "Gama 100% Vida", "GAMA SAÚDE"),
    (4, "a\\b_c", "x%y"), (5, None, "SAUDE"), (6, "Saúde", "saúde total"),
]


def python_search(term, literal):
    def matches(name):
        if name is None:
            return False
        if literal:
            return term.lower() in name.lower()
        pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.lower())
        return re.search(pattern, name.lower(), re.S) is not None

    return {i for i, a, b in SEARCH_NAMES if not term or matches(a) or matches(b)}


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="aAúÚsSdeD'%_\\ 0%", max_size=6), st.booleans())
def test_search_matches_python(spark, term, literal):
    from ledgerlens.operators.search import search_registry

    registry = spark.createDataFrame(SEARCH_NAMES, "id long, razao_social string, nome_fantasia string")
    got = {r["id"] for r in search_registry(registry, term, literal).collect()}
    assert got == python_search(term, literal)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="aAúsSdeD'%_\\ 0lt", min_size=1, max_size=7), min_size=1, max_size=12, unique=True))
def test_batch_matching_equals_single_searches(spark, terms):
    from ledgerlens.operators.search import match_terms

    registry = spark.createDataFrame(SEARCH_NAMES, "id long, razao_social string, nome_fantasia string")
    frame = spark.createDataFrame([(t,) for t in terms], "filtro string")
    got = {(r["filtro"], r["id"]) for r in match_terms(frame, registry).collect()}
    assert got == {(t, i) for t in terms for i in python_search(t, False)}

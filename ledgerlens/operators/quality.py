"""Data-quality views of the stored ledger and registry.

These trace bad deliveries back to their files: unreadable values, reloaded
files, padded or unknown keys, late restatements and gaps in filing.  Wherever
the ledger meets the registry, the ledger is first reduced to one row per key
(and file), so the join moves per-key counts instead of ledger lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import is_missing, trim_key
from ledgerlens.functions.periods import quarter_index, quarter_label
from ledgerlens.functions.text import fold_loose, fold_loose_text, is_claims_account, CLAIMS_PHRASES
from ledgerlens.operators.ledger import TEXT_COLUMNS, by_record, dedupe_reloaded, opening_minus_closing, with_quarter, with_typed_values
from ledgerlens.operators.registry import registry_keys

REJECT_COLUMNS = ("source_file", "row_no", "stage", "reason", "raw")


def raw_line(columns=TEXT_COLUMNS):
    """The source cells joined with ';', NULL written as empty."""
    return F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def row_defects(ledger: DataFrame) -> DataFrame:
    """Typed ledger plus a ``reason`` for rows whose date or balance cannot be read.

    ``date`` when the date cell is present but unreadable; otherwise
    ``amount`` when a balance cell is present but unreadable or too large;
    otherwise NULL.
    """
    typed = with_typed_values(ledger)
    bad_date = ~is_missing("data") & F.col("_date").isNull()
    bad_amount = (~is_missing("vl_saldo_inicial") & F.col("_opening").isNull()) | (
        ~is_missing("vl_saldo_final") & F.col("_closing").isNull()
    )
    reason = F.when(bad_date, F.lit("date")).when(bad_amount, F.lit("amount"))
    return typed.withColumn("reason", reason)


def quarantine_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Stored ledger rows whose date or balances cannot be read, with the reason."""
    flagged = row_defects(ledger).filter(F.col("reason").isNotNull())
    return flagged.select("source_file", "row_no", "reason", raw_line().alias("raw"))


def padded_key_variants(ledger: DataFrame) -> DataFrame:
    """Raw forms of registration numbers that trim to the same key."""
    per_raw = (
        ledger.filter(F.col("reg_ans").isNotNull())
        .groupBy(trim_key("reg_ans").alias("_k"), F.col("reg_ans").alias("raw_reg_ans"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # One row per raw form: a key's partition is as small as its spellings.
    forms = F.count(F.lit(1)).over(Window.partitionBy("_k"))
    return (
        per_raw.withColumn("_forms", forms)
        .filter(F.col("_forms") >= 2)
        .select(F.col("_k").alias("reg_ans"), "raw_reg_ans", "lines")
    )


def repeated_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Lines that occur more than once inside the same file.

    Candidates are found first by (file, 64-bit hash of the six cells), which
    shuffles a file name and two numbers per line instead of its text; only
    lines of candidate groups are then grouped by their exact cells (NULL
    equal to NULL).  A hash collision only adds a candidate that the exact
    grouping separates again, so the result is exact.
    """
    hashed = ledger.withColumn("_h", F.xxhash64(*TEXT_COLUMNS))
    candidates = (
        hashed.groupBy("source_file", "_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).drop("_n")
    )
    rows = hashed.join(candidates, ["source_file", "_h"], "left_semi")
    cells = ["source_file", *TEXT_COLUMNS]
    per_row_no = rows.groupBy(*cells, "row_no").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_row_no.groupBy(*cells).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("row_numbers"))
    return grouped.filter(F.col("copies") >= 2)


def file_quarter(source_file):
    """(year, quarter) of a statement file, from the '<q>T<yyyy>' member name."""
    pattern = r"^[^/]*/([1-4])T([0-9]{4})"
    q = F.regexp_extract(source_file, pattern, 1)
    y = F.regexp_extract(source_file, pattern, 2)
    return (
        F.when(y != "", y.cast("int")),
        F.when(q != "", q.cast("int")),
    )


def late_statement_rows(ledger: DataFrame) -> DataFrame:
    """Lines dated in an earlier quarter than the file that delivered them."""
    typed = with_quarter(with_typed_values(ledger).filter(F.col("_date").isNotNull()))
    fy, fq = file_quarter(F.col("source_file"))
    typed = typed.withColumns({"file_year": fy, "file_quarter": fq})
    late_by = quarter_index(F.col("file_year"), F.col("file_quarter")) - F.col("_qidx")
    late = typed.withColumn("quarters_late", late_by.cast("int")).filter(F.col("quarters_late") >= 1)
    late = dedupe_reloaded(late)
    return late.select(
        "source_file",
        "row_no",
        "reg_ans",
        F.col("_date").alias("statement_date"),
        "file_year",
        "file_quarter",
        "quarters_late",
    )


def latest_statements(typed: DataFrame) -> DataFrame:
    """The rows of a typed ledger without balances that a later quarter's files state anew.

    A statement is all rows of one insurer, account and date; those from files
    of its latest quarter stay.  Rows that lack one of the three, or whose file
    names no quarter, stay as well and replace nothing.  They get groups of
    their own, so that no task gets all of them.
    """
    year, quarter = file_quarter(F.col("source_file"))
    keys = ["reg_ans", "cd_conta_contabil", "data"]
    filed = F.when(F.expr(" and ".join(f"{k} is not null" for k in keys)), quarter_index(year, quarter))
    alone = F.when(F.col("_filed").isNull(), F.xxhash64("source_file", "row_no"))
    latest = F.max("_filed").over(Window.partitionBy(*keys, alone))
    rows = dedupe_reloaded(typed).withColumn("_filed", filed).withColumn("_latest", latest)
    return rows.where("_latest is null or _filed = _latest").select(*typed.columns)


def ledger_file_quality(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Per source file: lines and counts of each kind of defect.

    One scan and one large shuffle: rows are first reduced to one row per
    (file, record number) -- copies of a record are identical, so they share
    their key and their defects -- then to one row per (file, key), which is
    joined with the registry keys and summed per file.
    """
    typed = with_typed_values(ledger)
    bad_date = ~is_missing("data") & F.col("_date").isNull()
    missing_amount = is_missing("vl_saldo_inicial") | is_missing("vl_saldo_final")
    bad_amount = (~is_missing("vl_saldo_inicial") & F.col("_opening").isNull()) | (
        ~is_missing("vl_saldo_final") & F.col("_closing").isNull()
    )
    padded = F.coalesce(F.col("reg_ans") != F.col("_key"), F.lit(False))
    flags = {
        "bad_date": bad_date,
        "missing_date": is_missing("data"),
        "bad_amount": bad_amount,
        "missing_amount": missing_amount,
        "padded_key": padded,
    }

    flagged = typed.select("source_file", "row_no", "_key", *[F.when(c, 1).otherwise(0).alias(name) for name, c in flags.items()])
    per_record = by_record(flagged).groupBy("source_file", "row_no", "_key").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(name).alias(name) for name in flags]
    )
    per_key = per_record.groupBy("source_file", "_key").agg(
        F.sum("_n").alias("_lines"),
        F.count(F.lit(1)).alias("_records"),
        *[F.sum(name).alias(name) for name in flags],
    )
    keys = registry_keys(registry)
    known = per_key.join(keys, per_key["_key"] == keys["_rkey"], "left")
    unknown = F.col("_key").isNotNull() & F.col("_rkey").isNull()
    out = known.groupBy("source_file").agg(
        F.sum("_lines").alias("lines"),
        (F.sum("_lines") - F.sum("_records")).alias("reloaded"),
        *[F.sum(name).cast("long").alias(name) for name in flags],
        F.sum(F.when(unknown, F.col("_lines")).otherwise(0)).cast("long").alias("unknown_key"),
    )
    return out.select(
        "source_file",
        F.col("lines").cast("long"),
        F.col("reloaded").cast("long"),
        "bad_date",
        "missing_date",
        "bad_amount",
        "missing_amount",
        "padded_key",
        "unknown_key",
    )


def unmatched_ledger_keys(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Ledger keys that no registry row has, with their line and file counts."""
    per_file = (
        ledger.select(trim_key("reg_ans").alias("_key"), "source_file")
        .filter(F.col("_key").isNotNull() & (F.col("_key") != ""))
        .groupBy("_key", "source_file")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    unmatched = per_file.join(registry_keys(registry), per_file["_key"] == F.col("_rkey"), "left_anti")
    return unmatched.groupBy(F.col("_key").alias("reg_ans")).agg(
        F.sum("_n").alias("lines"), F.count("source_file").alias("files")
    )


def filing_coverage(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarters each registered insurer filed, its first and last, and the gaps."""
    filed = (
        with_quarter(with_typed_values(ledger).filter(F.col("_date").isNotNull()))
        .select("_key", "_qidx")
        .distinct()
    )
    per_key = filed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_filed"), F.min("_qidx").alias("_first"), F.max("_qidx").alias("_last")
    )
    keys = registry_keys(registry)
    joined = keys.join(per_key, keys["_rkey"] == per_key["_key"], "left")

    def label(idx):
        return F.when(idx.isNotNull(), quarter_label(F.floor(idx / 4).cast("int"), (idx % 4 + 1).cast("int")))

    filed_count = F.coalesce(F.col("_filed"), F.lit(0))
    missing = F.when(F.col("_filed").isNull(), F.lit(0)).otherwise(F.col("_last") - F.col("_first") + 1 - F.col("_filed"))
    return joined.select(
        F.col("_rkey").alias("registro_ans"),
        filed_count.cast("int").alias("quarters_filed"),
        label(F.col("_first")).alias("first_quarter"),
        label(F.col("_last")).alias("last_quarter"),
        missing.cast("int").alias("missing"),
    )


def insurers_without_filings(ledger: DataFrame, registry: DataFrame, start, end) -> DataFrame:
    """Registered keys with no readable-dated ledger line in [start, end)."""
    from ledgerlens.functions.periods import Period

    period = Period(start, end)
    filed = with_typed_values(period.prune(ledger)).filter(period.contains("_date")).select("_key").distinct()
    ids = registry.groupBy(trim_key("registro_ans").alias("registro_ans")).agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    )
    return ids.join(filed, ids["registro_ans"] == filed["_key"], "left_anti")


def balance_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Accounts whose closing total differs from the next quarter's opening total."""
    rows = with_quarter(with_typed_values(dedupe_reloaded(ledger)).filter(F.col("_date").isNotNull()))
    totals = rows.groupBy(F.col("_key").alias("reg_ans"), "cd_conta_contabil", "year", "quarter", "_qidx").agg(
        F.sum("_closing").alias("closing"), F.sum("_opening").alias("opening")
    )
    quarters = Window.partitionBy("reg_ans", "cd_conta_contabil").orderBy("_qidx")
    joined = totals.withColumns(
        {"next_opening": F.lead("opening").over(quarters), "_next": F.lead("_qidx").over(quarters)}
    ).filter(
        (F.col("_next") == F.col("_qidx") + 1)
        & F.col("reg_ans").isNotNull() & F.col("cd_conta_contabil").isNotNull()
    )
    breaks = joined.filter(
        F.col("closing").isNotNull() & F.col("next_opening").isNotNull() & (F.col("closing") != F.col("next_opening"))
    )
    return breaks.select(
        "reg_ans",
        "cd_conta_contabil",
        "year",
        "quarter",
        F.col("closing").cast("decimal(38,2)").alias("closing"),
        F.col("next_opening").cast("decimal(38,2)").alias("next_opening"),
        (F.col("next_opening") - F.col("closing")).cast("decimal(38,2)").alias("difference"),
    )


def claims_accounts_catalog(ledger: DataFrame) -> DataFrame:
    """Distinct account code and description pairs, marked claims or near miss."""
    pairs = ledger.groupBy("cd_conta_contabil", "descricao").agg(F.count(F.lit(1)).alias("lines"))
    exact = F.coalesce(is_claims_account("descricao"), F.lit(False))
    folded = fold_loose("descricao")
    loose = F.lit(True)
    for phrase in CLAIMS_PHRASES:
        loose = loose & folded.contains(fold_loose_text(phrase))
    near = ~exact & F.coalesce(loose, F.lit(False))
    return pairs.select("cd_conta_contabil", "descricao", "lines", exact.alias("is_claims"), near.alias("near_miss"))


def claims_by_state(ledger: DataFrame, registry: DataFrame, start, end) -> DataFrame:
    """Claims of a period summed by the insurers' registered state (uf)."""
    from ledgerlens.functions.periods import Period
    from ledgerlens.operators.registry import join_registry

    period = Period(start, end)
    claims = period.prune(ledger).filter(is_claims_account("descricao"))
    rows = with_typed_values(claims).filter(period.contains("_date"))
    per_key = rows.groupBy("_key").agg(F.sum(opening_minus_closing()).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    paired = join_registry(per_key, registry, ["uf"])
    return paired.groupBy("uf").agg(
        F.sum("_sum").cast("double").alias("claims"),
        F.count_distinct("_key").alias("insurers"),
        F.sum("_n").cast("long").alias("lines"),
    )


def landed_duplicates(landed: DataFrame) -> DataFrame:
    """File names recorded as landed more than once."""
    grouped = landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("times"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return grouped.filter(F.col("times") >= 2)


def loaded_archives(ledger: DataFrame) -> DataFrame:
    """One row per archive the ledger holds lines from, with what it holds.

    archive is the part of source_file before '/'.  lines counts rows,
    records distinct (file, record number) pairs, so lines minus records is
    what reloading added.  Dates are read as the rankings read them.
    """
    typed = with_typed_values(ledger).withColumn("archive", F.substring_index("source_file", "/", 1))
    per_record = by_record(typed.select("archive", "source_file", "row_no", "_date", "_key")).groupBy("archive", "source_file", "row_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_date").alias("_first"),
        F.max("_date").alias("_last"),
        F.first("_key", ignorenulls=True).alias("_key"),
    )
    return per_record.groupBy("archive").agg(
        F.count_distinct("source_file").alias("members"),
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("records"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.count_distinct("_key").alias("insurers"),
    )

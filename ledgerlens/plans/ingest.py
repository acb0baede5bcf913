"""Loading delivered statement archives and registry batches.

The ledger load appends accepted rows to a loaded-ledger table (one folder
per run, read back as one table with merged schemas, so a new header simply
adds a column) and writes rejected files and rows to a rejects table.
Archives whose name already appears in the ledger are skipped, so running a
load twice adds nothing.

The registry load reads batch files in path order, cleans their fields and
upserts them into the registry on the trimmed registration number, writing
the whole upserted registry as a new table version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest, upsert
from ledgerlens.plans.manifest import loaded_archive, update_manifest
from ledgerlens.session import new_work_dir
from ledgerlens.sources.delimited import DELIMITER, LATIN1, UTF8
from ledgerlens.sources.sinks import REJECTS_SCHEMA, append_new_rows, as_rejects, replace_table, write_table
from ledgerlens.sources.tables import (
    LEDGER_ARCHIVES,
    REGISTRY_FILES,
    ledger,
    read_committed_runs,
    read_if_exists,
    read_table,
    registry,
)

REGISTRY_SUFFIX = ".csv"


def archive_file_name(path_col):
    return F.substring_index(path_col, "/", -1)


def _member_source(path_col, member_col):
    return F.concat(archive_file_name(path_col), F.lit("/"), member_col)


# Listing and decoding ------------------------------------------------------


def archive_inventory_of(archives: DataFrame) -> DataFrame:
    inv = ingest.inventory(archives)
    return inv.select("path", "member", "bytes", "encoding", "status")


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered archive and member with size, encoding and load status."""
    return archive_inventory_of(read_table(spark, folder, LEDGER_ARCHIVES))


def unzip_members(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable CSV members of the delivered archives, or an error row per unreadable archive."""
    from ledgerlens.sources.delimited import MEMBER_SCHEMA, member_batches

    archives = read_table(spark, folder, LEDGER_ARCHIVES).select("path", "content")
    return archives.mapInArrow(member_batches, MEMBER_SCHEMA)


def decode_text(content_col):
    """(encoding, text) of member bytes: UTF-8 when all valid, else Latin-1; one BOM dropped."""
    valid = F.is_valid_utf8(content_col.cast("string"))
    encoding = F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1))
    text = F.when(valid, F.decode(content_col, "UTF-8")).otherwise(F.decode(content_col, "ISO-8859-1"))
    return encoding, F.regexp_replace(text, "^﻿", "")


def decode_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each loadable member's text, decoded with the encoding chosen for the whole member."""
    members = unzip_members(spark, folder).filter(F.col("content").isNotNull())
    encoding, text = decode_text(F.col("content"))
    return members.select("archive", "member", encoding.alias("encoding"), text.alias("text"))


def read_ledger_members(spark: SparkSession, folder: str) -> DataFrame:
    """Text rows of every loadable ledger member, aligned by header name."""
    archives = read_table(spark, folder, LEDGER_ARCHIVES)
    inv = ingest.inventory(archives).persist()
    columns = ingest.output_columns(inv, ingest.LEDGER_COLUMNS)
    inv.unpersist()
    return ingest.text_rows(ingest.records(archives, columns), columns)


def ledger_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each loadable member's header differs from the canonical ledger columns."""
    inv = ingest.inventory(read_table(spark, folder, LEDGER_ARCHIVES))
    members = inv.filter((F.col("status") == "load") & F.col("names").isNotNull())
    canonical = F.array(*[F.lit(c) for c in ingest.LEDGER_COLUMNS])
    names = F.col("names")
    present = F.array_distinct(F.filter(names, lambda n: F.array_contains(canonical, n)))
    positions = F.transform(present, lambda n: F.array_position(canonical, n))
    return members.select(
        _member_source(F.col("path"), F.col("member")).alias("source_file"),
        "encoding",
        names.alias("header"),
        F.array_sort(F.array_except(canonical, names)).alias("missing"),
        F.array_sort(F.array_distinct(F.filter(names, lambda n: ~F.array_contains(canonical, n)))).alias("extra"),
        (positions != F.array_sort(positions)).alias("reordered"),
    )


# Ledger load -----------------------------------------------------------------


def loaded_archive_names(*ledgers: DataFrame | None) -> DataFrame:
    """Distinct archive names (the part of source_file before '/') that the ledgers hold rows of."""
    names = [df.select(loaded_archive().alias("_archive")) for df in ledgers if df is not None]
    return reduce(DataFrame.union, names).distinct()


def spread_archives(archives: DataFrame) -> DataFrame:
    """Give every core some archives to parse when the listing comes in fewer splits than cores.

    Parsing is CPU-bound and archives are compressed, so moving them is
    cheap next to leaving cores idle; a listing already split at least
    once per core is left where it is.
    """
    spark = archives.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if archives.rdd.getNumPartitions() >= cores:
        return archives
    return archives.repartition(cores, "path")


def new_archives(archives: DataFrame, loaded_names: DataFrame) -> DataFrame:
    """Archives with a '.zip' path whose file name is not among the ``_archive`` names loaded.

    A table of names that Spark can broadcast leaves the archives' contents where they are.
    """
    zips = archives.filter(F.col("path").endswith(".zip"))
    return zips.join(loaded_names, archive_file_name(F.col("path")) == F.col("_archive"), "left_anti")


def ledger_file_rejects(inv: DataFrame) -> DataFrame:
    """Whole files a ledger load sets aside: unreadable archives and members with repeated headers."""
    corrupt = inv.filter(F.col("status") == "corrupt").select(
        F.when(F.col("member").isNull(), F.col("path"))
        .otherwise(F.concat_ws("/", "path", "member"))
        .alias("source_file"),
        F.lit("corrupt").alias("reason"),
    )
    header = inv.filter((F.col("status") == "load") & F.col("names").isNotNull() & ingest.header_collides()).select(
        F.concat_ws("/", "path", "member").alias("source_file"), F.lit("header").alias("reason")
    )
    return corrupt.unionByName(header).withColumn("target", F.lit("ledger"))


@dataclass
class LedgerLoad:
    """Outcome of one ledger load: the run's accepted rows and where things were written."""

    accepted: DataFrame
    rejects: DataFrame
    inventory: DataFrame
    records: DataFrame
    loaded_path: str
    rejects_path: str


def append_new_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejects not recorded yet, so a repeated load does not repeat them."""
    # A load reports each file and record once, so only earlier loads' rejects need excluding.
    append_new_rows(rejects, path, key=["source_file", "row_no", "stage", "reason"], keep_repeats=True)


@dataclass
class ParsedArchives:
    """Members and typed records of statement archives; both are kept until released."""

    inventory: DataFrame
    columns: list[str]
    typed: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return ingest.accepted_ledger(self.typed, self.columns)

    @property
    def rejects(self) -> DataFrame:
        rows = as_rejects(ingest.rejected_rows(self.typed), "row")
        return as_rejects(ledger_file_rejects(self.inventory), "file").unionByName(rows)


def parse_archives(archives: DataFrame, delimiter: str = DELIMITER) -> ParsedArchives:
    """Read statement archives by the rules of a load."""
    # Archives are read from their source twice: for the member inventory, and for the records.
    archives = spread_archives(archives)
    inv = ingest.inventory(archives, delimiter=delimiter).persist(StorageLevel.MEMORY_AND_DISK)
    columns = ingest.output_columns(inv, ingest.LEDGER_COLUMNS)
    recs = ingest.records(archives, columns, delimiter=delimiter, inv=inv)
    # Parsed once, written twice (accepted rows and rejects): kept in memory,
    # spilling to local disk; lost blocks are parsed again from the archives.
    return ParsedArchives(inv, columns, ingest.typed_ledger_rows(recs, columns).persist(StorageLevel.MEMORY_AND_DISK))


def run_ledger_load(
    spark: SparkSession,
    archives: DataFrame,
    stored_ledger: DataFrame,
    loaded_path: str,
    rejects_path: str,
    run_id: str | None = None,
    delimiter: str = DELIMITER,
) -> LedgerLoad:
    """Load the archives not yet in the ledger; append accepted rows and rejects.

    ``loaded_path`` is a table folder holding one sub-folder per run; it is
    read with merged schemas, so a run with a new header adds a column.
    A given ``run_id`` names the run folder, so running the same load again
    under the same id replaces its own rows instead of adding to them.

    The manifest beside ``loaded_path`` tells which archives to skip.  It is
    made from ``stored_ledger`` by the first load; later ones do not read
    the ledger.
    """
    manifest = update_manifest(spark, stored_ledger, loaded_path)
    known = manifest if run_id is None else manifest.filter(~F.col("run").eqNullSafe(F.lit(run_id)))
    parsed = parse_archives(new_archives(archives, known.select(F.col("archive").alias("_archive"))), delimiter)
    inv, typed, accepted = parsed.inventory, parsed.typed, parsed.accepted

    run_path = f"{loaded_path.rstrip('/')}/load_run={run_id or "r" + uuid.uuid4().hex[:16]}"
    partitioned = accepted.withColumns({"statement_year": F.year("data"), "statement_quarter": F.quarter("data")})
    write_table(partitioned, run_path, partition_by=["statement_year", "statement_quarter"])

    append_new_rejects(parsed.rejects, rejects_path)

    counts = typed.groupBy("source_file", "archive", "member").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("long").alias("accepted"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("rejected"),
    )
    # One row per member: keep it and release the parsed records.
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    counts.count()
    typed.unpersist()
    return LedgerLoad(
        accepted=spark.read.schema(partitioned.schema).parquet(run_path).drop("statement_year", "statement_quarter"),
        rejects=read_if_exists(spark, rejects_path) or spark.createDataFrame([], REJECTS_SCHEMA),
        inventory=inv,
        records=counts,
        loaded_path=loaded_path,
        rejects_path=rejects_path,
    )


def read_loaded_ledger(spark: SparkSession, loaded_path: str, keep_partitions: bool = False) -> DataFrame | None:
    """Every row the committed ledger loads appended, all runs, columns merged.

    The table is partitioned by run, statement year and quarter; with
    ``keep_partitions`` their quarter stays, as the columns year and quarter, so period filters
    prune the scan.
    """
    df = read_committed_runs(spark, loaded_path)
    if df is None:
        return None
    df = df.drop("load_run")
    if not keep_partitions:
        return df.drop("statement_year", "statement_quarter")
    return df.withColumnsRenamed({"statement_year": "year", "statement_quarter": "quarter"})


def load_ledger(spark: SparkSession, folder: str, loaded_path: str | None = None,
                rejects_path: str | None = None) -> DataFrame:
    """Load new statement archives as typed rows; return this run's accepted rows."""
    work = new_work_dir(spark, "load-ledger")
    result = run_ledger_load(
        spark,
        read_table(spark, folder, LEDGER_ARCHIVES),
        ledger(spark, folder),
        loaded_path or f"{work}/ledger_loaded",
        rejects_path or f"{work}/rejects",
    )
    return result.accepted


def ledger_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded member: records read, accepted and rejected, and the encoding."""
    work = new_work_dir(spark, "reconcile")
    result = run_ledger_load(
        spark, read_table(spark, folder, LEDGER_ARCHIVES), ledger(spark, folder),
        f"{work}/ledger_loaded", f"{work}/rejects",
    )
    enc = result.inventory.select(F.col("path").alias("archive"), "member", "encoding")
    out = result.records.join(enc, ["archive", "member"], "left")
    return out.select("source_file", "records", "accepted", "rejected", "encoding")


def quarantine_files(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Delivered files a load sets aside whole, with the reason; appended to the rejects table."""
    archives = read_table(spark, folder, LEDGER_ARCHIVES)
    readable_loaded = loaded_archive_names(ledger(spark, folder))
    inv = ingest.inventory(archives).withColumn("_archive", archive_file_name(F.col("path")))
    # An unreadable archive is listed even if its name was loaded before.
    unreadable = (F.col("status") == "corrupt") & F.col("member").isNull()
    fresh = inv.filter(~unreadable).join(readable_loaded, "_archive", "left_anti")
    ledger_side = ledger_file_rejects(inv.filter(unreadable).unionByName(fresh))
    registry_side = registry_file_rejects(ingest.inventory(read_table(spark, folder, REGISTRY_FILES), REGISTRY_SUFFIX))
    out = ledger_side.unionByName(registry_side).select("source_file", "target", "reason")
    path = rejects_path or f"{new_work_dir(spark, 'rejects')}/rejects"
    append_new_rejects(as_rejects(out, "file"), path)
    return out


# Registry load ---------------------------------------------------------------


def registry_file_rejects(inv: DataFrame) -> DataFrame:
    """Registry files set aside whole: no header record, or repeated header names."""
    files = inv.filter(F.col("status") == "load")
    reason = F.when(F.col("names").isNull(), F.lit("empty")).when(ingest.header_collides(), F.lit("header"))
    out = files.select(F.col("path").alias("source_file"), reason.alias("reason")).filter(F.col("reason").isNotNull())
    return out.withColumn("target", F.lit("registry"))


@dataclass
class RegistryBatch:
    rows: DataFrame
    columns: list[str]
    rejects: DataFrame
    inventory: DataFrame
    records: DataFrame


def read_registry_batch(files: DataFrame, delimiter: str = DELIMITER) -> RegistryBatch:
    """Cleaned records of registry batch files with the header names each file supplied."""
    inv = ingest.inventory(files, REGISTRY_SUFFIX, delimiter).persist(StorageLevel.MEMORY_AND_DISK)
    columns = ingest.output_columns(inv, ingest.REGISTRY_FILE_COLUMNS)
    recs = ingest.records(files, columns, REGISTRY_SUFFIX, delimiter)
    supplied = ingest.loadable(inv).select(
        F.col("path").alias("source_file"), F.array_sort(F.array_distinct("names")).alias("supplied")
    )
    rows = ingest.clean_registry_rows(recs, columns).join(supplied, "source_file")
    row_rejects = as_rejects(ingest.registry_rejects(recs, columns), "row")
    file_rejects = as_rejects(registry_file_rejects(inv), "file")
    return RegistryBatch(rows, columns, file_rejects.unionByName(row_rejects), inv, recs)


def read_registry_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned registry batch records with the columns their file supplied."""
    batch = read_registry_batch(read_table(spark, folder, REGISTRY_FILES))
    return batch.rows.select("source_file", "row_no", *map(ingest.quoted, batch.columns), "supplied")


def registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored registry values each incoming record would change."""
    batch = read_registry_batch(read_table(spark, folder, REGISTRY_FILES))
    return upsert.registry_changes(registry(spark, folder), batch.rows, batch.columns)


def run_registry_load(spark: SparkSession, files: DataFrame, stored: DataFrame, out_path: str,
                      rejects_path: str, delimiter: str = DELIMITER) -> DataFrame:
    """Upsert the batch files into the registry, write it to ``out_path`` and return it."""
    batch = read_registry_batch(files, delimiter)
    # The tokenised delivery feeds the upsert's branches and the rejects;
    # tokenise it once.  It is the size of the delivered batch.
    records = batch.records.persist(StorageLevel.MEMORY_AND_DISK)
    rows = batch.rows.persist(StorageLevel.MEMORY_AND_DISK)
    merged, joined = upsert.upsert_plan(stored, rows, batch.columns, keep_join=True)
    current = replace_table(merged, out_path)
    joined.unpersist()
    append_new_rejects(batch.rejects, rejects_path)
    rows.unpersist()
    records.unpersist()
    batch.inventory.unpersist()
    return current


def load_registry(spark: SparkSession, folder: str, out_path: str | None = None,
                  rejects_path: str | None = None) -> DataFrame:
    """The registry after applying every registry batch file as upserts."""
    work = new_work_dir(spark, "load-registry")
    return run_registry_load(
        spark,
        read_table(spark, folder, REGISTRY_FILES),
        registry(spark, folder),
        out_path or f"{work}/insurers",
        rejects_path or f"{work}/rejects",
    )


# Refresh -----------------------------------------------------------------------

REFRESH_AS_OF = "2025-07-15"


def refreshed_ledger(stored_ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored text rows and newly loaded typed rows in one typed layout."""
    from ledgerlens.operators.ledger import with_typed_values

    def typed(df: DataFrame) -> DataFrame:
        t = with_typed_values(df)
        return t.select(
            "reg_ans",
            "descricao",
            F.col("_date").alias("data"),
            F.col("_opening").alias("vl_saldo_inicial"),
            F.col("_closing").alias("vl_saldo_final"),
        )

    return typed(stored_ledger).unionByName(typed(accepted))


def quarterly_refresh(spark: SparkSession, folder: str, as_of: str = REFRESH_AS_OF, k: int = 10,
                      work_dir: str | None = None) -> DataFrame:
    """Load new archives and registry batches, then rank claims for the quarter just closed."""
    from functools import partial

    from ledgerlens.functions.periods import previous_quarter
    from ledgerlens.operators.insurer_ranking import CLAIMS, rank_insurers

    work = work_dir or new_work_dir(spark, "refresh")
    stored = ledger(spark, folder)
    loaded = run_ledger_load(
        spark, read_table(spark, folder, LEDGER_ARCHIVES), stored, f"{work}/ledger_loaded", f"{work}/rejects"
    )
    current_registry = run_registry_load(
        spark, read_table(spark, folder, REGISTRY_FILES), registry(spark, folder), f"{work}/insurers",
        f"{work}/rejects",
    )
    # All that loads have added here, so that running the refresh again ranks the same ledger.
    everything = read_loaded_ledger(spark, loaded.loaded_path)
    ranking = rank_insurers(
        refreshed_ledger(stored, loaded.accepted if everything is None else everything),
        current_registry,
        partial(previous_quarter, as_of=as_of),
        CLAIMS,
        k,
    )
    ranking.write.mode("overwrite").parquet(f"{work}/ranking")
    return spark.read.parquet(f"{work}/ranking")


# Loads from landing folders ------------------------------------------------------


def load_ledger_folder(spark: SparkSession, landing: str, ledger_path: str, loaded_path: str, rejects_path: str,
                       delimiter: str = DELIMITER) -> DataFrame:
    """Load the ``.zip`` archives lying directly in ``landing``; return this run's accepted rows.

    ``ledger_path`` is the stored text ledger (it may not exist yet).  A
    landing folder without archives, or a missing one, loads nothing.
    """
    from ledgerlens.sources.files import scan_folder
    from ledgerlens.sources.sinks import create_text_table

    stored = create_text_table(spark, ledger_path, [*ingest.LEDGER_COLUMNS, "source_file"], {"row_no": "long"})
    archives = scan_folder(spark, landing, ".zip")
    result = run_ledger_load(spark, archives, stored, loaded_path, rejects_path, delimiter=delimiter)
    return result.accepted


def load_registry_folder(spark: SparkSession, landing: str, registry_path: str, out_path: str, rejects_path: str,
                         delimiter: str = DELIMITER) -> DataFrame:
    """Upsert the ``.csv`` batches lying directly in ``landing`` into the registry at ``registry_path``.

    A registry that does not exist yet starts empty, one text column per
    registry column plus the generated id.
    """
    from ledgerlens.sources.files import scan_folder
    from ledgerlens.sources.sinks import create_text_table

    stored = create_text_table(spark, registry_path, list(ingest.REGISTRY_FILE_COLUMNS), {"id": "long"})
    files = scan_folder(spark, landing, REGISTRY_SUFFIX)
    return run_registry_load(spark, files, stored, out_path, rejects_path, delimiter)

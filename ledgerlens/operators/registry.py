"""Registry operators: trimmed-key joins, current rows and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import trim_key

REGISTRY_COLUMNS = (
    "id",
    "registro_ans",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_de_comercializacao",
    "data_registro_ans",
)


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct trimmed registration numbers of the registry (``_rkey``)."""
    return registry.select(trim_key("registro_ans").alias("_rkey")).dropna().distinct()


def join_registry(left: DataFrame, registry: DataFrame, columns: list[str], key: str = "_key") -> DataFrame:
    """Left outer join on trimmed registration numbers.

    ``left[key]`` must already be trimmed.  Every registry row whose trimmed
    ``registro_ans`` equals the key pairs with the row, so duplicate registry
    rows multiply it; a NULL key or an unknown one gives one row with NULL
    registry columns.  The join strategy is left to Spark: the registry side
    is broadcast when its measured size is under the broadcast threshold,
    and shuffled otherwise.
    """
    right = registry.select(trim_key("registro_ans").alias("_rkey"), *columns)
    joined = left.join(right, left[key] == right["_rkey"], "left")
    return joined.drop("_rkey")


def join_ledger_registry(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Every ledger row with id, cnpj, razao_social and nome_fantasia attached."""
    keyed = ledger.withColumn("_key", trim_key("reg_ans"))
    out = join_registry(keyed, registry, ["id", "cnpj", "razao_social", "nome_fantasia"])
    return out.drop("_key")


def registry_current(registry: DataFrame) -> DataFrame:
    """One row per trimmed registration number: the row with the largest id."""
    keyed = registry.withColumn("registro_ans", trim_key("registro_ans"))
    row = F.struct(*[F.col(c) for c in registry.columns])
    latest = keyed.groupBy(F.col("registro_ans").alias("_k")).agg(F.max_by(row, F.col("id")).alias("_row"))
    return latest.select("_row.*")


def duplicate_registry_keys(registry: DataFrame) -> DataFrame:
    """Trimmed registration numbers held by two or more registry rows."""
    grouped = registry.groupBy(trim_key("registro_ans").alias("registro_ans")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count_distinct("cnpj").alias("distinct_cnpj"),
        F.count_distinct("razao_social").alias("distinct_names"),
    )
    return grouped.filter(F.col("copies") >= 2)



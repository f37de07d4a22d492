"""Access to the source tables of a landing folder.

A landing folder holds one Parquet dataset per source table, named ``<table>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables, grouped by the system they come from.
REGISTRY = ("fornecedor", "pessoa", "vinculo_servico_publico", "ocorrencia", "comprovante")
WAREHOUSE = ("contrato", "termo_aditivo", "item_fornecedor")
BIDDING = ("proposta_item", "recurso")
LANDED = ("receita_linha", "sancao_ceis", "pages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).pessoa`` reads ``<folder>/pessoa.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

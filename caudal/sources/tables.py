"""Reading stored tables: tickets and the logs around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caudal.functions.exprs import MICROS_PER_DAY

# Ticket columns in their stored order.
TICKET_COLUMNS = [
    "id", "ss", "os_numero", "tipo", "especificacao", "servico", "unidade_os", "matricula", "setor",
    "bairro", "logradouro", "cep", "data_encerramento", "observacao", "situacao",
    "data_ultima_tramitacao", "mes", "localidade", "created_at",
]

# Day of load in UTC, by which stored ticket tables are cut into folders.
LOAD_DAY = "dia_carga"

# Number of the 30-day period of closing, by which tables bucketed by account split large accounts.
ACCOUNT_SLICE = "periodo"

TICKET_TYPES = {
    **{c: "string" for c in TICKET_COLUMNS},
    "data_encerramento": "timestamp",
    "data_ultima_tramitacao": "timestamp",
    "created_at": "timestamp",
}

# Columns that older ticket files lack.
LATER_TICKET_COLUMNS = ["os_numero", "logradouro", "servico"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read a Parquet path or a catalog table, with optional projection and filter.

    Both reach the scan: Catalyst pushes the filter into the Parquet reader and prunes columns.
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever stored there. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread(df: DataFrame) -> DataFrame:
    """Deal a table to as many partitions as the setting ``spark.caudal.scan.partitions`` says, before
    heavy per-row work. Without it the scan stays as planned, which suits tables of many files; a small
    table in one row group would be read and worked on by a single task."""
    partitions = df.sparkSession.conf.get("spark.caudal.scan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def load(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None, spread_rows: bool = False
) -> DataFrame:
    """Read table ``name`` from the folder ``root``; with ``spread_rows``, as ``spread`` says (worth it
    before heavy per-row work such as text tagging, not before a cheap aggregation)."""
    df = read_table(spark, table_path(root, name), columns)
    return spread(df) if spread_rows else df


def table_state(spark: SparkSession, root: str, name: str) -> tuple:
    """Number and digest of a table's files, from their paths, sizes and times; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def store_by_account(t: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Store tickets as catalog table ``name`` in the folder ``path``, bucketed by account and 30-day period of
    closing, and return the stored table.

    Tickets of an account and period lie in one bucket, in order of closing, so gaps between an account's
    tickets are found without shuffling them. A period bounds what a large account adds to a bucket. Choose
    ``buckets`` for files of some hundred MB. An existing table of that name is an error."""
    period = F.floor(F.unix_micros("data_encerramento") / F.lit(30 * MICROS_PER_DAY)).cast("int")
    rows = t.withColumn(ACCOUNT_SLICE, period).repartition(buckets, "matricula", ACCOUNT_SLICE)
    writer = rows.write.bucketBy(buckets, "matricula", ACCOUNT_SLICE).sortBy("matricula", ACCOUNT_SLICE, "data_encerramento")
    writer.option("path", path).format("parquet").saveAsTable(name)
    return t.sparkSession.table(name)


def tickets(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "tickets")


def upgrade_tickets(*frames: DataFrame) -> DataFrame:
    """Bring ticket frames of older schemas to the current column set and order, and union them.

    Columns an older frame lacks (work order, street, service) are null in its rows; nothing else
    changes. The union is by name, so column order in the files does not matter.
    """
    aligned = []
    for df in frames:
        present = set(df.columns)
        aligned.append(
            df.select(
                *[
                    F.col(c) if c in present else F.lit(None).cast(TICKET_TYPES[c]).alias(c)
                    for c in TICKET_COLUMNS
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def read_ticket_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ticket files written under any schema version together, upgraded to the current one."""
    return upgrade_tickets(*[spark.read.parquet(p) for p in paths])

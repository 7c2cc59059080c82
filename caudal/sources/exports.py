"""Loading spreadsheet exports into the ticket table.

Export rows arrive as all-text columns (one per export header). Loading maps the 17 known headers,
cleans identifiers, postcodes, streets and services, parses the times in four accepted forms, sets
aside rows that cannot be loaded with every reason, and appends or replaces the stored table. Every
step is a column expression, so a folder of exports loads in parallel like any other scan.
"""

from __future__ import annotations

import re
import unicodedata
from datetime import datetime, timezone
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from caudal.functions.exprs import strip, ts_literal, utc_date
from caudal.sources.tables import LOAD_DAY, TICKET_COLUMNS

# Export header (plain lower case) -> ticket column.
EXPORT_COLUMNS = {
    "ss": "ss",
    "os": "os_numero",
    "tipo": "tipo",
    "especificacao": "especificacao",
    "servico": "servico",
    "unid_atual_os": "unidade_os",
    "matricula": "matricula",
    "logradouro": "logradouro",
    "cep": "cep",
    "encerramento": "data_encerramento",
    "obs_da_ss": "observacao",
    "sit_da_os": "situacao",
    "data_hora_ultima_tramitacao_da_os": "data_ultima_tramitacao",
    "localidade": "localidade",
    "nome_do_mes": "mes",
    "setor": "setor",
    "bairro": "bairro",
}
TIME_COLUMNS = ["data_encerramento", "data_ultima_tramitacao"]
REJECT_REASONS = ["bad_cep", "bad_data_encerramento", "bad_data_ultima_tramitacao"]
# Workbook serial day 25569 is 1970-01-01 (serial days count from 1899-12-30).
SERIAL_EPOCH_DAYS = 25569


def header_name(header: str) -> str:
    """Plain lower-case column name of an export header: accents removed, other characters as '_'."""
    plain = unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode("ascii").lower()
    return re.sub(r"[^a-z0-9]+", "_", plain).strip("_")


CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "inferSchema": False}


def plain_columns(df: DataFrame) -> dict[str, Column]:
    """Every column as text by its plain name; of columns with the same plain name, the first."""
    found = {}
    for c in df.columns:
        found.setdefault(header_name(c), F.col("`" + c.replace("`", "``") + "`").cast("string"))
    return found


def files_by_header(spark: SparkSession, path: str, at_once: int = 16) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``path``, grouped by their header row.

    Each file is opened for its first row only, ``at_once`` of them at a time. Files without any row are
    left out. Names with glob characters, such as square brackets, cannot be read in this way."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    files = [row["path"] for row in listed.toLocalIterator()]
    with ThreadPool(at_once) as pool:
        headers = pool.map(lambda file: tuple(spark.read.options(**CSV_OPTIONS).csv(file).columns), files)
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in sorted(zip(headers, files)):
        if header:
            groups.setdefault(header, []).append(file)
    return groups


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows of all CSV files below ``path``, each read by its own header, so columns may be missing or
    stand elsewhere from file to file; a column that a file lacks is null in its rows.

    Files with the same header are read together, so the plan grows with the number of layouts, not of
    files. ``origem`` names the folder that a row's file lies in."""
    parts = []
    for files in files_by_header(spark, path).values():
        rows = spark.read.options(**CSV_OPTIONS).csv(files)
        folder = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
        columns = {"arquivo": F.col("_metadata.file_name")} | plain_columns(rows) | {"origem": folder}
        parts.append(rows.select([c.alias(name) for name, c in columns.items()]))
    if not parts:
        return spark.createDataFrame([], "arquivo string, origem string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_exports(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Raw export rows from a folder of files, every column as text, headers in plain lower case.

    ``fmt`` is 'csv' (see ``read_csv_exports``), 'xlsx' (workbooks, first sheet) or any Spark source.
    ``arquivo`` names the source file when the files do not carry it.
    """
    if fmt == "csv":
        return read_csv_exports(spark, path)
    if fmt == "xlsx":
        from caudal.sources.workbooks import read_workbooks

        return read_workbooks(spark, path)
    df = spark.read.format(fmt).load(path)
    columns = {"arquivo": F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)} | plain_columns(df)
    return df.select([c.alias(name) for name, c in columns.items()])


SOURCES = ["origem", "arquivo"]


def sources_of(df: DataFrame) -> list[str]:
    """The columns that say where a row came from."""
    return [c for c in SOURCES if c in df.columns]


def conform_columns(df: DataFrame, mapping: dict[str, str] = EXPORT_COLUMNS) -> DataFrame:
    """Rename the known export headers to ticket columns, drop the rest, add missing ones as null.

    ``arquivo`` and, if there is one, ``origem`` are kept so the load can tag each row with its source.
    """
    present = set(df.columns)
    cols = [F.col("arquivo")] if "arquivo" in present else [F.lit(None).cast("string").alias("arquivo")]
    cols += [F.col(c) for c in sources_of(df) if c != "arquivo"]
    for source, target in mapping.items():
        cols.append((F.col(source) if source in present else F.lit(None).cast("string")).alias(target))
    return df.select(*cols)


def _blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def clean_identifier(c: Column) -> Column:
    """Stripped; a trailing '.0' removed; 'nan' and empty become null."""
    v = F.regexp_replace(strip(c), r"\.0$", "")
    return F.when(~v.isin("", "nan"), v)


def clean_postcode(c: Column) -> Column:
    """'.0' and hyphens removed, digits kept with their leading zeros; other text is kept for rejection."""
    v = F.regexp_replace(F.regexp_replace(strip(c), r"\.0$", ""), "-", "")
    return F.when(v != F.lit(""), v)


def clean_street(c: Column) -> Column:
    """Stripped and upper case; 'NAN', 'NONE' and empty become null."""
    v = F.upper(strip(c))
    return F.when(~v.isin("", "NAN", "NONE"), v)


def clean_service(c: Column) -> Column:
    """Stripped; 'nan' and 'None' become null; an empty result stays empty."""
    v = strip(c)
    return F.when(~v.isin("nan", "None"), v)


def clean_tickets(df: DataFrame) -> DataFrame:
    """Empty cells become null, then identifiers, postcode, street and service are cleaned."""
    out = df.withColumns({c: _blank_to_null(F.col(c)) for c in df.columns if c not in SOURCES and not c.startswith("_raw_")})
    return out.withColumns(
        {
            "ss": clean_identifier(F.col("ss")),
            "os_numero": clean_identifier(F.col("os_numero")),
            "matricula": clean_identifier(F.col("matricula")),
            "cep": clean_postcode(F.col("cep")),
            "logradouro": clean_street(F.col("logradouro")),
            "servico": clean_service(F.col("servico")),
        }
    )


def _parts(text: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, n + 1)]


def parse_time(c: Column) -> Column:
    """UTC timestamp from 'yyyy-MM-dd HH:mm:ss', 'dd/MM/yyyy HH:mm', 'dd/MM/yyyy' or workbook serial
    days (rounded to the second); null for anything else and for impossible dates such as 31/02."""
    text = strip(c)
    iso = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    dmy_hm = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
    dmy = r"^(\d{2})/(\d{2})/(\d{4})$"
    serial = r"^\d+(\.\d+)?$"
    y, mo, d, h, mi, s = _parts(text, iso, 6)
    from_iso = F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), F.lit("UTC"))
    d2, mo2, y2, h2, mi2 = _parts(text, dmy_hm, 5)
    from_dmy_hm = F.try_make_timestamp(y2, mo2, d2, h2, mi2, F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    d3, mo3, y3 = _parts(text, dmy, 3)
    from_dmy = F.try_make_timestamp(y3, mo3, d3, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    seconds = F.round((text.try_cast("decimal(24,10)") - F.lit(SERIAL_EPOCH_DAYS)) * F.lit(86400), 0).cast("long")
    from_serial = F.timestamp_seconds(seconds)
    return (
        F.when(text.rlike(iso), from_iso)
        .when(text.rlike(dmy_hm), from_dmy_hm)
        .when(text.rlike(dmy), from_dmy)
        .when(text.rlike(serial), from_serial)
    )


def parse_times(df: DataFrame, cols: list[str] = TIME_COLUMNS) -> DataFrame:
    """Parse the time columns in place."""
    return df.withColumns({c: parse_time(F.col(c)) for c in cols})


def reject_reasons() -> Column:
    """Reasons a cleaned, parsed row cannot be loaded, in a fixed order; empty when it can."""
    bad_cep = F.col("cep").isNotNull() & ~F.col("cep").rlike(r"^[0-9]+$")
    checks = [F.when(bad_cep, F.lit("bad_cep"))]
    for c in TIME_COLUMNS:
        raw = F.col(f"_raw_{c}")
        bad = raw.isNotNull() & (strip(raw) != F.lit("")) & F.col(c).isNull()
        checks.append(F.when(bad, F.lit(f"bad_{c}")))
    return F.array_compact(F.array(*checks))


RAW_KEPT = ["ss", "matricula", "cep", *TIME_COLUMNS]


def prepare_exports(raw: DataFrame) -> DataFrame:
    """Conformed, cleaned and parsed export rows with their ``reasons`` (empty when loadable).

    The raw cell text of the columns a rejection report shows is kept as ``_raw_<col>``.
    """
    conformed = conform_columns(raw)
    conformed = conformed.withColumns({f"_raw_{c}": F.col(c) for c in RAW_KEPT})
    parsed = parse_times(clean_tickets(conformed))
    return parsed.withColumn("reasons", reject_reasons())


def split_rejects(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected rows); together they are the input rows, with no row in both."""
    ok = F.size("reasons") == 0
    return prepared.where(ok), prepared.where(~ok)


def rejected_rows(prepared: DataFrame) -> DataFrame:
    """Rejected rows with the raw cell text of the checked columns and the reasons."""
    _, bad = split_rejects(prepared)
    return bad.select(*sources_of(bad), *[F.col(f"_raw_{c}").alias(c) for c in RAW_KEPT], "reasons")


def assign_ids(good: DataFrame, loaded_at: datetime) -> DataFrame:
    """Adds a stable ``id`` and the load time ``created_at``.

    The id hashes the source (folder and file), the row's content and its rank among identical rows of that file,
    so rerunning the same load gives the same ids and exact repeats stay distinct rows. Identical rows
    are few per file, so the ranking window stays small.
    """
    content = F.sha2(F.to_json(F.struct(*sources_of(good), *EXPORT_COLUMNS.values())), 256)
    w = Window.partitionBy("arquivo", "_content").orderBy("_content")
    ranked = good.withColumn("_content", content).withColumn("_rank", F.row_number().over(w))
    ident = F.sha2(F.concat_ws("|", F.col("_content"), F.col("_rank").cast("string")), 256)
    return ranked.withColumn("id", F.substring(ident, 1, 32)).withColumn("created_at", ts_literal(loaded_at)).drop(
        "_content", "_rank"
    )


def load_exports(
    raw: DataFrame, loaded_at: datetime | None = None, prepared: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(ticket rows ready to store, rejected rows) from raw export rows. The rows that ``prepare_exports`` made
    of them can be given as ``prepared``, so a caller can keep them while it stores both."""
    loaded_at = loaded_at or datetime.now(timezone.utc)
    prepared = prepare_exports(raw) if prepared is None else prepared
    good, _ = split_rejects(prepared)
    tickets = assign_ids(good, loaded_at).select(*[c for c in sources_of(good) if c != "arquivo"], *TICKET_COLUMNS)
    return tickets, rejected_rows(prepared)


def write_tickets(t: DataFrame, path: str, replace: bool = False) -> int:
    """Append (or replace) ticket rows at ``path`` and return the number of rows written.

    The table has a folder for each load day (``dia_carga``), so lookups of recent tickets open only the
    folders of their window, and Bloom filters on ``id`` and ``matricula``, so a point lookup skips the
    row groups that cannot hold its value. The count comes from an observation on the write itself.
    """
    obs = Observation("written")
    observed = t.withColumn(LOAD_DAY, utc_date("created_at")).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite" if replace else "append").partitionBy(LOAD_DAY)
    for column in ("id", "matricula"):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.option("parquet.bloom.filter.adaptive.enabled", True).parquet(path)
    return int(obs.get["rows"])


def write_rejects(rejects: DataFrame, path: str, load_id: str) -> None:
    """Append rejected rows beside the load, tagged with the load."""
    rejects.withColumn("carga", F.lit(load_id)).write.mode("append").parquet(path)


"""Readers for landed files.

Landed feeds arrive as ZIP archives, delimited text (Latin-1 or UTF-8), fixed-width text, JSON
documents, HTML exports, workbooks and report PDFs. Everything that Spark reads natively is read
natively; only the archive and document codecs run in Python, on executors, through
``mapInPandas`` in bounded batches.

A landed file is represented as a row ``(path, content)`` -- exactly what the ``binaryFile``
source yields -- so a reader works the same on files listed from storage and on payloads
produced by an upstream job.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probity.functions.text import normalize_header

LINE_SCHEMA = "path string, member string, line_no bigint, line string"

# Lines are emitted in batches of this many rows, so one large archive never builds one huge
# pandas frame in a Python worker.
LINE_BATCH = 50_000

# The same for decoded documents, whose rows may hold many cells or a page of text.
DECODED_BATCH = 10_000


def scan_files(spark: SparkSession, folder: str, name_glob: str = "*", recursive: bool = False) -> DataFrame:
    """All files of ``folder`` whose name matches ``name_glob``, as ``(path, content)`` rows."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", name_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select("path", "content")


def _zip_lines(encoding: str, first_member_only: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                data = bytes(content or b"")
                if not zipfile.is_zipfile(io.BytesIO(data)):
                    continue  # not an archive: skipped, as the landing step does
                with zipfile.ZipFile(io.BytesIO(data)) as archive:
                    members = [m for m in archive.infolist() if not m.is_dir()]
                    for info in members[:1] if first_member_only else members:
                        with archive.open(info) as fh:
                            text = io.TextIOWrapper(fh, encoding=encoding, newline="")
                            for n, line in enumerate(text, start=1):
                                out.append((path, info.filename, n, line.rstrip("\r\n")))
                                if len(out) >= LINE_BATCH:
                                    yield pd.DataFrame(out, columns=["path", "member", "line_no", "line"])
                                    out = []
        if out:
            yield pd.DataFrame(out, columns=["path", "member", "line_no", "line"])
    return expand


def zip_member_lines(files: DataFrame, encoding: str = "ISO-8859-1", first_member_only: bool = False) -> DataFrame:
    """Expand ZIP archives into ``(path, member, line_no, line)`` rows; non-ZIP input is skipped.

    Archives cannot be split, so each archive is read by one task; line numbers are 1-based
    within each member. Lines are decoded with ``encoding`` (Latin-1 by default).
    """
    return files.select("path", "content").mapInPandas(_zip_lines(encoding, first_member_only), LINE_SCHEMA)


def delimited_lines(lines: DataFrame, columns: Sequence[str], sep: str = ";", header_lines: int = 1,
                    line_col: str = "line", group_cols: Sequence[str] = ("path", "member")) -> DataFrame:
    """Parse delimited text lines (e.g. from :func:`zip_member_lines`) into text columns by position.

    The first ``header_lines`` lines of each member are headers and are dropped; quoting follows
    the CSV rules of ``from_csv``. Fields beyond ``columns`` are ignored, missing ones are null.
    """
    schema = ", ".join(f"`_c{i}` string" for i in range(len(columns)))
    parsed = F.from_csv(F.col(line_col), schema, {"sep": sep, "quote": '"', "escape": '"'})
    body = lines.where(F.col("line_no") > header_lines)
    return body.select(*group_cols, "line_no", *[parsed[f"_c{i}"].alias(c) for i, c in enumerate(columns)])


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";",
                   encoding: str = "ISO-8859-1", header: bool = True, multiline: bool = False) -> DataFrame:
    """Delimited text with a declared schema (never inferred: inference drops leading zeros).

    Spell Latin-1 as ``ISO-8859-1``. Use ``multiline`` when free-text fields hold quoted newlines.
    """
    return (spark.read.schema(schema).option("header", header).option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("multiLine", multiline).csv(path))


def archive_rejects(files: DataFrame) -> DataFrame:
    """The payloads ``(path, content)`` that :func:`zip_member_lines` gets nothing from, as ``(path, motivo)``."""
    # The record that ends an archive is followed by a comment of at most 65,535 bytes.
    ended = F.expr("contains(substring(content, -65557, 65557), X'504B0506')")
    reason = F.when(F.coalesce(F.length("content"), F.lit(0)) == 0, F.lit("vazio")).otherwise(F.lit("nao_zip"))
    return files.where(~F.coalesce(ended, F.lit(False))).select("path", reason.alias("motivo"))


def read_positional(spark: SparkSession, path: str, picks: dict[int, str], sep: str = ";",
                    encoding: str = "ISO-8859-1") -> DataFrame:
    """Pick fields by position from header-less delimited files: ``{index: name}``."""
    df = spark.read.option("header", False).option("sep", sep).option("encoding", encoding).csv(path)
    return df.select(*[F.col(f"_c{i}").alias(name) for i, name in picks.items()])


def normalized_columns(df: DataFrame) -> DataFrame:
    """Rename columns as stored: spaces to '_' and accents removed; case and hyphens kept."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def latin1_text(spark: SparkSession, path: str) -> DataFrame:
    """Latin-1 text files as ``(path, line)``; the text reader's ``encoding`` option does not
    transcode, so lines are read as bytes and decoded on the JVM."""
    raw = spark.read.format("text").option("wholetext", False).load(path)
    return raw.select(F.col("_metadata.file_path").alias("path"),
                      F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"))


def _json_items(schema: str, body_col: str, envelope: str | None, single: bool = False) -> Column:
    if single:
        return F.from_json(F.col(body_col), f"STRUCT<{envelope}: STRUCT<{schema}>>")[envelope]
    if envelope:
        return F.from_json(F.col(body_col), f"STRUCT<{envelope}: ARRAY<STRUCT<{schema}>>>")[envelope]
    return F.from_json(F.col(body_col), f"ARRAY<STRUCT<{schema}>>")


def json_records(documents: DataFrame, schema: str, body_col: str = "body", envelope: str | None = None) -> DataFrame:
    """Records of JSON documents (a top-level array, or an object with the array under ``envelope``).

    Documents that cannot be parsed give no record; :func:`json_rejects` returns them.
    """
    return documents.select(F.inline(_json_items(schema, body_col, envelope)))


def json_rejects(documents: DataFrame, schema: str, body_col: str = "body", envelope: str | None = None,
                 single: bool = False) -> DataFrame:
    """The documents that :func:`json_records` gets nothing from, with ``motivo``: empty, malformed, or without the array.

    With ``single`` the documents hold one record under ``envelope`` instead of an array.
    """
    well_formed = F.try_parse_json(F.col(body_col)).isNotNull()
    reason = (F.when(F.coalesce(F.trim(F.col(body_col)), F.lit("")) == "", F.lit("vazio"))
              .when(~well_formed, F.lit("malformado")).otherwise(F.lit("sem_registros")))
    return documents.where(_json_items(schema, body_col, envelope, single).isNull()).withColumn("motivo", reason)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A JSON array file (one document per file) with a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def decoded_rows(files: DataFrame, decoder: Callable[[bytes], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a document decoder to each file on executors.

    ``decoder(content)`` yields tuples matching ``schema`` minus its leading ``path`` column --
    for workbooks ``(sheet, row_no, cells)``, for report PDFs ``(page_no, text)``. The decoder is
    supplied by the caller (the codec libraries are not part of this package).
    """
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in decoder(bytes(content)):
                    out.append((path, *row))
                    if len(out) >= DECODED_BATCH:
                        yield pd.DataFrame(out, columns=names)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    return files.select("path", "content").mapInPandas(run, schema)


def sheet_rows(files: DataFrame, decoder: Callable[[bytes], Iterator[tuple]], header_row: int = 2) -> DataFrame:
    """First-sheet rows of many workbooks, as ``(path, row_no, record)`` maps keyed by header.

    ``decoder`` yields ``(row_no, cells)`` for the first sheet, rows numbered from 1; the header
    is on row ``header_row`` and earlier rows (a title) are dropped.
    """
    rows = decoded_rows(files, decoder, "path string, row_no bigint, cells array<string>")
    headers = rows.where(F.col("row_no") == header_row).select("path", F.col("cells").alias("header"))
    body = rows.where(F.col("row_no") > header_row).join(headers, "path")
    return body.select("path", "row_no", F.map_from_arrays(
        F.slice("header", 1, F.size("cells")), F.slice("cells", 1, F.size("header"))).alias("record"))


def document_pages(files: DataFrame, decoder: Callable[[bytes], Iterator[tuple]]) -> DataFrame:
    """One row of text per report page: ``(path, page_no, text)``."""
    return decoded_rows(files, decoder, "path string, page_no bigint, text string")


def latest_file_per_feed(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Per feed, the landed export with the highest (page, item), compared as numbers.

    File names read ``<feed>_<page>_<item>.<ext>``; names that do not follow the pattern are
    ignored.
    """
    name = F.regexp_extract(F.col(path_col), r"([^/]+)$", 1)
    pattern = r"^(.+)_([0-9]+)_([0-9]+)\.[^.]+$"
    parts = files.select(path_col, F.regexp_extract(name, pattern, 1).alias("feed"),
                         F.regexp_extract(name, pattern, 2).alias("page"),
                         F.regexp_extract(name, pattern, 3).alias("item"))
    parts = parts.where(F.col("feed") != "")
    # Numbers too long for the decimal (or the output long) become null rather than failing the load.
    best = F.max(F.struct(F.col("page").try_cast("decimal(38,0)").alias("page"),
                          F.col("item").try_cast("decimal(38,0)").alias("item"), F.col(path_col).alias("path")))
    return parts.groupBy("feed").agg(best.alias("b")).select(
        "feed", F.col("b.page").try_cast("bigint").alias("pagina"), F.col("b.item").try_cast("bigint").alias("item"),
        F.col("b.path").alias(path_col))


def fixed_width(lines: DataFrame, layout: dict[str, tuple[int, int]], line_col: str = "linha") -> list[Column]:
    """Columns slicing each line at zero-based, end-exclusive offsets, stripped of blanks."""
    from probity.functions.text import slice_strip
    return [slice_strip(F.col(line_col), a, b).alias(name) for name, (a, b) in layout.items()]

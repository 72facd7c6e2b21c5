"""Readers for landed files and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_raw(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """CSV files with a header, every column read as text (typing is a separate, explicit step).

    With `columns` the schema is fixed to those names, so no pass over the data is needed to find it.
    """
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV files with a header and types guessed from the values (exploration; codes lose leading zeros)."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("escape", '"')
        .csv(path)
    )


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """One row per file under `path` (path, modificationTime, length, content), optionally by name glob.

    Spark's binary-file source yields no row for a zero-length file; jobs that must count empty files
    read the landed-file table instead.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_table(spark: SparkSession, name: str, catalog: str | None = None, schema: str | None = None) -> DataFrame:
    """A catalog table whose namespace is chosen at run time."""
    parts = [p for p in (catalog, schema, name) if p]
    return spark.table(".".join(f"`{p}`" for p in parts))


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Typed reading rows of every workbook in a folder, decoded in parallel by file.

    Unreadable files give no rows; `galecast.operators.documents.workbook_errors` over
    `decode_workbooks` lists them with the reason.
    """
    from galecast.operators import documents

    files = read_binary_files(spark, path, glob).select("path", "content")
    return documents.workbook_rows(documents.decode_workbooks(files))


def read_documents(spark: SparkSession, path: str, decoder=None) -> DataFrame:
    """Parsed documents (PDF, HTML, text) of every file in a folder, with a caller-supplied decoder."""
    from galecast.operators import documents
    from galecast.sources.decoders import default_decoder

    files = read_binary_files(spark, path).select("path", "content")
    return documents.parse_documents(files, decoder or default_decoder)

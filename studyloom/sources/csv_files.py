"""CSV I/O in the dialect of statistical tools: header row, ``NA`` for null, inner quotes doubled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from studyloom.conventions import MISSING_TEXT
from studyloom.functions.columns import is_non_missing, quoted

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": MISSING_TEXT,
    "escape": '"',
    # The default is the NUL character, which would be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so files are not splittable. Small files keep reads parallel.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder. Use ``CsvTable`` to replace existing output."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    line_end: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, treating ``NA`` and empty fields as null whether quoted or not.

    With a schema, a mismatched header or malformed record raises an error. Without one, schema
    inference requires an extra pass over the files. If ``line_end`` is omitted, the line separator
    is auto-detected and embedded line breaks may be normalised to line feeds. Disabling
    ``multi_line`` makes large files splittable, but fields must not contain line breaks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    paths = paths if isinstance(paths, str) else list(paths)
    df = reader.csv(
        paths, schema, inferSchema=schema is None, lineSep=line_end, mode="FAILFAST"
    )
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: F.when(is_non_missing(quoted(name)), quoted(name))
            for name in string_columns
        }
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV files at ``path``."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns

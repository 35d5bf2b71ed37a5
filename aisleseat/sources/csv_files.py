"""Read and write CSV files with a header row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    get,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from aisleseat.functions import csv_text
from aisleseat.sources.csv_records import CsvError, has_multiline_records, read_records
from aisleseat.sources.storage import Folder
from aisleseat.sources.text_files import require_new_folder

BYTES_PER_TASK = 256 * 2**20

# RFC 4180: a quote inside a field is doubled, and neither backslashes nor spaces are special.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingColumnsError(CsvError):
    """Raised when a CSV header is missing required columns."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    required: Sequence[str] = (),
    multiline: bool = True,
    lenient: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files with identical headers.

    Columns are matched to ``schema`` by name, so their order does not matter and extra columns
    remain strings. Without a schema, types are inferred in an extra pass over the data. Empty
    fields are null. A value that cannot be cast raises an error, or becomes null with ``lenient``.

    With ``multiline``, quoted fields may contain line breaks; otherwise each line is a record. In
    both modes large files are read in parallel, unless they use non-splittable compression.
    """
    reader = spark.read.options(**_DIALECT, header=True, enforceSchema=False)
    is_multiline = multiline and has_multiline_records(spark, path)
    rows = reader.csv(path, multiLine=is_multiline)
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise MissingColumnsError(f"{path} has no column {', '.join(missing)}")
    if is_multiline and _needs_splitting(spark, path):
        rows = read_records(spark, path).select(
            _parse_fields(col("record"), rows.schema)
        )

    target_schema = _infer_schema(rows) if schema is None else schema
    casts = {
        field.name: _cast_column(field.name, field.dataType, lenient)
        for field in target_schema
        if field.name in rows.columns and field.dataType != StringType()
    }
    return rows.withColumns(casts)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one CSV file per task to a new directory, in a format ``read_csv`` can read."""
    rows.write.options(**_DIALECT, header=True).csv(path, mode="errorifexists")


def write_csv_file(rows: DataFrame, output_dir: str) -> str:
    """Write a single CSV file to a new directory and return the file's path.

    Tasks write part files, which are concatenated after the header. This takes an extra copy on
    file systems without in-place concat, so prefer ``write_csv`` unless a single file is required.
    """

    def format_line(values: Iterable[Column]) -> Column:
        return concat_ws(
            ",", *(csv_text.quote_field(value.cast("string")) for value in values)
        )

    spark = rows.sparkSession
    file_name = "part-00000.csv"
    require_new_folder(spark, output_dir)
    (header,) = (
        spark.range(1, numPartitions=1)
        .select(format_line(map(lit, rows.columns)))
        .first()
    )
    writer = rows.select(format_line(map(_quoted_column, rows.columns))).write.option(
        "compression", "none"
    )
    Folder(spark, output_dir).write_joined(
        file_name, f"{header}\n".encode(), writer.text
    )
    return f"{output_dir}/{file_name}"


def _needs_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether the largest file is too large for a single task.

    Many moderately sized files already use all cores with one task per file.
    """
    files = spark.read.format("binaryFile").load(path)
    max_bytes, total_bytes = files.agg(F.max("length"), F.sum("length")).first()
    return max_bytes > min(
        BYTES_PER_TASK, 2 * total_bytes / spark.sparkContext.defaultParallelism
    )


def _parse_fields(record: Column, header: StructType) -> Column:
    """Parse a raw record into one column per field.

    Uses a Spark generator so that each record is parsed once, regardless of downstream filters.
    """

    def to_struct(fields: Column) -> Column:
        values = (get(fields, i) for i in range(len(header)))
        return struct(*(when(value != "", value) for value in values)).cast(header)

    # Spark's CSV parser is faster, but treats these two characters specially.
    needs_fallback = record.contains("\0") | record.contains("\uffff")
    fallback_parsed = transform(array(csv_text.split_fields(record)), to_struct)
    native_parsed = array(from_csv(record, header.toDDL(), _DIALECT))
    return inline(when(needs_fallback, fallback_parsed).otherwise(native_parsed))


def _quoted_column(name: str) -> Column:
    """Reference a column by its quoted name so that dots are not parsed as struct field access."""
    return col("`" + name.replace("`", "``") + "`")


def _infer_schema(rows: DataFrame) -> StructType:
    def get_widest_type(value: Column) -> Column:
        return F.max(when(value != "", csv_text.narrowest_type(value)))

    schema = StructType()
    (type_indices,) = rows.select(
        array(*map(get_widest_type, map(_quoted_column, rows.columns)))
    ).first() or [[]]
    for name, index in zip(rows.columns, type_indices):
        schema.add(
            name,
            DataType.fromDDL(csv_text.INFERRED_TYPES[-1 if index is None else index]),
        )
    return schema


def _cast_column(name: str, data_type: DataType, lenient: bool) -> Column:
    text = _quoted_column(name)
    value = text.try_cast(data_type)
    error_msg = concat(
        lit(f"{name} must be {data_type.simpleString()}, but holds "), text
    )
    return (
        value if lenient else coalesce(value, when(text != "", raise_error(error_msg)))
    )

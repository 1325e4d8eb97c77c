"""Read and write UTF-8 CSV with a header row and RFC 4180 quoting."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from featurecast.functions.text import marker_as_null
from featurecast.sources import deliveries, files, raw_files, tables

# Quoted line breaks make a CSV file non-splittable in Spark, so cap the rows per output file.
ROWS_PER_FILE = 1_000_000


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files, overwriting prior output. Null and NaN become empty fields."""
    files.require_replaceable(df.sparkSession, path)
    output_df = _map_columns(
        df, (DoubleType, FloatType), lambda x: f"if(isnan({x}), NULL, {x})"
    )
    output_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read an external CSV file, or a folder of them, with every column as a string.

    Fields are matched by normalized header name, so the files may have different schemas. The first
    file's columns come first and keep their original names. Empty fields and null markers such as
    ``N/A`` become null. Malformed lines and files are written to ``quarantine`` if it is set, and
    raise an error otherwise. See ``raw_files.read_records`` for ``single_line``.
    """
    records_df = raw_files.read_records(spark, path, single_line)
    delivery = deliveries.validate_delivery(records_df, [], [])
    rejected_df = deliveries.get_quarantined_lines(delivery.lines)
    if quarantine:
        tables.store(rejected_df, quarantine)
    elif line := rejected_df.first():
        raise ValueError(
            f"{line.reason} in record {line.line_no} of file {line.file_id} in {path}"
        )

    first_file_id = (
        delivery.layouts.filter("file_reason IS NULL")
        .selectExpr("min(file_id)")
        .first()[0]
    )
    header = sorted(
        deliveries.extract_header_fields(
            records_df.filter(records_df.file_id == first_file_id)
        ).collect()
    )
    output_names = {field.column_name: field.raw_name for field in header}
    output_names |= {
        name: name for name in delivery.unlisted_names() if name not in output_names
    }
    return (
        delivery.rows()
        .selectExpr(*map(deliveries.unlisted_value, output_names))
        .toDF(*output_names.values())
    )


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV and return the data read back from those files."""
    csv_sink(df, path)
    return read_published_csv(df.sparkSession, path, df.schema)


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``csv_sink`` output. An explicit ``lineSep`` preserves line endings inside fields."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = spark.read.csv(
        path,
        schema=schema,
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        # This defaults to NUL, which the parser would then drop from quoted text.
        charToEscapeQuoteEscaping='"',
        maxColumns=len(schema) + 1,
    )
    return _map_columns(raw_df, (StringType,), marker_as_null)


def _map_columns(
    df: DataFrame, types: tuple[type, ...], build_expr: Callable[[str], str]
) -> DataFrame:
    """Apply ``build_expr`` to the columns of the given types.

    Column names can contain arbitrary text, so the SQL uses temporary aliases instead.
    """
    aliases = [f"c{index}" for index in range(len(df.schema))]
    aliased_fields = zip(aliases, df.schema, strict=True)
    exprs = [
        build_expr(alias) if isinstance(field.dataType, types) else alias
        for alias, field in aliased_fields
    ]
    return df.toDF(*aliases).selectExpr(*exprs).toDF(*df.columns)

"""Validation and parsing of CSV files that each have their own header.

A delivery is a table of records ``(file_id, line_no, line_text)`` in which line 1 of a file is its
header. Each header is parsed once into a column layout and joined to the lines, which are then
parsed in the partitions where they were read. No file has to fit in a single task.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from featurecast.functions.csv_record import (
    split_escaped_fields,
    has_more_fields,
    is_well_quoted,
    unescape_field,
    strip_byte_order_mark,
)
from featurecast.functions.sql import aggregate, quoted, string, string_list
from featurecast.functions.text import marker_as_null, normalize_name
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize

EXTRA_COLUMNS_FIELD = "unlisted"
LINE_KEYS = ("file_id", "line_no")


@dataclass(frozen=True)
class ValidatedDelivery:
    """Records that were validated against the expected ``columns``."""

    columns: Sequence[str]
    layouts: DataFrame
    lines: DataFrame

    def rows(self) -> DataFrame:
        """Parse valid data lines into one string column per expected column and a map of extras.

        A column that is missing from the file, or from a line with too few fields, is null.
        """
        column_exprs = [
            f"{unescape_field(f'get(fields, places[{i}])')} AS {quoted(name)}"
            for i, name in enumerate(self.columns)
        ]
        extra_value = marker_as_null(unescape_field("get(fields, place)"))
        return (
            self.lines.filter("line_no <> 1 AND line_text <> '' AND reason IS NULL")
            .selectExpr("*", f"{split_escaped_fields('line_text')} AS fields")
            .selectExpr(
                "file_id",
                "line_no",
                *column_exprs,
                f"transform_values(other_places, (name, place) -> {extra_value}) AS {EXTRA_COLUMNS_FIELD}",
            )
        )

    def unlisted_names(self) -> list[str]:
        """Return the sorted names of the extra columns across all accepted files."""
        accepted_layouts = self.layouts.filter("file_reason IS NULL")
        names_df = accepted_layouts.selectExpr(
            "explode(map_keys(other_places)) AS name"
        ).distinct()
        return sorted(row.name for row in names_df.collect())

    def spread_unlisted(self, df: DataFrame) -> DataFrame:
        """Expand the map of extra columns into top-level columns with their normalized names.

        Names that are empty or clash with ``LINE_KEYS`` are escaped; see ``escape_reserved_name``.
        """
        base_columns = df.drop(EXTRA_COLUMNS_FIELD).columns
        extra_columns = self.unlisted_names()
        expanded_df = df.selectExpr(
            *map(quoted, base_columns), *map(unlisted_value, extra_columns)
        )
        return expanded_df.toDF(
            *base_columns,
            *(escape_reserved_name(name, ("", *LINE_KEYS)) for name in extra_columns),
        )


def unlisted_value(name: str) -> str:
    """Return a SQL expression that reads one extra column from ``ValidatedDelivery.rows``."""
    return f"try_element_at({EXTRA_COLUMNS_FIELD}, {string(name)})"


def escape_reserved_name(name: str, reserved_names: Collection[str]) -> str:
    """Prefix ``name`` with ``source_`` if it is reserved or an escaped form of a reserved name.

    The mapping is collision-free and independent of the other column names, so it is consistent
    across the micro-batches of a stream.
    """
    return (
        f"source_{name}"
        if re.sub(r"\A(?:source_)+", "", name) in reserved_names
        else name
    )


def get_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their reason, including the header and data of rejected files."""
    return lines.filter(
        "reason IS NOT NULL AND (line_no = 1 OR line_text <> '')"
    ).selectExpr(
        *LINE_KEYS,
        "reason",
        "missing_columns",
        "make_valid_utf8(line_text) AS line_text",
    )


def summarize_file_status(lines: DataFrame) -> DataFrame:
    """Return each file's header status and its counts of loaded, rejected and empty lines."""
    is_data_line = "line_no <> 1 AND NOT line_text <=> ''"
    aggregations = {
        "accepted": "bool_or(line_no = 1 AND reason IS NULL)",
        "n_loaded": f"count_if({is_data_line} AND reason IS NULL)",
        "n_rejected": f"count_if({is_data_line} AND reason IS NOT NULL)",
        "n_empty": "count_if(line_no <> 1 AND line_text = '')",
    }
    return aggregate(lines, ["file_id"], aggregations)


def validate_delivery(
    records: DataFrame, columns: Sequence[str], required_columns: Sequence[str]
) -> ValidatedDelivery:
    """Validate every record and attach a rejection reason to those that cannot be loaded.

    A file is rejected for ``bad_header`` (missing, empty, not UTF-8 or misquoted),
    ``repeated_column`` or ``missing_column``, and a line for ``bad_encoding``, ``bad_quoting`` or
    ``too_many_fields``. The first matching reason is reported.
    """
    layouts = materialize(_resolve_file_layouts(records, columns, required_columns))
    reason = f"""CASE WHEN width IS NULL THEN 'bad_header'
        WHEN file_reason IS NOT NULL OR line_no = 1 THEN file_reason
        WHEN NOT is_valid_utf8(line_text) THEN 'bad_encoding'
        WHEN NOT {is_well_quoted("line_text")} THEN 'bad_quoting'
        WHEN {has_more_fields("line_text", "width")} THEN 'too_many_fields' END"""
    lines = lookup_join(records, layouts, "file_id", spread_by="line_no")
    return ValidatedDelivery(
        columns, layouts, lines.selectExpr("*", f"{reason} AS reason")
    )


def extract_header_fields(records: DataFrame) -> DataFrame:
    """Return one row per field of each parseable header, with its raw and normalized names."""
    is_duplicate = "size(names) - size(array_remove(names, column_name)) > 1"
    return (
        _parse_headers(records)
        .selectExpr("*", "posexplode(names) AS (place, column_name)")
        .selectExpr(
            "file_id",
            "place + 1 AS field_no",
            "raw_names[place] AS raw_name",
            "column_name",
            f"{is_duplicate} AS collides",
        )
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    raw_names = f"transform({split_escaped_fields('header')}, field -> {unescape_field('field')})"
    return (
        records.filter("line_no = 1 AND is_valid_utf8(line_text)")
        .selectExpr("file_id", f"{strip_byte_order_mark('line_text')} AS header")
        .filter(f"header <> '' AND {is_well_quoted('header')}")
        .selectExpr("file_id", f"{raw_names} AS raw_names")
        .selectExpr(
            "*", f"transform(raw_names, name -> {normalize_name('name')}) AS names"
        )
    )


def _resolve_file_layouts(
    records: DataFrame, columns: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    """Return the field count, column positions and any rejection reason per parseable header."""
    expected_array, required_array = (
        f"array({string_list(n)})::ARRAY<STRING>" for n in (columns, required_columns)
    )
    position = "CAST(array_position(names, name) - 1 AS INT)"
    extra_positions = f"transform(array_except(names, {expected_array}), name -> struct(name, {position}))"
    file_reason = """CASE WHEN size(array_distinct(names)) < size(names) THEN 'repeated_column'
        WHEN size(lacking) > 0 THEN 'missing_column' END"""
    return (
        _parse_headers(records)
        .selectExpr("*", f"array_except({required_array}, names) AS lacking")
        .selectExpr("*", f"{file_reason} AS file_reason")
        .selectExpr(
            "file_id",
            "file_reason",
            "if(file_reason = 'missing_column', array_join(lacking, ','), NULL) AS missing_columns",
            "size(names) AS width",
            f"transform({expected_array}, name -> {position}) AS places",
            f"map_from_entries({extra_positions}) AS other_places",
        )
    )

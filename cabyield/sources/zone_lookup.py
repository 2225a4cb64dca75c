"""Read, write and parse the zone lookup CSV.

Spark's CSV reader silently repairs stray and unclosed quotes, which would corrupt zone names in
every report. Each line is therefore validated against a strict record regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabyield.sources.schemas import ZONES

_ID_PATTERN = '([0-9]{1,18}|"[0-9]{1,18}")'
_TEXT_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_ID_PATTERN},{_TEXT_PATTERN},{_TEXT_PATTERN},{_TEXT_PATTERN}\z"


class MalformedLookupError(ValueError):
    """Raised when strict parsing finds a malformed line in the lookup."""


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write numbered lines as text to a new directory. Its part files, in name order, form the full file."""
    lines_df.orderBy("line_no").selectExpr("coalesce(line, '')").write.text(
        path, lineSep="\r\n"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file, or a directory of part files, as lines with an increasing ``line_no``.

    Lines in the first part are numbered from 1, as in a text editor. The lookup has one line per
    zone regardless of trip volume, so each part is small enough to read whole.
    """
    parts_df = spark.read.text(path, wholetext=True)
    part_no = F.array_position(
        F.lit(sorted(_file_name(file) for file in parts_df.inputFiles())), F.col("part")
    )
    lines_df = parts_df.select(
        F.expr("substring_index(input_file_name(), '/', -1) AS part"),
        F.posexplode(F.split("value", r"\r?\n")).alias("index", "line"),
    )
    return lines_df.select(
        (F.shiftleft(part_no - 1, 32) + F.col("index") + 1).alias("line_no"), "line"
    )


def parse_zone_records(lines_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed columns. Empty fields become null; all other text is preserved."""
    fields = (
        _extract_field(index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(ZONES, 1)
    )
    return (
        _filter_data_lines(lines_df)
        .filter(F.col("line").rlike(_RECORD_PATTERN))
        .select(*fields)
    )


def parse_zone_records_strict(lines_df: DataFrame) -> DataFrame:
    """Parse the lookup, raising on any malformed line, since skipping one would look like a zone deletion."""
    if malformed := find_malformed_lines(lines_df).orderBy("line_no").first():
        raise MalformedLookupError(
            f"line {malformed.line_no} of the lookup is not a record: {malformed.line[:200]!r}"
        )
    return parse_zone_records(lines_df)


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that do not match the record pattern."""
    return _filter_data_lines(lines_df).filter(~F.col("line").rlike(_RECORD_PATTERN))


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no > 1 AND line != ''")


def _extract_field(group_index: int) -> Column:
    unquoted = F.regexp_replace(
        F.regexp_extract("line", _RECORD_PATTERN, group_index), r'\A"|"\z', ""
    )
    return F.nullif(F.regexp_replace(unquoted, '""', '"'), F.lit(""))


def _file_name(uri: str) -> str:
    return uri.rsplit("/", 1)[-1]

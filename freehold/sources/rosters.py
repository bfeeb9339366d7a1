"""Parse small agent roster files from branch offices, each stored as bytes with a declared charset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    split,
)

from freehold.feeds import AGENTS
from freehold.functions.charsets import CHARSETS, UTF_8, decode_strictly
from freehold.functions.cleaning import fold
from freehold.operators.validation import (
    ValidationResult,
    accepted,
    first_failed_rule,
    rejected,
)
from freehold.sources.delimited import (
    HEADER_LINE,
    has_expected_field_count,
    split_fields,
)


def validate_rosters(files_df: DataFrame) -> ValidationResult:
    """Decode and validate roster files, returning agent rows and rejects with their file name and line number.

    The declared charset is trusted and defaults to UTF-8. A file that cannot be decoded produces a single
    reject with no line number; lines with the wrong field count are rejected individually.
    """
    charset = coalesce(fold("charset"), lit(UTF_8))
    text = decode_strictly(col("content"), charset)
    lines_df = (
        files_df.select(
            "file_name",
            "charset",
            posexplode_outer(split(text, r"\r?\n")).alias("place", "line_text"),
        )
        .withColumn("line_no", col("place").cast("bigint") + 1)
        .filter(
            isnull("line_no")
            | ((col("line_no") != HEADER_LINE) & (col("line_text") != ""))
        )
    )
    reason = first_failed_rule(
        {
            "unknown_charset": charset.isin(*CHARSETS),
            "invalid_bytes": isnotnull("line_no"),
            "ragged": has_expected_field_count(AGENTS),
        }
    )
    validated_df = lines_df.select(
        "file_name", "line_no", "line_text", reason.alias("reason")
    )
    return ValidationResult(
        split_fields(accepted(validated_df), AGENTS), rejected(validated_df)
    )

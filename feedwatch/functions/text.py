"""String cleaning as column expressions, applied to whole tables.

Patterns use Java regular expressions: ``\\p{L}`` and ``\\p{N}`` for Unicode
letters and numbers (Java's ``\\w`` is ASCII only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# U+0000-U+001F and U+007F-U+009F: C0 and C1 controls, tab, LF, CR, NEL included.
CONTROL_CHARS = r"[\x{0}-\x{1F}\x{7F}-\x{9F}]"
# Characters that break paths: < > : " / \ | ? * space, and NUL.
PATH_BREAKING_CHARS = r'[<>:"/\\|?* \x{0}]'
# Anything but Unicode letters and numbers, underscore, hyphen, dot and space.
NON_FILENAME_CHARS = r"[^\p{L}\p{N}_\-. ]"
EMPTY_NAME_PREFIX = "empty_name_"


def strip_control_chars(col: Column) -> Column:
    return F.regexp_replace(col, CONTROL_CHARS, "")


def strip_control_chars_table(df: DataFrame) -> DataFrame:
    """Delete control characters from every string column; other columns pass."""
    return df.select(
        *[
            strip_control_chars(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def sanitize_path(col: Column, pattern: str = PATH_BREAKING_CHARS, replacement: str = "_") -> Column:
    """Replace each path-breaking character by ``replacement``."""
    return F.regexp_replace(col, pattern, replacement)


def sanitize_filename(col: Column) -> Column:
    """A file-name-safe form; a stable ``empty_name_<md5>`` when nothing usable is left."""
    cleaned = F.regexp_replace(col, NON_FILENAME_CHARS, "_")
    return F.when(cleaned.rlike(r"^[_ ]*$"), F.concat(F.lit(EMPTY_NAME_PREFIX), F.md5(col))).otherwise(cleaned)

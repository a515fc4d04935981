"""Hash keys and change hashes for the Data Vault.

Every business key is turned into a fixed 32-character surrogate by the same
rule, so hubs, links, satellites and dimensions built on different machines
(or by different tools) agree on it:

* each value is rendered as text: strings as stored (cut to 255 characters),
  dates as ``yyyy-MM-dd``, decimals with their scale (two places for amounts),
  timestamps as ``yyyy-MM-dd HH:mm:ss.fffffff`` (seven fraction digits);
* NULL is written as ``^^``;
* the parts are joined with ``||``;
* ``hash_key`` upper-cases the joined text (keys compare ignoring case),
  ``hash_diff`` does not (a change of case is a change of value);
* the MD5 of the UTF-8 bytes is returned as 32 upper-case hex digits.

All of it is built from JVM-side column expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

NULL_TOKEN = "^^"
SEPARATOR = "||"
MAX_TEXT = 255
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSSS"


def render_text(col: Column, data_type: DataType) -> Column:
    """Render one value as the text that enters a hash (NULL stays NULL)."""
    if isinstance(data_type, StringType):
        return F.substring(col, 1, MAX_TEXT)
    if isinstance(data_type, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, TimestampNTZType):
        # Formatting would pass through the session's time zone, which skips an hour a year.
        text = col.cast("string")
        return F.concat(F.split_part(text, F.lit("."), F.lit(1)), F.lit("."),
                        F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 7, "0"))
    if isinstance(data_type, TimestampType):
        return F.date_format(col, TIMESTAMP_TEXT)
    if isinstance(data_type, DecimalType):
        return col.cast("string")
    return F.substring(col.cast("string"), 1, MAX_TEXT)


def _joined(parts: list[tuple[Column, DataType]]) -> Column:
    rendered = [F.coalesce(render_text(c, t), F.lit(NULL_TOKEN)) for c, t in parts]
    return F.concat_ws(SEPARATOR, *rendered)


def hash_text(parts: list[tuple[Column, DataType]], *, upper: bool) -> Column:
    text = _joined(parts)
    if upper:
        text = F.upper(text)
    return F.upper(F.md5(text))


def typed(df, *names: str) -> list[tuple[Column, DataType]]:
    """Pair the named columns of ``df`` with their types, in the given order."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    return [(F.col(n), schema[n]) for n in names]


def hash_key(df, *names: str) -> Column:
    """Case-insensitive hash key over the named columns of ``df``."""
    return hash_text(typed(df, *names), upper=True)


def hash_diff(df, *names: str) -> Column:
    """Case-sensitive change hash over the named columns of ``df``."""
    return hash_text(typed(df, *names), upper=False)


def hash_key_of(*parts: tuple[Column, DataType]) -> Column:
    """Hash key over explicit (column, type) pairs, for computed values."""
    return hash_text(list(parts), upper=True)


def string_key(col: Column | str) -> Column:
    """Hash key of a single text column."""
    c = F.col(col) if isinstance(col, str) else col
    return hash_text([(c, StringType())], upper=True)

"""Key expressions: ticker splitting and hex surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator placed between key parts before hashing.
KEY_SEPARATOR = "||"


def split_ticker(ticker: Column | str) -> tuple[Column, Column]:
    """Split a provider ticker such as ``AAA.X1`` into (instrument, exchange).

    The instrument is the text before the first dot (the whole text without a
    dot); the exchange is the text after the last dot, or null without a dot.
    ``AAA.B.X1`` gives (``AAA``, ``X1``). A null ticker gives two nulls.
    """
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    instrument = F.substring_index(t, ".", 1)
    exchange = F.when(t.contains("."), F.substring_index(t, ".", -1))
    return instrument, exchange


def key_text(df: DataFrame, column: str) -> Column:
    """Text of one key part: dates as yyyy-MM-dd, decimals as plain text with
    their full scale (12.3400000000), strings as stored, null as empty text."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.TimestampType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def hash_key(df: DataFrame, keys: list[str] | tuple[str, ...], algo: str = "md5") -> Column:
    """Lower-case hex id of the key columns joined with ``||`` in key order.

    ``algo`` is ``md5`` or ``sha256``. Every key column takes part, nulls as
    empty text, so equal keys always give equal ids.
    """
    joined = F.concat_ws(KEY_SEPARATOR, *[key_text(df, k) for k in keys])
    if algo == "md5":
        return F.md5(joined)
    if algo == "sha256":
        return F.sha2(joined, 256)
    raise ValueError(f"unknown hash algorithm {algo!r}; use 'md5' or 'sha256'")

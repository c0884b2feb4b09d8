"""Masking of the sensitive account id.

Redaction keeps an id's shape for readers without clearance. Pseudonyms are
keyed HMAC-SHA256 digests: equal ids give equal tokens, so joins and counts by
account still work, but with only 9,000 possible ids an unkeyed hash could be
reversed by hashing every id, so the secret is required to compute a token.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
_BLOCK = 64  # SHA-256 block size in bytes


def redact_shape(c) -> Column:
    """ASCII upper-case letters -> X, lower-case -> x, digits -> n; everything
    else (hyphen, white space, non-ASCII) unchanged; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, _UPPER + _LOWER + _DIGITS, "X" * 26 + "x" * 26 + "n" * 10)


# An account id inside other text: the prefix in any mix of case, and all digits that follow.
_ID_IN_TEXT = "[Aa][Cc][Cc]-[0-9]+"


def redact_ids_in_text(c) -> Column:
    """Redact every account id inside a text to its shape, leaving all other text as it is; NULL stays NULL.

    The text is cut at the ids and joined again with each id redacted, so long texts take linear time.
    """
    text = F.col(c) if isinstance(c, str) else c
    between = F.split(text, _ID_IN_TEXT, -1)
    ids = F.regexp_extract_all(text, F.lit(_ID_IN_TEXT), F.lit(0))
    masked = F.concat(F.array(F.lit("")), F.transform(ids, redact_shape))
    joined = F.array_join(F.zip_with(masked, between, lambda shape, rest: F.concat(shape, rest)), "")
    return F.when(text.rlike(_ID_IN_TEXT), joined).otherwise(text)


def keyed_token(c, secret: str) -> Column:
    """HMAC-SHA256 of the UTF-8 text under `secret`, as 64 hex digits; NULL stays NULL."""
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    inner_pad = bytearray(b ^ 0x36 for b in key)
    outer_pad = bytearray(b ^ 0x5C for b in key)
    col = F.col(c) if isinstance(c, str) else c
    # Read from a one-row table, so no plan or event log shows the key.
    pads = SparkSession.active().createDataFrame([(inner_pad, outer_pad)], "inner_pad binary, outer_pad binary")
    inner = F.unhex(F.sha2(F.concat(pads.select("inner_pad").scalar(), F.encode(col, "UTF-8")), 256))
    return F.sha2(F.concat(pads.select("outer_pad").scalar(), inner), 256)


def mask_accounts(df: DataFrame, column: str = "account_id", out: str = "account_masked") -> DataFrame:
    """Replace `column` by its redacted shape, named `out`."""
    masked = df.withColumn(out, redact_shape(column))
    return masked.drop(column) if out != column else masked


def release_masked(df: DataFrame, id_col: str = "account_id", text_col: str = "data") -> DataFrame:
    """Every row and column, with account ids redacted in their own column and wherever `text_col` repeats them."""
    return df.withColumns({id_col: redact_shape(id_col), text_col: redact_ids_in_text(text_col)})


def pseudonymise_accounts(df: DataFrame, secret: str, column: str = "account_id", out: str = "account_token") -> DataFrame:
    """Replace `column` by its keyed pseudonym, named `out`."""
    token = keyed_token(column, secret)
    tokened = df.withColumn(out, token)
    return tokened.drop(column) if out != column else tokened

"""Masking and pseudonymization of personal data. All functions preserve nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, right, sha2, substring, when


def mask_keep_first(text: Column | str) -> Column:
    """Keep the first character and append three asterisks, which also hides the length."""
    return concat(substring(text, 1, 1), lit("***"))


def mask_keep_last(text: Column | str, visible: int = 4) -> Column:
    """Mask all but the last `visible` characters. Values up to that length are fully masked."""
    length = F.length(text)
    suffix = when(length > visible, right(text, lit(visible))).otherwise("")
    return lpad(suffix, length, "*")


def pseudonymize(text: Column | str, secret: str) -> Column:
    """Return a keyed SHA-256 hash that stays joinable but cannot be guessed without the secret."""
    return sha2(concat(lit(secret), text), 256)

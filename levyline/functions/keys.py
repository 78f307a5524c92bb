"""Deterministic surrogate keys. Each is derived from the row's own values, so assigning keys needs no join."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.schema import KEY_TYPE


def hash_key(expr: str) -> Column:
    """Return the first 64 bits of a string's SHA-256 hash as an unsigned number, or null for null input."""
    return F.expr(f"CAST(conv(substr(sha2({expr}, 256), 1, 16), 16, 10) AS {KEY_TYPE})")


def geo_key(postal_code: str = "postal_code") -> Column:
    """Return the surrogate key for a postal code, or null if the code is null or empty."""
    return hash_key(f"concat('GEO:', nullif({postal_code}, ''))")


def taxpayer_key(nric: str = "nric") -> Column:
    """Return the surrogate key for a national ID, or null if the ID is null or empty."""
    return hash_key(f"concat('NRIC:', nullif({nric}, ''))")


def return_key(nric: str = "nric", year: str = "assessment_year") -> Column:
    """Return the surrogate key shared by a taxpayer's filing for a year and all its amendments."""
    return hash_key(f"concat(nullif({nric}, ''), ':', {year})")


def file_id(
    name: str = "file_name", size: str = "file_size", mtime: str = "file_mtime"
) -> Column:
    """Build a file ID of the form ``name:bytes:epoch seconds``, with the modification time rounded down."""
    return F.expr(f"concat({name}, ':', {size}, ':', unix_seconds({mtime}))")

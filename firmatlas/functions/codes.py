"""Column expressions for company identifiers, postal codes and industry codes.

A SIREN identifies a company, a NIC identifies one of its sites, and a SIRET concatenates the two. All are
strings: sources that once stored them as numbers have lost the leading zeros, which zero-padding restores.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    substring,
    upper,
)

from firmatlas.functions.text import extract_digits, matches

SIREN_WIDTH = 9
NIC_WIDTH = 5
SIRET_WIDTH = 14
POSTAL_CODE_WIDTH = 5


def pad_identifier(value: Column | str, width: int) -> Column:
    """Left-pad with zeros. Unlike a plain ``lpad``, this never truncates values longer than ``width``."""
    return lpad(value, greatest(length(value), lit(width)), "0")


def pad_siren(value: Column | str) -> Column:
    """Zero-pad a SIREN to 9 characters."""
    return pad_identifier(value, SIREN_WIDTH)


def pad_nic(value: Column | str) -> Column:
    """Zero-pad a NIC to 5 characters."""
    return pad_identifier(value, NIC_WIDTH)


def pad_siret(value: Column | str) -> Column:
    """Zero-pad a SIRET to 14 characters."""
    return pad_identifier(value, SIRET_WIDTH)


def compose_siret(siren: Column | str, nic: Column | str) -> Column:
    """Concatenate the zero-padded SIREN and NIC; return null if either is null."""
    return concat(pad_siren(siren), pad_nic(nic))


def extract_siren(siret: Column | str) -> Column:
    """Extract the SIREN (company identifier) from a SIRET."""
    return substring(siret, 1, SIREN_WIDTH)


def clean_siret(value: Column | str, pad: bool = True) -> Column:
    """Remove non-digits from a SIRET and zero-pad it unless ``pad`` is false."""
    return pad_siret(extract_digits(value)) if pad else extract_digits(value)


def is_siret(value: Column | str) -> Column:
    """Check whether the value is exactly 14 ASCII digits. The checksum is not validated."""
    return matches(value, f"[0-9]{{{SIRET_WIDTH}}}")


def normalize_industry_code(value: Column | str) -> Column:
    """Keep only ASCII letters and digits, and uppercase them: ``62.01z`` becomes ``6201Z``."""
    return _normalise_alphanumeric(value)


def normalize_postal_code(value: Column | str) -> Column:
    """Keep only ASCII letters and digits, uppercase them and zero-pad to five: ``1 000`` becomes ``01000``."""
    return pad_identifier(_normalise_alphanumeric(value), POSTAL_CODE_WIDTH)


def strip_first_dot(value: Column | str) -> Column:
    """Remove the first dot, leaving the rest of the value unchanged."""
    return regexp_replace(value, r"\A([^.]*)\.", "$1")


def extract_division(industry_code: Column | str) -> Column:
    """Extract the division (first two characters) from a normalised industry code."""
    return substring(industry_code, 1, 2)


def extract_department(postal_code: Column | str) -> Column:
    """Extract the department (first two characters) from a normalised postal code."""
    return substring(postal_code, 1, 2)


def _normalise_alphanumeric(value: Column | str) -> Column:
    # On Java 17, the equivalent [^0-9A-Za-z] is ten times slower because of thread contention.
    return upper(regexp_replace(value, r"\P{Alnum}+", ""))

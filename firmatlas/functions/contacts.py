"""Column expressions for display names, addresses, phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    contains,
    lit,
    lower,
    when,
)

from firmatlas.functions.text import extract_digits, matches, squeeze, strip


def format_address(*parts: Column | str) -> Column:
    """Join the parts with single spaces, skipping nulls; return ``''`` if all are null."""
    return squeeze(concat_ws(" ", *parts))


def person_name(first: Column | str, last: Column | str) -> Column:
    """Join the first and last name with a space; return null if either is null."""
    return concat(first, lit(" "), last)


def lead_name(
    denomination: Column | str,
    sign: Column | str,
    first: Column | str,
    last: Column | str,
) -> Column:
    """Return a lead's display name: the first non-null of company name, shop sign and owner's name."""
    return coalesce(denomination, sign, person_name(first, last))


def legal_name(
    denomination: Column | str, last: Column | str, first: Column | str
) -> Column:
    """Return the trimmed registered name: the first non-null of denomination, last name, first name and ``''``."""
    return strip(coalesce(denomination, last, first, lit("")))


def usable_phone(value: Column | str) -> Column:
    """Normalise a phone number to its ten digits; return null for any other digit count or for all zeros."""
    digits = extract_digits(value)
    return when(matches(digits, "(?!0{10})[0-9]{10}"), digits)


def usable_email(value: Column | str) -> Column:
    """Trim and lowercase an email address; return null if it has no ``@``."""
    return when(contains(value, lit("@")), lower(strip(value)))

"""Text cleaning functions that treat every Unicode space, including non-breaking spaces, as whitespace."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    translate,
    trim,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that the data publishers use for missing values.
NULL_TOKENS = ("2A001", "[ND]", "NA", "")

# French accented letters and their unaccented equivalents, in matching order.
ACCENTED_LETTERS = "àâäçéèêëîïôöùûüÿ"
PLAIN_LETTERS = "aaaceeeeiioouuuy"


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even with dots or spaces as in ``Num. dept.``."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(value: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(value, lit(WHITE_SPACE))


def squeeze(value: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    # The pattern skips single ASCII spaces, by far the most common case, to avoid redundant replacements.
    return trim(regexp_replace(value, r"(?U)\s(?:\s+|(?<! ))", " "))


def fold(value: Column | str) -> Column:
    """Normalise text for comparison: lowercase it and collapse whitespace, preserving accents."""
    return squeeze(lower(value))


def words(value: Column | str) -> Column:
    """Tokenise text into lowercase words without accents or punctuation; null yields an empty array."""
    unaccented = translate(
        lower(coalesce(value, lit(""))), ACCENTED_LETTERS, PLAIN_LETTERS
    )
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0)


def extract_digits(value: Column | str) -> Column:
    """Keep only ASCII digits."""
    return regexp_replace(value, r"\D+", "")


def matches(value: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(value, lit(rf"\A(?:{pattern})\z"))


def null_if_token(value: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match a placeholder token with null."""
    value = as_column(value)
    return when(~value.isin(*tokens), value)


def iso_date(value: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date; return null for other formats and invalid dates."""
    return when(
        matches(value, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        as_column(value).try_cast("date"),
    )

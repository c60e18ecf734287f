"""SQL expression builders for the DuckDB queries that reimplement the jobs in plain SQL."""

# Unicode whitespace in DuckDB's regex syntax.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def zero_pad(expr: str, width: int) -> str:
    """Left-pad with zeros, without truncating longer values."""
    return f"(repeat('0', greatest({width} - length({expr}), 0)) || {expr})"


def normalise_code(expr: str) -> str:
    """Keep only ASCII letters and digits, and uppercase them."""
    return f"upper(regexp_replace({expr}, '[^0-9A-Za-z]', '', 'g'))"


def normalise_postal_code(expr: str) -> str:
    """Normalise a postal code and zero-pad it to five characters."""
    return zero_pad(normalise_code(expr), 5)


def extract_digits(expr: str) -> str:
    """Keep only ASCII digits."""
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def strip(expr: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(expr: str) -> str:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return f"trim(regexp_replace({expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def normalise_text(expr: str) -> str:
    """Lowercase the text and collapse whitespace."""
    return collapse_whitespace(f"lower({expr})")


def parse_iso_date(expr: str) -> str:
    """Parse a strict YYYY-MM-DD string as a date; invalid input yields null."""
    is_iso_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_format} THEN try_cast({expr} AS DATE) END"


def first(expr: str, order: str = "row_no") -> str:
    """Aggregate to the first non-null value, ordered by ``order``."""
    return f"arg_min({expr}, {order})"


def parse_strict_json(expr: str) -> str:
    """Parse a string as JSON; invalid input yields null."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"

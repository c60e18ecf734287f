"""Pure Python reference implementations of the complex operators. Easy to verify, but too slow for real data."""

import re
from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components of a graph."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def groups_by_shared_values(node_values: list[tuple]) -> list[tuple]:
    """Link ``(node, value)`` pairs on non-null values and return ``(node, component's min node, component size)``."""
    first_node_by_value = {}
    edges = [
        (node, first_node_by_value.setdefault(value, node))
        for node, value in node_values
        if value is not None
    ]
    components = find_connected_components((node for node, _ in node_values), edges)
    return [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def parse_csv_line(line: str, separator: str) -> list[str | None]:
    """Parse a correctly quoted CSV line into its values. An unquoted empty field becomes None."""
    fields, inside_quotes = [""], False
    for character in line:
        inside_quotes ^= character == '"'
        if character == separator and not inside_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field or None
        for field in fields
    ]


def strip(text: str | None) -> str:
    """Trim leading and trailing Unicode whitespace. None becomes an empty string."""
    return re.sub(r"^[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", text or "")

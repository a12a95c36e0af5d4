"""Helpers for composing SQL expressions."""

from collections.abc import Iterable, Mapping


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` into a list of aliased select expressions."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def struct(fields: Iterable[str] | Mapping[str, str]) -> str:
    """Build a struct from column names or a ``{name: expression}`` mapping."""
    return f"struct({', '.join(alias_columns(fields) if isinstance(fields, Mapping) else fields)})"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a select expression that explodes each row into one row per record mapping."""
    return f"inline({array(struct(record) for record in records)})"


def with_optimizer_barrier(columns: Mapping[str, str]) -> str:
    """Wrap expensive columns in a generator so downstream filters do not re-evaluate them.

    Catalyst inlines a plain column's expression into every filter that uses it, so a JSON body
    would be parsed once per predicate. It cannot inline the output of a generator.
    """
    return explode_records([columns])


def double(value: float) -> str:
    """Format a finite number as a SQL double literal with full precision."""
    return f"{float(value)!r}D"


def over(
    partition_by: Iterable[str],
    order_by: Iterable[str] = (),
    frame: str = "",
    reverse: bool = False,
) -> str:
    """Build an ``OVER`` clause, sorted ascending with nulls last; ``reverse`` inverts both."""
    direction = "DESC NULLS FIRST" if reverse else "ASC NULLS LAST"
    order = ", ".join(f"{column} {direction}" for column in order_by)
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order and 'ORDER BY'} {order} {frame})"

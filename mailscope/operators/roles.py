"""Text and label column detection for labelled tables whose schema is not known in advance.

Each role resolves to the last column with a known name. If none matches, the text falls back to the first
string column and the label to the first numeric column.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

# Known column names for each role, matched ignoring case and surrounding whitespace.
TEXT_NAMES = "text email content body message cleaned_text email_text v2".split()
LABEL_NAMES = "label target class category is_phishing phishing spam v1".split()

_LABEL_TYPES = (IntegerType, LongType, DoubleType)


class MissingRoleError(ValueError):
    """Raised when a table's text, label or key column cannot be found."""


class ColumnRoles(NamedTuple):
    """The names of a table's text and label columns."""

    text: str
    label: str


class RoleBinding(NamedTuple):
    """A role's column position, and whether it was matched ``by`` name, type or the caller's explicit choice."""

    position: int
    by: str


def find_binding_by_name(
    columns: Sequence[str], known_names: Sequence[str], override: str | None = None
) -> RoleBinding | None:
    """Bind the last column named ``override`` or, without an override, the last column with a known name."""
    matches = [
        name == override if override else name.lower().strip() in known_names
        for name in columns
    ]
    positions = [position for position, is_match in enumerate(matches) if is_match]
    return (
        RoleBinding(positions[-1], "choice" if override else "name")
        if positions
        else None
    )


def resolve_roles(
    schema: StructType,
    key: str | None = None,
    text: str | None = None,
    label: str | None = None,
) -> dict[str, RoleBinding]:
    """Resolve ``text`` and ``label`` to positions, since names may repeat. The type fallback skips ``key``."""
    role_specs = {
        "text": (text, TEXT_NAMES, StringType),
        "label": (label, LABEL_NAMES, _LABEL_TYPES),
    }
    bindings = {
        role: find_binding_by_name(schema.names, names, override)
        for role, (override, names, _) in role_specs.items()
    }
    for role, (override, _, types) in role_specs.items():
        assigned = {binding.position for binding in bindings.values() if binding}
        candidates = {
            i
            for i, field in enumerate(schema)
            if isinstance(field.dataType, types) and field.name != key
        }
        if not bindings[role]:
            if override or candidates <= assigned:
                raise MissingRoleError(f"No {role} column among {schema.names}.")
            bindings[role] = RoleBinding(min(candidates - assigned), "type")
    return bindings


def find_roles(
    schema: StructType,
    key: str | None = None,
    text: str | None = None,
    label: str | None = None,
) -> ColumnRoles:
    """Return the names of the columns selected by :func:`resolve_roles`."""
    return ColumnRoles(
        *(
            schema.names[position]
            for position, _ in resolve_roles(schema, key, text, label).values()
        )
    )


def canonical_columns(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Rename the role columns to ``text`` and ``label``. Conflicting column names get the suffix ``_orig``."""
    rename_map = {name: role for role, name in roles._asdict().items()}
    existing_names = {name.lower() for name in df.columns}

    def get_output_name(name: str) -> str:
        if name in rename_map:
            return rename_map[name]
        if name.lower() in ColumnRoles._fields:
            while name.lower() in existing_names:
                name += "_orig"
        return name

    return df.toDF(*map(get_output_name, df.columns))


def as_emails(
    df: DataFrame, key: str, text: str | None = None, label: str | None = None
) -> DataFrame:
    """Project a labelled table to raw ``row_id, text, label``. ``key`` names its unique integer row index."""
    if key not in df.columns:
        raise MissingRoleError(f"No key column {key} among {df.columns}.")
    role_cols = (
        F.col(f"c{i}").alias(role)
        for role, (i, _) in resolve_roles(df.schema, key, text, label).items()
    )
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return positional_df.select(
        F.col(f"c{df.columns.index(key)}").cast("long").alias("row_id"), *role_cols
    )

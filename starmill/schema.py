"""Table definitions shared by file loading, catalog registration and constraint checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(38,4)"
DISCOUNTED_TOTAL = "decimal(38,8)"
LOCAL_TIME = "timestamp_ntz"
UUID = "uuid"


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape ``text`` as a Spark SQL string literal, preventing ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type or ``UUID``, and ``default`` is a SQL expression.

    ``form`` is a regular expression that raw values in a source file must match.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    comment: str | None = None
    form: str | None = None

    @property
    def stored_type(self) -> str:
        return "string" if self.type == UUID else self.type


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing the table ``parent``; ``on`` maps child columns to parent columns."""

    parent: str
    on: Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A table definition with columns, keys and ``checks``, which are named row-level SQL check constraints."""

    name: str
    fields: Sequence[Field]
    primary_key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    comment: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        return [
            column.name
            for column in self.fields
            if column.required or column.name in self.primary_key
        ]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            column.name: column.max_length
            for column in self.fields
            if column.max_length
        }

    @property
    def has_constraints(self) -> bool:
        return any(
            [
                self.required,
                self.max_lengths,
                self.primary_key,
                self.unique,
                self.foreign_keys,
                self.checks,
            ]
        )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quoted(column.name)} {column.stored_type}" for column in self.fields
        )


def text_fields(*names: str) -> list[Field]:
    """Create nullable string fields with no length limit."""
    return [Field(name) for name in names]

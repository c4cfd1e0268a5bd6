"""Declarative table model: columns, row-level validation rules and keys."""

from __future__ import annotations

from dataclasses import dataclass

from orderlake.functions.conversions import Conversion
from orderlake.functions.sql_text import sql_literals, full_match_sql, quoted

# A staged record's position in its export. "First" and "earlier" always refer to this ordering.
ROW_NO = "row_no"
# Struct column holding a converted row's original string values.
RAW = "raw"


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on a converted row. As in a CHECK constraint, false fails and null passes."""

    name: str
    column: str
    holds: str

    @property
    def broken(self) -> str:
        """SQL that is true for a violation and false otherwise, never null."""
        return f"(({self.holds}) <=> false)"


@dataclass(frozen=True)
class Field:
    """A column definition: its type conversion and constraints.

    An ``optional`` column is nullable and treats blank strings as null. ``bounds`` are comparisons
    such as ``"> 0"``. ``default`` is the string used when the column is missing from a file;
    it never replaces a null.
    """

    name: str
    conversion: Conversion
    optional: bool = False
    max_length: int | None = None
    pattern: str | None = None
    allowed: tuple[str, ...] = ()
    bounds: tuple[str, ...] = ()
    default: str | None = None
    defaults_to_load_time: bool = False

    def value_sql(self, zone: str = "UTC") -> str:
        """Return the SQL expression that converts this field's staged column to its target type."""
        return self.conversion.sql(self._given(quoted(self.name)), zone)

    def default_text(self, load_time: str) -> str | None:
        """Return the default for a missing column, or None if the column is required."""
        return load_time if self.defaults_to_load_time else self.default

    @property
    def rules(self) -> list[Rule]:
        """The validation rules derived from this field's constraints."""
        value = quoted(self.name)
        conditions = {}
        if self.conversion.can_fail:
            conditions["cast"] = (
                f"{value} IS NOT NULL OR {self._given(f'{RAW}.{value}')} IS NULL"
            )
        if not self.optional:
            conditions["not_null"] = f"{value} IS NOT NULL"
        if self.max_length is not None:
            conditions["max_length"] = f"length({value}) <= {self.max_length}"
        if self.pattern is not None:
            conditions["pattern"] = full_match_sql(value, self.pattern)
        if self.allowed:
            conditions["domain"] = f"{value} IN ({sql_literals(self.allowed)})"
        if self.bounds:
            conditions["range"] = " AND ".join(
                f"{value} {bound}" for bound in self.bounds
            )
        return [
            Rule(name, self.name, condition) for name, condition in conditions.items()
        ]

    def _given(self, expr: str) -> str:
        return f"IF(trim({expr}) = '', NULL, {expr})" if self.optional else expr


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """The definition of a source export and its core table. The first field is the primary key.

    A foreign key column has the same name as the referenced table's primary key.

    Attributes:
        checks: Validation rules that span multiple columns.
        unique: Additional unique keys. Duplicates on these or on the primary key are rejected.
        parent: Parent table. Rows whose parent was not loaded are dropped as orphans.
        lookup: Lookup table. Rows whose referenced row was not loaded are rejected.
        drop_repeats_of: Deduplication key, applied before the other keys are checked.
        drop_unless_positive: Rows without a positive value in this column are dropped.
    """

    name: str
    fields: tuple[Field, ...]
    checks: tuple[Rule, ...] = ()
    unique: tuple[str, ...] = ()
    parent: Table | None = None
    lookup: Table | None = None
    drop_repeats_of: str | None = None
    drop_unless_positive: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return [field.name for field in self.fields]

    @property
    def alternate_keys(self) -> list[str]:
        """The columns other than the primary key that are unique in the core table."""
        return [column for column in (*self.unique, self.drop_repeats_of) if column]

    @property
    def depends_on(self) -> list[Table]:
        """The tables directly referenced by this table's foreign keys."""
        return [table for table in (self.parent, self.lookup) if table]

    @property
    def lineage(self) -> set[Table]:
        """This table and its transitive foreign key dependencies."""
        return {self}.union(*(table.lineage for table in self.depends_on))

    @property
    def rules(self) -> list[Rule]:
        """All row-level validation rules."""
        return [rule for field in self.fields for rule in field.rules] + list(
            self.checks
        )

    @property
    def text_schema(self) -> str:
        """DDL schema with every column typed as a string."""
        return ", ".join(f"{quoted(name)} string" for name in self.columns)

    @property
    def staging_schema(self) -> str:
        """DDL schema of the staging table: the row number followed by the string columns."""
        return f"{ROW_NO} bigint, {self.text_schema}"

    @property
    def core_schema(self) -> str:
        """DDL schema of the typed core table."""
        return ", ".join(
            f"{quoted(f.name)} {f.conversion.sql_type}" for f in self.fields
        )

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]

    def rules_named(self, name: str) -> list[Rule]:
        """Return the validation rules with the given name, such as ``"pattern"``."""
        return [rule for rule in self.rules if rule.name == name]

"""Validate staged rows and classify them by load outcome.

A row's outcome, stored in the ``fate`` column, is the first of these that applies:

1. ``invalid``: a value required by the next two steps cannot be cast.
2. ``orphan``: its parent row was not loaded.
3. ``no_<column>``: a column that must be positive is not, such as ``no_amount``.
4. ``invalid``: it violates a row-level rule.
5. ``repeated_<column>``: an earlier valid row has the same value, such as ``repeated_phone``.
6. ``repeated_key``: an earlier row that passed steps 1 to 5 has the same primary or unique key.
7. ``unknown_<entity>``: it references a row that was not loaded, such as ``unknown_product``.
8. ``loaded``.

Steps 2, 3 and 5 *drop* a row, which is routine. Steps 1, 4, 6 and 7 *reject* it, which aborts a
strict load. A row has ``violations`` if and only if it is rejected.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.execution import repartition_if_small
from orderlake.functions.sql_text import sql_literal, quoted
from orderlake.model import RAW, ROW_NO, Rule, Table
from orderlake.operators.cleaning import (
    convert_rows,
    converted_value,
    filter_valid_rows,
)
from orderlake.operators.dedupe import first_per_key, mark_repeats, mark_stored_repeats
from orderlake.operators.id_sets import IdSet, Marker, hashed_id
from orderlake.operators.joins import mark_matched, splittable_join
from orderlake.sources.scratch import Scratch

FATE = "fate"
# Comma-separated violations, e.g. "email:pattern,city:not_null". Empty unless the row is rejected.
VIOLATIONS = "violations"

LOADED = "loaded"
INVALID = "invalid"
ORPHAN = "orphan"
REPEATED_KEY = "repeated_key"
# Placeholder outcome for a row that has passed steps 1 to 4 and awaits ``resolve_deferred_rows``.
_DEFERRED = "held"

_IS_LOADED_SQL = f"{FATE} = {sql_literal(LOADED)}"


class _ValidationStep(NamedTuple):
    """A load outcome with its SQL predicate and the SQL expression for its violations."""

    fate: str
    applies: str
    violations: str = "''"


def is_loaded() -> Column:
    """Return a predicate for classified rows that are loaded into the core table."""
    return F.expr(_IS_LOADED_SQL)


def is_deferred() -> Column:
    """Return a predicate for classified rows that still need key conflict resolution."""
    return F.col(FATE) == _DEFERRED


def is_rejected() -> Column:
    """Return a predicate for classified rows that would abort a strict load."""
    return F.col(VIOLATIONS) != ""


def validate_rows(
    staged: DataFrame, table: Table, parent: DataFrame | None = None, zone: str = "UTC"
) -> DataFrame:
    """Convert rows and add ``fate`` and ``violations`` from the row-level checks (steps 1 to 4).

    ``parent`` contains the parent table's core rows. If omitted, the orphan check is skipped.
    """
    has_parent = (
        None
        if parent is None
        else _build_foreign_key_marker(staged, table, parent, table.parent.key)
    )
    return _validate_rows(repartition_if_small(staged, ROW_NO), table, has_parent, zone)


def classify_rows(
    staged: DataFrame,
    table: Table,
    loaded_tables: Mapping[Table, DataFrame | IdSet],
    zone: str = "UTC",
    scratch: Scratch | None = None,
    defer_conflicts: bool = False,
) -> DataFrame:
    """Convert every staged row and add its ``fate`` and ``violations``.

    ``loaded_tables`` contains the core rows of this table's dependencies. If it also contains rows
    of the table itself, they take precedence over all staged rows, as in an insert.

    Jobs that process a full export should pass ``scratch``, which must outlive the result. The keys
    are then scanned first, so only rows with a potential key conflict are shuffled. In that case,
    dependencies may also be passed as ID sets.

    Fetching the conflict candidates takes a second scan of the export. Jobs that write the result
    anyway can avoid it by setting ``defer_conflicts``, then reading back the deferred rows and
    passing them to ``resolve_deferred_rows``.
    """
    fk_markers = {
        dependency: _build_foreign_key_marker(
            staged, table, loaded_tables[dependency], dependency.key, scratch
        )
        for dependency in table.depends_on
    }
    validate = partial(
        _validate_rows, table=table, has_parent=fk_markers.get(table.parent), zone=zone
    )
    resolve_conflicts = partial(
        _resolve_key_conflicts, table=table, existing=loaded_tables.get(table)
    )
    if scratch and defer_conflicts:
        rows = validate(repartition_if_small(staged, ROW_NO))
        rows = resolve_conflicts(
            _defer_conflict_candidates(rows, staged, table, scratch), mark=_mark_none
        )
    elif scratch:
        unique_rows, candidates = _split_conflict_candidates(staged, table, scratch)
        mark = partial(mark_stored_repeats, scratch=scratch)
        candidates = resolve_conflicts(scratch.keep(validate(candidates)), mark=mark)
        rows = resolve_conflicts(validate(unique_rows), mark=_mark_none).unionByName(
            candidates
        )
    else:
        rows = resolve_conflicts(
            validate(repartition_if_small(staged, ROW_NO)), mark=mark_repeats
        )
    return (
        _reject_unmatched_lookups(rows, table.lookup, fk_markers[table.lookup])
        if table.lookup
        else rows
    )


def resolve_deferred_rows(
    deferred: DataFrame,
    table: Table,
    loaded_tables: Mapping[Table, DataFrame | IdSet],
    scratch: Scratch,
) -> DataFrame:
    """Assign final outcomes to all rows ``classify_rows`` deferred. They must be cheap to reread."""
    mark = partial(mark_stored_repeats, scratch=scratch)
    rows = _resolve_key_conflicts(
        deferred.withColumn(FATE, F.lit(LOADED)), table, loaded_tables.get(table), mark
    )
    if not table.lookup:
        return rows
    staged = deferred.select(ROW_NO, f"{RAW}.*")
    lookup_marker = _build_foreign_key_marker(
        staged, table, loaded_tables[table.lookup], table.lookup.key, scratch
    )
    return _reject_unmatched_lookups(rows, table.lookup, lookup_marker)


def filter_loadable_rows(
    staged: DataFrame,
    table: Table,
    loaded_tables: Mapping[Table, DataFrame],
    zone: str = "UTC",
) -> DataFrame:
    """Return the rows ``classify_rows`` would mark as loaded, filtering early to reduce cost.

    Each DataFrame in ``loaded_tables`` contains a table's key and any columns to join from it.
    """

    def join_dependency(rows: DataFrame, dependency: Table) -> DataFrame:
        how = (
            "left_semi"
            if loaded_tables[dependency].columns == [dependency.key]
            else "inner"
        )
        return splittable_join(rows, loaded_tables[dependency], dependency.key, how)

    rows = filter_valid_rows(staged, table, zone)
    if table.parent:
        rows = join_dependency(rows, table.parent)
    if table.drop_repeats_of:
        rows = first_per_key(rows, [table.drop_repeats_of])

    # A duplicate on one key still blocks later rows on the other keys, so flag before filtering.
    for column in table.unique:
        rows = mark_repeats(rows, F.col(column), _taken(column))
    rows = first_per_key(rows, [table.key])
    for column in table.unique:
        rows = rows.where(~F.col(_taken(column))).drop(_taken(column))

    if table.lookup:
        rows = join_dependency(rows, table.lookup)
    return rows.drop(ROW_NO)


def reject_as_duplicates(rows: DataFrame, table: Table) -> DataFrame:
    """Mark all rows as rejected for a duplicate primary key."""
    return rows.withColumns(
        {FATE: F.lit(REPEATED_KEY), VIOLATIONS: F.lit(f"{table.key}:primary_key")}
    )


def core_rows(classified: DataFrame, table: Table) -> DataFrame:
    """Select the typed columns of the loaded rows."""
    return classified.where(is_loaded()).select(*table.columns)


def quarantine_name(table: Table) -> str:
    """Return the name of the quarantine table that stores dropped and rejected rows."""
    return f"{table.name}_quarantine"


def quarantine_schema(table: Table) -> str:
    """Return the DDL schema of the ``quarantined_rows`` output."""
    return (
        f"table_name string, {FATE} string, {VIOLATIONS} string, {table.staging_schema}"
    )


def quarantined_rows(classified: DataFrame, table: Table) -> DataFrame:
    """Return the table name, outcome, violations and raw staged values of rows that did not load."""
    return classified.where(~is_loaded()).selectExpr(
        f"{sql_literal(table.name)} AS table_name", FATE, VIOLATIONS, ROW_NO, f"{RAW}.*"
    )


def explode_violations(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per violation, with ``keep_cols``, ``column_name`` and ``rule_name``."""
    exploded = rows.where(is_rejected()).select(
        *keep_cols, F.explode(F.split(VIOLATIONS, ","))
    )
    return exploded.select(
        *keep_cols,
        F.substring_index("col", ":", 1).alias("column_name"),
        F.substring_index("col", ":", -1).alias("rule_name"),
    )


def _build_foreign_key_marker(
    staged: DataFrame,
    table: Table,
    referenced: DataFrame | IdSet,
    key: str,
    scratch: Scratch | None = None,
) -> Marker:
    """Build a marker that flags converted rows whose foreign ``key`` exists in ``referenced``."""
    if not (scratch and _is_integer(table, key)):
        return lambda rows, flag: mark_matched(rows, referenced, key, flag)
    foreign_keys = staged.select(ROW_NO, converted_value(table, key).alias(key))
    ids = (
        referenced
        if isinstance(referenced, IdSet)
        else IdSet.of(referenced, F.col(key), scratch)
    )
    return ids.marker(foreign_keys, F.col(key), scratch)


def _validate_rows(
    staged: DataFrame, table: Table, has_parent: Marker | None, zone: str
) -> DataFrame:
    # Passing explicit columns leaves repartitioning to callers, which know the size before any join.
    rows = convert_rows(staged, table, table.columns, zone).selectExpr(
        "*", f"{sql_literal(LOADED)} AS {FATE}", f"'' AS {VIOLATIONS}"
    )
    drop_steps = {}
    if has_parent:
        rows = has_parent(rows, "_has_parent")
        drop_steps[table.parent.key] = _ValidationStep(ORPHAN, "NOT _has_parent")
    if column := table.drop_unless_positive:
        drop_steps[column] = _ValidationStep(
            f"no_{column}", f"({quoted(column)} > 0) IS NOT TRUE"
        )

    prerequisite_rules = [
        rule for rule in table.rules_named("cast") if rule.column in drop_steps
    ]
    steps = [
        _build_rejection_step(INVALID, prerequisite_rules),
        *drop_steps.values(),
        _build_rejection_step(INVALID, table.rules),
    ]
    return _apply_steps(rows, steps).drop("_has_parent")


def _split_conflict_candidates(
    staged: DataFrame, table: Table, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into those with guaranteed unique keys and those that may conflict."""
    mark = _build_conflict_marker(
        staged, table, partial(converted_value, table), scratch
    )

    def filter_rows(rows: DataFrame, may_conflict: bool) -> DataFrame:
        return (
            mark(rows, "_rival").where(F.col("_rival") == may_conflict).drop("_rival")
        )

    return filter_rows(repartition_if_small(staged, ROW_NO), False), filter_rows(
        staged, True
    )


def _defer_conflict_candidates(
    rows: DataFrame, staged: DataFrame, table: Table, scratch: Scratch
) -> DataFrame:
    """Defer rows that passed validation but may have a key conflict."""
    key_cols = (table.key, *table.alternate_keys)
    keys_df = staged.select(
        ROW_NO, *(converted_value(table, key).alias(key) for key in key_cols)
    )
    mark = _build_conflict_marker(keys_df, table, F.col, scratch)
    return _apply_steps(
        mark(rows, "_rival"), [_ValidationStep(_DEFERRED, "_rival")]
    ).drop("_rival")


def _build_conflict_marker(
    source: DataFrame,
    table: Table,
    get_typed_value: Callable[[str], Column],
    scratch: Scratch,
) -> Marker:
    """Build a marker that flags rows that may share a key with another row of ``source``.

    ``get_typed_value`` must resolve a key's typed value in both ``source`` and the rows being
    marked. Non-integer keys are hashed; a collision only causes a harmless false positive.
    """

    def to_numeric_id(column: str) -> Column:
        value = get_typed_value(column)
        return value.cast("bigint") if _is_integer(table, column) else hashed_id(value)

    keys = [to_numeric_id(column) for column in (table.key, *table.alternate_keys)]
    candidate_ids = IdSet.possibly_repeated(source, F.explode(F.array(*keys)), scratch)
    markers = {
        f"_shares_{i}": candidate_ids.marker(source, key, scratch)
        for i, key in enumerate(keys)
    }

    def mark_candidates(rows: DataFrame, flag: str) -> DataFrame:
        for key_flag, mark in markers.items():
            rows = mark(rows, key_flag)
        return rows.withColumn(flag, F.expr(" OR ".join(markers))).drop(*markers)

    return mark_candidates


def _is_integer(table: Table, column: str) -> bool:
    return table.field(column).conversion.sql_type in ("int", "bigint")


def _resolve_key_conflicts(
    rows: DataFrame,
    table: Table,
    existing: DataFrame | None,
    mark: Callable[..., DataFrame],
) -> DataFrame:
    """Check validated rows for uniqueness (steps 5 and 6), using ``mark`` to flag duplicates."""
    output_cols = rows.columns
    if column := table.drop_repeats_of:
        rows = _mark_duplicates(rows, column, existing, mark)
        rows = _apply_steps(
            rows, [_ValidationStep(f"repeated_{column}", quoted(_taken(column)))]
        )

    key_rules = []
    for column in (table.key, *table.unique):
        rows = _mark_duplicates(rows, column, existing, mark)
        rule_name = "primary_key" if column == table.key else "unique"
        key_rules.append(Rule(rule_name, column, f"NOT {quoted(_taken(column))}"))
    return _apply_steps(rows, [_build_rejection_step(REPEATED_KEY, key_rules)]).select(
        *output_cols
    )


def _reject_unmatched_lookups(
    rows: DataFrame, lookup: Table, lookup_marker: Marker
) -> DataFrame:
    """Reject rows with no match in the lookup table (step 7), after key conflicts are resolved."""
    outcome = f"unknown_{lookup.key.removesuffix('_id')}"
    rejection_step = _build_rejection_step(
        outcome, [Rule("foreign_key", lookup.key, "_known")]
    )
    return _apply_steps(lookup_marker(rows, "_known"), [rejection_step]).drop("_known")


def _mark_none(rows: DataFrame, _key: Column, flag: str) -> DataFrame:
    return rows.withColumn(flag, F.lit(False))


def _taken(column: str) -> str:
    return f"_{column}_taken"


def _mark_duplicates(
    rows: DataFrame,
    column: str,
    existing: DataFrame | None,
    mark: Callable[..., DataFrame],
) -> DataFrame:
    """Flag rows whose ``column`` value occurs in ``existing`` or in an earlier loadable row."""
    flag = _taken(column)
    rows = mark(rows, F.when(is_loaded(), F.col(column)), flag)
    if existing is None:
        return rows
    rows = mark_matched(rows, existing, column, "_exists")
    return rows.withColumn(flag, F.col(flag) | F.col("_exists")).drop("_exists")


def _build_rejection_step(outcome: str, rules: Sequence[Rule]) -> _ValidationStep:
    """Build a step that rejects rows violating any of ``rules`` and lists their violations."""
    labels = (
        f"IF({rule.broken}, {sql_literal(f'{rule.column}:{rule.name}')}, NULL)"
        for rule in rules
    )
    any_violated = " OR ".join(rule.broken for rule in rules) or "false"
    return _ValidationStep(
        outcome, any_violated, f"concat_ws({', '.join([sql_literal(','), *labels])})"
    )


def _apply_steps(rows: DataFrame, steps: Iterable[_ValidationStep]) -> DataFrame:
    """Assign the outcome of the first matching step to each row still marked as loaded."""
    unchanged = f"struct({FATE}, {VIOLATIONS})"
    branches = " ".join(
        f"WHEN {step.applies}"
        f" THEN struct({sql_literal(step.fate)} AS {FATE}, {step.violations} AS {VIOLATIONS})"
        for step in steps
    )
    outcome = F.expr(
        f"CASE WHEN NOT {_IS_LOADED_SQL} THEN {unchanged} {branches} ELSE {unchanged} END"
    )
    other_cols = [column for column in rows.columns if column not in (FATE, VIOLATIONS)]
    return rows.withColumn("_outcome", outcome).selectExpr(
        *map(quoted, other_cols), "_outcome.*"
    )

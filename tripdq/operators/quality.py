"""Quality suites: rules with a verdict and analyzers that only measure.

A suite is evaluated in a single grouped aggregation, so all of its checks share one scan of the
batch, and Spark's partial (map-side) aggregation keeps the shuffle down to one small row per
group and task. The aggregated row is then turned into one result row per check by a projection
(``inline`` of an array of structs), which needs no further shuffle.

Result columns: the ``by`` columns, then ``kind`` (``rule`` or ``analyzer``), ``rule_type``,
``column_name`` (as written in the suite), ``value DOUBLE``, ``outcome`` (``Passed`` or
``Failed``, NULL for analyzers) and ``reason`` (NULL, ``violated`` or ``missing_column``).
``value`` is the compliant fraction for ``ColumnValues`` and ``IsComplete``, and a count
otherwise. Suites built from a rule catalog also carry ``ruleset``, ``rule_id``, ``rule_name``
and ``description``.

Semantics:

* Column names resolve ignoring case. A column the batch lacks, or no column, gives value NULL and reason
  ``missing_column``; a rule on it fails, the other checks still run.
* ``ColumnValues``: NULL and NaN violate. ``IsComplete``: only NULL violates. Both pass with a
  NULL value on a group without rows. Verdicts compare counts, never ratios.
* ``RowCount`` counts every row, duplicates included; ``ColumnCount`` is the batch's width,
  derived columns included.
* ``DistinctValuesCount`` is exact and ignores NULL unless asked to approximate.
* An analyzer's threshold is ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tripdq.functions.values import resolve_name

RULE = "rule"
ANALYZER = "analyzer"

COLUMN_VALUES = "ColumnValues"
ROW_COUNT = "RowCount"
COLUMN_COUNT = "ColumnCount"
IS_COMPLETE = "IsComplete"
DISTINCT_VALUES_COUNT = "DistinctValuesCount"

PASSED = "Passed"
FAILED = "Failed"
VIOLATED = "violated"
MISSING_COLUMN = "missing_column"

CORE_COLUMNS = ("kind", "rule_type", "column_name", "value", "outcome", "reason")
NAME_COLUMNS = ("rule_name", "description")
ID_COLUMNS = ("ruleset", "rule_id")

_COMPARATORS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


@dataclass(frozen=True)
class Check:
    """One rule or analyzer of a suite."""

    kind: str
    rule_type: str
    column: str | None = None
    comparator: str | None = None
    low: float | None = None
    high: float | None = None
    threshold: float | None = None
    inclusive: bool = True
    approx: bool = False
    name: str | None = None
    description: str | None = None
    ruleset: str | None = None
    rule_id: int | None = None


def rule_values_between(col: str, low: float, high: float, inclusive: bool = True, **labels) -> Check:
    """Every value of ``col`` lies in ``[low, high]`` (or ``(low, high)`` if not inclusive)."""
    return Check(RULE, COLUMN_VALUES, col, "between", float(low), float(high), inclusive=inclusive, **labels)


def rule_row_count(op: str, n: float, **labels) -> Check:
    """The number of rows compares with ``n`` by ``op``."""
    return Check(RULE, ROW_COUNT, comparator=op, threshold=float(n), **labels)


def rule_column_count(op: str, n: float, **labels) -> Check:
    """The number of columns compares with ``n`` by ``op``."""
    return Check(RULE, COLUMN_COUNT, comparator=op, threshold=float(n), **labels)


def rule_is_complete(col: str, **labels) -> Check:
    """``col`` holds no NULL."""
    return Check(RULE, IS_COMPLETE, col, **labels)


def metric_distinct_count(col: str, approx: bool = False, **labels) -> Check:
    """Number of distinct non-NULL values of ``col``; estimated with HyperLogLog if ``approx``."""
    return Check(ANALYZER, DISTINCT_VALUES_COUNT, col, approx=approx, **labels)


def metric_row_count(**labels) -> Check:
    """Number of rows, recorded without a verdict."""
    return Check(ANALYZER, ROW_COUNT, **labels)


# The default suite: four rules and two analyzers.
DEFAULT_SUITE: tuple[Check, ...] = (
    rule_values_between("fare_amount", 0, 400000),
    rule_row_count(">", 100),
    rule_column_count(">", 5),
    rule_is_complete("VendorID"),
    metric_distinct_count("PULocationID"),
    replace(metric_row_count(), comparator=">", threshold=1000.0),
)

# A stricter suite, written as a rule document with names and descriptions.
STRICT_SPEC = {
    "Rules": [
        {
            "RowCount": "> 1000",
            "Name": "RowCountRule",
            "Description": "Ensure that the row count is greater than 1000",
        },
        {
            "ColumnValues": {"Column": "fare_amount", "Between": [1, 100]},
            "Name": "FareAmountRule",
            "Description": "Fare amount between 1 and 100",
        },
    ],
    "Analyzers": [
        {"DistinctValuesCount": {"Column": "PULocationID"}},
        {"RowCount": ">1000"},
    ],
}

_COMPARISON = re.compile(r"^\s*(>=|<=|==|!=|=|>|<)\s*([-+0-9.eE]+)\s*$")


def _parse_comparison(text: str) -> tuple[str, float]:
    m = _COMPARISON.match(str(text))
    if not m:
        raise ValueError(f"cannot read comparison {text!r}")
    return m.group(1), float(m.group(2))


def suite_from_spec(spec: dict) -> tuple[Check, ...]:
    """Build a suite from a rule document with ``Rules`` and ``Analyzers`` lists.

    Each entry names one check type; ``Name`` and ``Description`` are carried into the results.
    """
    checks = []
    for kind, key in ((RULE, "Rules"), (ANALYZER, "Analyzers")):
        for entry in spec.get(key, []):
            labels = {"name": entry.get("Name"), "description": entry.get("Description")}
            types = [t for t in entry if t not in ("Name", "Description")]
            if len(types) != 1:
                raise ValueError(f"a check needs exactly one type, got {types}")
            rule_type, arg = types[0], entry[types[0]]
            if rule_type in (ROW_COUNT, COLUMN_COUNT):
                op, n = _parse_comparison(arg)
                checks.append(Check(kind, rule_type, comparator=op, threshold=n, **labels))
            elif rule_type == COLUMN_VALUES:
                low, high = arg["Between"]
                checks.append(Check(kind, rule_type, arg["Column"], "between", float(low), float(high), **labels))
            elif rule_type in (IS_COMPLETE, DISTINCT_VALUES_COUNT):
                column = arg["Column"] if isinstance(arg, dict) else arg
                checks.append(Check(kind, rule_type, column, **labels))
            else:
                raise ValueError(f"unknown check type {rule_type!r}")
    return tuple(checks)


STRICT_SUITE: tuple[Check, ...] = suite_from_spec(STRICT_SPEC)

def _number(v) -> float | None:
    """A catalog bound as a float; NULL and NaN mean no bound."""
    return None if v is None or v != v else float(v)


def suites_from_catalog(rules: DataFrame) -> dict[str, tuple[Check, ...]]:
    """Read a rule catalog table into one suite per ``ruleset``.

    Columns: ``rule_id, ruleset, kind, rule_type, column_name, comparator, min_value, max_value,
    threshold, rule_name, description``. The catalog describes the plan to build, so it is read
    on the driver.
    """
    suites: dict[str, list[Check]] = {}
    for r in sorted(rules.collect(), key=lambda r: r["rule_id"]):
        check = Check(
            kind=r["kind"],
            rule_type=r["rule_type"],
            column=r["column_name"],
            comparator=r["comparator"],
            low=_number(r["min_value"]),
            high=_number(r["max_value"]),
            threshold=_number(r["threshold"]),
            name=r["rule_name"],
            description=r["description"],
            ruleset=r["ruleset"],
            rule_id=r["rule_id"],
        )
        suites.setdefault(r["ruleset"], []).append(check)
    return {k: tuple(v) for k, v in suites.items()}


def _compare(value: Column, op: str | None, threshold: float | None) -> Column:
    if op not in _COMPARATORS or threshold is None:
        raise ValueError(f"a rule needs a comparator and a threshold, got {op!r} {threshold!r}")
    return _COMPARATORS[op](value, F.lit(float(threshold)))


def _in_range(c: Column, check: Check, floating: bool) -> Column:
    """Row-level predicate of a ColumnValues check; NULL and NaN count as violations."""
    if check.comparator in (None, "between"):
        if check.inclusive:
            ok = (c >= F.lit(check.low)) & (c <= F.lit(check.high))
        else:
            ok = (c > F.lit(check.low)) & (c < F.lit(check.high))
    else:
        ok = _compare(c, check.comparator, check.threshold)
    if floating:
        ok = ok & ~F.isnan(c)
    return F.coalesce(ok, F.lit(False))


@dataclass
class SuitePlan:
    """The aggregates a suite needs, and how to turn them into result rows."""

    suite: tuple[Check, ...]
    aggregates: dict[str, Column]
    counters: list[str]
    resolved: list[str | None]

    def result_structs(self, width: int) -> list[Column]:
        n = F.col("__rows")
        structs = []
        for i, check in enumerate(self.suite):
            column = self.resolved[i]
            missing = column is None and check.rule_type not in (ROW_COUNT, COLUMN_COUNT)
            value: Column
            verdict: Column | None = None
            if missing:
                value = F.lit(None).cast("double")
            elif check.rule_type in (COLUMN_VALUES, IS_COMPLETE):
                good = F.col(f"__good{i}")
                value = F.try_divide(good.cast("double"), n.cast("double"))
                verdict = good == n
            elif check.rule_type == ROW_COUNT:
                value = n.cast("double")
                if check.kind == RULE:
                    verdict = _compare(n, check.comparator, check.threshold)
            elif check.rule_type == COLUMN_COUNT:
                value = F.lit(float(width))
                if check.kind == RULE:
                    verdict = _compare(F.lit(width), check.comparator, check.threshold)
            elif check.rule_type == DISTINCT_VALUES_COUNT:
                value = F.col(f"__distinct{i}").cast("double")
                if check.kind == RULE:
                    verdict = _compare(F.col(f"__distinct{i}"), check.comparator, check.threshold)
            else:
                raise ValueError(f"unknown check type {check.rule_type!r}")

            if check.kind == RULE:
                if missing:
                    outcome, reason = F.lit(FAILED), F.lit(MISSING_COLUMN)
                else:
                    outcome = F.when(verdict, F.lit(PASSED)).otherwise(F.lit(FAILED))
                    reason = F.when(verdict, F.lit(None).cast("string")).otherwise(F.lit(VIOLATED))
            else:
                outcome = F.lit(None).cast("string")
                reason = F.lit(MISSING_COLUMN if missing else None).cast("string")
            structs.append(
                F.struct(
                    F.lit(check.ruleset).cast("string").alias("ruleset"),
                    F.lit(check.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(check.kind).alias("kind"),
                    F.lit(check.rule_type).alias("rule_type"),
                    F.lit(check.column).cast("string").alias("column_name"),
                    value.cast("double").alias("value"),
                    outcome.alias("outcome"),
                    reason.alias("reason"),
                    F.lit(check.name).cast("string").alias("rule_name"),
                    F.lit(check.description).cast("string").alias("description"),
                )
            )
        return structs


def plan_suite(schema: StructType, suite: tuple[Check, ...] | list[Check]) -> SuitePlan:
    """Work out the aggregate columns that evaluate ``suite`` over a frame of ``schema``."""
    suite = tuple(suite)
    columns = schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    aggregates: dict[str, Column] = {"__rows": F.count(F.lit(1))}
    counters = ["__rows"]
    resolved: list[str | None] = []
    for i, check in enumerate(suite):
        column = resolve_name(columns, check.column) if check.column else None
        resolved.append(column)
        if column is None:
            continue
        c = F.col(column)
        if check.rule_type == COLUMN_VALUES:
            floating = isinstance(types[column], (DoubleType, FloatType))
            aggregates[f"__good{i}"] = F.count_if(_in_range(c, check, floating))
            counters.append(f"__good{i}")
        elif check.rule_type == IS_COMPLETE:
            aggregates[f"__good{i}"] = F.count(c)
            counters.append(f"__good{i}")
        elif check.rule_type == DISTINCT_VALUES_COUNT:
            aggregates[f"__distinct{i}"] = (
                F.approx_count_distinct(c, 0.01) if check.approx else F.count_distinct(c)
            )
            counters.append(f"__distinct{i}")
    return SuitePlan(suite, aggregates, counters, resolved)


def result_columns(details: bool = False, ids: bool = False) -> tuple[str, ...]:
    cols = CORE_COLUMNS + (NAME_COLUMNS if details else ())
    return (ID_COLUMNS + cols) if ids else cols


def suite_rows(
    aggregated: DataFrame,
    plan: SuitePlan,
    width: int,
    by: tuple[str, ...] | list[str] = (),
    details: bool = False,
    ids: bool = False,
) -> DataFrame:
    """Turn one aggregated row per group into one result row per check and group."""
    exploded = aggregated.select(*by, F.inline(F.array(*plan.result_structs(width))))
    if ids:
        return exploded.select(*ID_COLUMNS, *by, *result_columns(details))
    return exploded.select(*by, *result_columns(details))


def evaluate_suite(
    df: DataFrame,
    suite: tuple[Check, ...] | list[Check] = DEFAULT_SUITE,
    by: tuple[str, ...] | list[str] = (),
    expected: DataFrame | None = None,
    details: bool = False,
    ids: bool = False,
) -> DataFrame:
    """Evaluate ``suite`` over ``df``, once per group of ``by`` (once overall if empty).

    ``expected`` is an optional frame of ``by`` keys that must be reported: a key without rows
    then gets counts of zero (so a missing day fails its row-count rule), and groups outside it
    are not reported. ``details`` adds ``rule_name`` and ``description``; ``ids`` puts
    ``ruleset`` and ``rule_id`` first.
    """
    by = list(by)
    plan = plan_suite(df.schema, suite)
    if not by and all(check.rule_type == COLUMN_COUNT for check in plan.suite):
        # The schema alone answers these checks, so no row is read.
        aggregated = df.sparkSession.range(1).select()
    else:
        aggregated = df.groupBy(*by).agg(*[c.alias(n) for n, c in plan.aggregates.items()])
    if expected is not None:
        aggregated = expected.select(*by).join(aggregated, on=by, how="left")
        aggregated = aggregated.fillna(0, subset=plan.counters)
    return suite_rows(aggregated, plan, len(df.columns), by, details, ids)


def rows_breaking(df: DataFrame, suite: tuple[Check, ...] | list[Check], keep: list[Column]) -> DataFrame:
    """The rows of ``df`` that break row-level rules: one row for each rule and row that breaks it.

    Returns ``ruleset``, ``rule_id`` and ``rule_name``, then the ``keep`` columns and ``value``, the offending number, NULL if
    missing. All rules share one scan without a shuffle. Analyzers, rules on whole groups, rules
    on columns that ``df`` lacks and ranges without both bounds list nothing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    # The NULL keeps the type when no rule applies.
    found = [F.lit(None).cast("struct<ruleset: string, rule_id: bigint, rule_name: string, value: double>")]
    for check in suite:
        column = resolve_name(df.columns, check.column) if check.column else None
        ranged = check.rule_type == COLUMN_VALUES and check.low is not None and check.high is not None
        if check.kind != RULE or column is None or not (ranged or check.rule_type == IS_COMPLETE):
            continue
        c = F.col(column)
        broken = ~_in_range(c, check, isinstance(types[column], (DoubleType, FloatType))) if ranged else c.isNull()
        labels = [F.lit(check.ruleset).cast("string").alias("ruleset"), F.lit(check.rule_id).cast("bigint").alias("rule_id"), F.lit(check.name).cast("string").alias("rule_name")]
        found.append(F.when(broken, F.struct(*labels, (c if ranged else F.lit(None)).cast("double").alias("value"))))
    broken_rules = F.explode(F.array_compact(F.array(*found))).alias("__rule")
    names = [f"__keep{i}" for i in range(len(keep))]
    rows = df.select(*[c.alias(n) for c, n in zip(keep, names)], broken_rules)
    kept = df.select(*keep).columns
    return rows.select("__rule.ruleset", "__rule.rule_id", "__rule.rule_name", *[F.col(n).alias(k) for n, k in zip(names, kept)], "__rule.value")


def evaluate_named_suite(df: DataFrame, spec: dict, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Evaluate a suite given as a rule document, carrying each check's name and description."""
    return evaluate_suite(df, suite_from_spec(spec), by, details=True)

"""Rule-driven row checks.

Rules are rows of a configuration table: ``name``, ``constraint`` (a SQL
boolean expression over one typed table) and ``tag`` (which table the rule is
for). A rule passes a row when its predicate is true; false and NULL both fail,
so an optional column must say ``x IS NULL OR ...``.

Every rule of a table is evaluated in one projection over one scan, whatever
the number of rules; counts for all rules come from one aggregate with partial
aggregation, so the check costs one pass over the data and a tiny merge.

The rule table itself is configuration: it is small, read once and turned into
``Column`` expressions on the driver, where Catalyst also validates each one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.rule_functions import register_rule_functions

RULE_SCHEMA = "name STRING, `constraint` STRING, tag STRING"


class RuleError(ValueError):
    """A rule set that cannot be applied: a repeated name or an invalid predicate."""


class QualityGateError(RuntimeError):
    """Raised by ``require_valid`` when rows break their rules; carries the counts."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Rule:
    name: str
    constraint: str
    level: str = "row"

    def passes(self) -> Column:
        """True when the row passes; NULL counts as a failure."""
        return F.coalesce(F.expr(self.constraint).cast("boolean"), F.lit(False))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, F.lit(r"\s"), F.lit("")) == F.lit(""))


def rules_for_tag(rules: DataFrame, tag: str) -> DataFrame:
    """The rules whose tag equals ``tag`` exactly; fails when a name repeats under it.

    Returns ``name, constraint``. An unknown tag gives no rows.
    """
    picked = rules.where(F.col("tag") == F.lit(tag)).select("name", "constraint")
    repeated = picked.groupBy("name").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise RuleError(f"rule name {repeated[0]['name']!r} appears more than once under tag {tag!r}")
    return picked


def rule_level(target: DataFrame, constraint: str) -> str | None:
    """What the text is a condition on: single rows (``row``), whole columns (``column``) or neither.

    The analyzer decides, against the target's schema; no data is read.
    """
    try:
        dtype = target.select(F.expr(constraint).alias("_rule")).schema["_rule"].dataType
    except (AnalysisException, ParseException):
        return None
    if not isinstance(dtype, (T.BooleanType, T.NullType)):
        return None
    for level, test in (("row", target.where), ("column", target.agg)):
        try:
            test(F.expr(constraint))
            return level
        except AnalysisException:
            continue
    return None


def rule_status(
    rules: DataFrame,
    targets: Mapping[str, tuple[str, DataFrame]],
) -> DataFrame:
    """Check every rule before use.

    ``targets`` maps a tag to ``(table_name, typed DataFrame)``. One row per rule
    row with ``target_table`` and ``status``, the first that applies:
    ``unknown_tag``, ``missing_field`` (blank name or constraint),
    ``duplicate_name`` (another row with the same tag and name), ``invalid``
    (not a boolean SQL expression over the target), else ``ok``.

    Tags, names and repeats are decided in Spark; only the predicates of rows
    that reach the last test are compiled on the driver, against the target's
    schema (no data is read for that).
    """
    spark = rules.sparkSession
    register_rule_functions(spark)
    tag_map = F.create_map(*[x for tag, (table, _) in targets.items() for x in (F.lit(tag), F.lit(table))])
    staged = (
        rules.select("tag", "name", "constraint")
        .withColumn("target_table", F.try_element_at(tag_map, F.col("tag")))
        .withColumn("_same_name", F.count(F.lit(1)).over(Window.partitionBy("tag", "name")))
        .withColumn(
            "status",
            F.when(F.col("target_table").isNull(), F.lit("unknown_tag"))
            .when(_blank(F.col("name")) | _blank(F.col("constraint")), F.lit("missing_field"))
            .when(F.col("_same_name") > 1, F.lit("duplicate_name")),
        )
        .drop("_same_name")
    )
    # Only distinct (tag, constraint) pairs still undecided need compiling.
    pending = staged.where(F.col("status").isNull()).select("tag", "constraint").distinct().collect()
    invalid = [
        (r["tag"], r["constraint"])
        for r in pending
        if rule_level(targets[r["tag"]][1], r["constraint"]) != "row"
    ]
    is_invalid = F.lit(False)
    for tag, constraint in invalid:
        is_invalid = is_invalid | ((F.col("tag") == F.lit(tag)) & (F.col("constraint") == F.lit(constraint)))
    return staged.withColumn(
        "status", F.coalesce(F.col("status"), F.when(is_invalid, F.lit("invalid")).otherwise(F.lit("ok")))
    )


def collect_rules(rules: DataFrame) -> list[tuple[str, str, str]]:
    """Read the rule table once: ``(tag, name, constraint)`` of rows with all three filled.

    The table is configuration of a few rows; exact copies count once.
    """
    register_rule_functions(rules.sparkSession)
    rows = (
        rules.where(~_blank(F.col("tag")) & ~_blank(F.col("name")) & ~_blank(F.col("constraint")))
        .select("tag", "name", "constraint")
        .distinct()
        .collect()
    )
    return [(r["tag"], r["name"], r["constraint"]) for r in rows]


def rules_from(
    collected: Sequence[tuple[str, str, str]], tag: str, target: DataFrame | None = None, levels: Sequence[str] = ("row",)
) -> list[Rule]:
    """The rules of one tag from ``collect_rules`` output, sorted by name.

    Rules that are no condition over ``target``, of one of the ``levels``, are left out, as
    ``rule_status`` reports. Of the others, two different predicates under one name raise ``RuleError``.
    """
    found: dict[str, Rule] = {}
    for t, name, constraint in collected:
        level = "row" if t != tag or target is None else rule_level(target, constraint)
        if t != tag or level not in levels:
            continue
        if name in found and found[name].constraint != constraint:
            raise RuleError(f"rule {name!r} of tag {tag!r} has two different predicates")
        found[name] = Rule(name, constraint, level)
    return [found[name] for name in sorted(found)]


def load_rules(rules: DataFrame, tag: str, target: DataFrame | None = None) -> list[Rule]:
    """The rules of one tag, ready to apply, sorted by name (see ``rules_from``).

    Rows with a blank name or constraint are skipped and exact copies count once.
    """
    return rules_from(collect_rules(rules), tag, target)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row breaks, ascending; empty when all pass."""
    ordered = sorted(rules, key=lambda r: r.name)
    if not ordered:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in ordered]))


def flag_rules(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> DataFrame:
    """Keep every row and add the sorted list of rules it breaks (warn mode)."""
    return df.withColumn(column, failed_rules(rules))


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def drop_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows that pass every rule; repeated rows stay repeated."""
    return df.where(all_pass(rules))


def quarantine(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, quarantined); quarantined rows name the rules they broke."""
    good = df.where(all_pass(rules))
    bad = df.where(~all_pass(rules)).withColumn(column, failed_rules(rules))
    return good, bad


def rule_metrics(df: DataFrame, rules: Sequence[Rule], tag: str) -> DataFrame:
    """Passed and failed row counts per rule: ``tag, rule, passed, failed``.

    One aggregate over one scan for all rules; every row counts, repeats included.
    """
    spark = df.sparkSession
    if not rules:
        return spark.createDataFrame([], "tag STRING, rule STRING, passed BIGINT, failed BIGINT")
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)
    ]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(tag).alias("tag"),
                F.lit(r.name).alias("rule"),
                F.col(f"_p{i}").cast("bigint").alias("passed"),
                (F.col("_rows") - F.col(f"_p{i}")).cast("bigint").alias("failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def observe_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, Observation]:
    """The same rows, which count the rules' results as they are written.

    ``observed_metrics`` gives the counts once an action has run over the returned frame.
    """
    observation, flags = Observation(), {f"_p{i}": r.passes() for i, r in enumerate(rules)}
    counts = [F.count_if(F.col(c)).alias(c) for c in flags]
    return df.withColumns(flags).observe(observation, F.count(F.lit(1)).alias("rows"), *counts).select(*df.columns), observation


def observed_metrics(spark: SparkSession, observation: Observation, rules: Sequence[Rule], tag: str) -> DataFrame:
    """``rule_metrics`` from what was observed during a write."""
    counts = observation.get
    rows = [(tag, r.name, counts[f"_p{i}"], counts["rows"] - counts[f"_p{i}"]) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, "tag STRING, rule STRING, passed BIGINT, failed BIGINT")


def rule_report(df: DataFrame, rules: Sequence[Rule], tag: str) -> DataFrame:
    """Result of rules on rows and on whole columns: ``tag, rule, level, failed, passed``.

    All are tested in one aggregate. ``failed`` counts the rows that break a row rule and
    is NULL for a column rule, which is tested once; one that gives NULL has not passed.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "tag STRING, rule STRING, level STRING, failed BIGINT, passed BOOLEAN")
    results = df.agg(*[(F.count_if(~r.passes()) if r.level == "row" else r.passes()).alias(f"_{i}") for i, r in enumerate(rules)])
    rows = [
        F.struct(
            F.lit(tag).alias("tag"),
            F.lit(r.name).alias("rule"),
            F.lit(r.level).alias("level"),
            (F.col(f"_{i}") if r.level == "row" else F.lit(None)).cast("bigint").alias("failed"),
            (F.col(f"_{i}") == 0 if r.level == "row" else F.col(f"_{i}")).alias("passed"),
        )
        for i, r in enumerate(rules)
    ]
    return results.select(F.inline(F.array(*rows)))


def failing_row_count(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: ``rows`` and ``failing_rows`` (rows breaking at least one rule)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~all_pass(rules)).cast("bigint").alias("failing_rows"),
    )


def require_valid(df: DataFrame, rules: Sequence[Rule], name: str = "table") -> None:
    """Raise ``QualityGateError`` with counts when any row breaks a rule."""
    report = [r.asDict() for r in rule_metrics(df, rules, name).collect()]
    bad = [r for r in report if r["failed"]]
    if bad:
        raise QualityGateError(f"{name}: rows break rules: {bad}", report)


@dataclass(frozen=True)
class ColumnCheck:
    """An assertion on a whole-column aggregate: ``value`` is an aggregate expression,
    ``passes`` a predicate on it, written over the column ``value``."""

    name: str
    value: Column
    passes: Column


def check_columns(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Evaluate column-level checks in one aggregate: ``check_name, value, passed``."""
    values = df.agg(*[c.value.cast("double").alias(f"_v{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.col(f"_v{i}").alias("value"),
                F.lit(None).cast("boolean").alias("passed"),
            )
            for i, c in enumerate(checks)
        ]
    )
    exploded = values.select(F.inline(rows))
    verdict = F.lit(None).cast("boolean")
    for c in checks:
        verdict = F.when(F.col("check_name") == F.lit(c.name), F.coalesce(c.passes, F.lit(False))).otherwise(verdict)
    return exploded.withColumn("passed", verdict)


def rules_table(spark: SparkSession, rows: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A rule table from ``(name, constraint, tag)`` tuples, with the rule schema."""
    return spark.createDataFrame(list(rows), RULE_SCHEMA)

"""Learning a quality suite from trusted rows, and keeping score of how it holds on others.

Learning reads the rows once: every column's counts and quantiles come from one aggregation, which
Spark combines in each task. What reaches the driver is one row, however large the batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tripdq.operators import quality as Q

#: Share of a column's values left out at each end before its usual range is measured, and the
#: sketch's size, which keeps the error of that share within 0.01 %.
TAIL, ACCURACY = 0.004, 10_000


def recommend_suite(df: DataFrame, by: tuple[str, ...] | list[str], least_share: float = 0.5) -> tuple[Q.Check, ...]:
    """Rules that the rows of ``df`` suggest; none for an empty ``df``.

    * ``IsComplete`` for each column without NULL.
    * ``ColumnValues`` for each numeric column without NULL or NaN. Its bounds lie one usual range, from the
      TAIL to the 1 - TAIL quantile, outside these quantiles, but within the values seen. So they
      hold at least 99 % of the values, and a few absurd ones do not stretch them.
    * ``RowCount`` of at least ``least_share`` of the smallest group of ``by``.

    Columns named in ``by`` get no rule.
    """
    columns = [f for f in df.schema.fields if f.name not in by]
    numeric = {f.name for f in columns if isinstance(f.dataType, NumericType)}
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(columns):
        c = F.col(f.name)
        aggregates.append(F.count(c).alias(f"known{i}"))
        if f.name in numeric:
            floating = isinstance(f.dataType, (DoubleType, FloatType))
            aggregates += [F.count_if(F.isnan(c) if floating else F.lit(False)).alias(f"nan{i}"), F.min(c).cast("double").alias(f"min{i}"), F.max(c).cast("double").alias(f"max{i}"),
                           F.percentile_approx(c.cast("double"), [TAIL, 1 - TAIL], ACCURACY).alias(f"usual{i}")]
    seen = df.agg(*aggregates).first()
    if not seen["rows"]:
        return ()
    smallest = df.groupBy(*by).count().agg(F.min("count")).first()[0]
    rules = [Q.rule_row_count(">=", max(1.0, least_share * smallest))]
    for i, f in enumerate(columns):
        if seen[f"known{i}"] < seen["rows"]:
            continue
        rules.append(Q.rule_is_complete(f.name))
        if f.name in numeric and not seen[f"nan{i}"]:
            low, high = seen[f"usual{i}"]
            rules.append(Q.rule_values_between(f.name, max(seen[f"min{i}"], 2 * low - high), min(seen[f"max{i}"], 2 * high - low)))
    return tuple(rules)


def suite_record(df: DataFrame, suite: tuple[Q.Check, ...], by: tuple[str, ...] | list[str]) -> DataFrame:
    """How each rule of ``suite`` held on the groups of ``df`` by ``by``.

    One row for each rule: ``rule_type``, ``column_name``, ``min_value``, ``max_value``, ``threshold``, and how
    many groups were checked and failed, both 0 if ``df`` has no rows.
    """
    numbered = [replace(rule, rule_id=i) for i, rule in enumerate(suite)]
    rules = df.sparkSession.createDataFrame(
        [(r.rule_id, r.rule_type, r.column, r.low, r.high, r.threshold) for r in numbered],
        "rule_id bigint, rule_type string, column_name string, min_value double, max_value double, threshold double")
    judged = Q.evaluate_suite(df, numbered, by, ids=True).groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("int").alias("checked"), F.count_if(F.col("outcome") == Q.FAILED).cast("int").alias("failed"))
    return rules.join(judged, "rule_id", "left").fillna(0, ["checked", "failed"]).drop("rule_id")

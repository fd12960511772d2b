"""Quality audit of raw trips, retention after cleaning, and quarantine.

A rule is a value: a name, a violation predicate and a tolerance.  The whole
rule set is evaluated in a single aggregate (one scan) instead of one count
per rule, and the verdicts come back as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import trip_duration_seconds
from cabmetrics.operators.cleaning import MAX_TRIP_SECONDS, clean_conditions, keep_condition


@dataclass(frozen=True)
class QualityRule:
    """A named audit rule.

    ``violation`` is true on a violating row (null counts as no violation).
    The rule passes when the issue count is strictly below
    ``tolerance * total_rows``; a tolerance of ``None`` demands zero issues.
    """

    name: str
    violation: Column
    tolerance: float | None


def audit_rules() -> list[QualityRule]:
    """The five audit rules over raw trips, with their tolerances."""
    pickup, dropoff = F.col("pickup_ts"), F.col("dropoff_ts")
    secs = trip_duration_seconds(pickup, dropoff)
    pax, dist, fare = F.col("passenger_count"), F.col("trip_distance"), F.col("fare_amount")
    return [
        QualityRule("Null pickup/dropoff times", pickup.isNull() | dropoff.isNull(), None),
        QualityRule(
            "Invalid trip duration", (dropoff <= pickup) | (secs > MAX_TRIP_SECONDS), 0.01
        ),
        QualityRule("Invalid passenger count", (pax < 1) | (pax > 10), 0.05),
        QualityRule("Negative trip distance", dist <= 0, 0.01),
        QualityRule("Invalid fare amount", (fare < 0) | (fare > 1000), 0.01),
    ]


def _issue_column(i: int) -> str:
    return f"issues_{i}"


def rule_counts(trips: DataFrame, rules: list[QualityRule]) -> list[Column]:
    """Aggregate expressions: one issue count per rule (bigint)."""
    return [F.count_if(r.violation).alias(_issue_column(i)) for i, r in enumerate(rules)]


def passed(issues: Column, total: Column, tolerance: float | None) -> Column:
    """Verdict of one rule from its issue count and the row count."""
    if tolerance is None:
        return issues == 0
    return issues < total * F.lit(tolerance)


def verdict_rows(counts: DataFrame, rules: list[QualityRule], total: str = "total_rows") -> DataFrame:
    """Turn one row of per-rule counts into one verdict row per rule."""
    structs = [
        F.struct(
            F.lit(r.name).alias("check_name"),
            F.col(_issue_column(i)).cast("long").alias("issue_count"),
            F.col(total).cast("long").alias("total_rows"),
            passed(F.col(_issue_column(i)), F.col(total), r.tolerance).alias("passed"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*structs)))


def quality_report(trips: DataFrame, rules: list[QualityRule] | None = None) -> DataFrame:
    """Audit ``trips`` against ``rules`` in one scan.

    Returns ``(check_name, issue_count, total_rows, passed)``, one row per
    rule in rule order.  A failing rule is reported, never raised.
    """
    rules = audit_rules() if rules is None else rules
    counts = trips.agg(F.count(F.lit(1)).alias("total_rows"), *rule_counts(trips, rules))
    return verdict_rows(counts, rules)


def _rule(name: str) -> QualityRule:
    return next(r for r in audit_rules() if r.name == name)


def check_null_times(trips: DataFrame) -> DataFrame:
    """Verdict: rows missing either timestamp; passes only at zero."""
    return quality_report(trips, [_rule("Null pickup/dropoff times")])


def check_duration(trips: DataFrame) -> DataFrame:
    """Verdict: drop-off not after pickup, or more than a day later; passes below 1%."""
    return quality_report(trips, [_rule("Invalid trip duration")])


def check_passengers(trips: DataFrame) -> DataFrame:
    """Verdict: fewer than 1 or more than 10 passengers; passes below 5%."""
    return quality_report(trips, [_rule("Invalid passenger count")])


def check_distance(trips: DataFrame) -> DataFrame:
    """Verdict: distance zero or below; passes below 1%."""
    return quality_report(trips, [_rule("Negative trip distance")])


def check_fare(trips: DataFrame) -> DataFrame:
    """Verdict: fare below 0 or above 1,000; passes below 1%."""
    return quality_report(trips, [_rule("Invalid fare amount")])


def retention_report(trips: DataFrame) -> DataFrame:
    """Rows before and after cleaning, in one scan.

    ``retained_pct`` is ``100 * cleaned / original`` rounded half up to two
    decimals, and null on empty input.
    """
    counts = trips.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count_if(keep_condition()).alias("cleaned_rows"),
    )
    return counts.select(
        "original_rows",
        "cleaned_rows",
        (F.col("original_rows") - F.col("cleaned_rows")).alias("removed_rows"),
        F.round(
            F.try_divide(F.col("cleaned_rows") * F.lit(100.0), F.col("original_rows")), 2
        ).alias("retained_pct"),
    )


def audit_metrics(rules: list[QualityRule] | None = None) -> list[Column]:
    """Aggregate expressions of a full audit: row count, kept rows, issues per rule.

    They can be computed by ``agg`` or observed (``DataFrame.observe``) while
    the rows flow into a write, so auditing costs no extra pass.
    """
    rules = audit_rules() if rules is None else rules
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(keep_condition()).alias("cleaned_rows"),
        *[F.count_if(r.violation).alias(_issue_column(i)) for i, r in enumerate(rules)],
    ]


def audit_frames(spark, counts: dict, rules: list[QualityRule] | None = None):
    """Verdicts and retention frames from the values of :func:`audit_metrics`."""
    rules = audit_rules() if rules is None else rules
    names = ["total_rows", "cleaned_rows", *[_issue_column(i) for i in range(len(rules))]]
    one = spark.createDataFrame(
        [tuple(int(counts[n]) for n in names)], ", ".join(f"{n} bigint" for n in names)
    )
    verdicts = verdict_rows(one, rules)
    retention = one.select(
        F.col("total_rows").alias("original_rows"),
        "cleaned_rows",
        (F.col("total_rows") - F.col("cleaned_rows")).alias("removed_rows"),
        F.round(
            F.try_divide(F.col("cleaned_rows") * F.lit(100.0), F.col("total_rows")), 2
        ).alias("retained_pct"),
    )
    return verdicts, retention


def file_quality_report(trips: DataFrame, file_col: str = "source_file") -> DataFrame:
    """The audit per delivered file, to find a bad delivery and hold it back.

    One row per file: its row count, the five issue counts, the rows that
    cleaning keeps, and how many rules fail with tolerances taken against the
    file's own row count.  Aggregated with partial (map-side) combining, so a
    file holding a large share of rows costs no more than any other.
    """
    rules = audit_rules()
    names = [
        "null_time_issues",
        "duration_issues",
        "passenger_issues",
        "distance_issues",
        "fare_issues",
    ]
    agg = trips.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(r.violation).alias(n) for r, n in zip(rules, names)],
        F.count_if(keep_condition()).alias("cleaned_rows"),
    )
    failed = None
    for r, n in zip(rules, names):
        f = F.when(passed(F.col(n), F.col("total_rows"), r.tolerance), 0).otherwise(1)
        failed = f if failed is None else failed + f
    return agg.select(
        file_col, "total_rows", *names, "cleaned_rows", failed.cast("int").alias("failed_checks")
    )


def quarantine_reasons() -> Column:
    """The cleaning conditions a row fails, in fixed order (empty when kept)."""
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in clean_conditions()])
    )


def quarantine_bad_rows(trips: DataFrame) -> DataFrame:
    """Rows cleaning removes, each with the list of conditions it fails.

    Kept rows plus quarantined rows are exactly the input.  All input columns
    are carried, plus ``reasons``.
    """
    return trips.filter(~keep_condition()).withColumn("reasons", quarantine_reasons())

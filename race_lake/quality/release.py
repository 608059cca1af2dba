"""Write-audit-publish checks that run before newly written tables become visible to readers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import first_match, all_not_null
from race_lake.storage.warehouse import Snapshot, Update

AUDIT_TABLE = "release_audit"

# These tables retain every key ever loaded, so a lower row count means history was lost.
_NON_SHRINKING_TABLES = (
    "fact_race_results",
    "dim_drivers",
    "dim_teams",
    "dim_circuits",
)
# ID columns that must be non-null for a fact's points to count toward each summary.
_SUMMARY_ID_COLUMNS = {
    "driver_performance_summary": ("driver_Id", "team_Id"),
    "team_performance_summary": ("team_Id",),
}
_ROUNDING_TOLERANCE = 1e-12


class AuditFailed(RuntimeError):
    """Raised when staged tables fail the audit and are not published."""


def audit_release(update: Update, table_keys: Mapping[str, Sequence[str]]) -> None:
    """Audit the tables in ``table_keys`` and add the results to the update. Raise on failure to block publishing."""
    audit_df = update.replace(
        AUDIT_TABLE,
        audit(update, update.warehouse.snapshot(update.release), table_keys),
    )
    if failures := audit_df.filter(all_not_null("problem")).collect():
        raise AuditFailed(
            "; ".join(sorted(f"{row.dataset}: {row.problem}" for row in failures))
        )


def audit(
    staged: Snapshot, previous: Snapshot, table_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per table with its metrics and first ``problem``: duplicate keys, lost rows or mismatched points."""
    metrics_df = reduce(
        DataFrame.union,
        (
            _compute_audit_metrics(staged, previous, name, key)
            for name, key in table_keys.items()
        ),
    )
    failure_conditions = {
        "repeated_keys": F.col("repeated_keys") > 0,
        "lost_rows": F.col("dataset").isin(*_NON_SHRINKING_TABLES)
        & (F.col("row_count") < F.col("previous_row_count")),
        "wrong_points": F.abs(F.col("points") - F.col("fact_points"))
        > _ROUNDING_TOLERANCE * F.col("absolute_points"),
    }
    return metrics_df.withColumn("problem", first_match(failure_conditions)).drop(
        "absolute_points"
    )


def _compute_audit_metrics(
    staged: Snapshot, previous: Snapshot, name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return a single row of audit metrics for a table. Metrics that do not apply are 0."""
    key_counts_df = staged.read(name).groupBy(*key_columns).count()
    metric_dfs = [
        key_counts_df.selectExpr(
            "count AS row_count", "int(count > 1) AS repeated_keys"
        )
    ]
    if name in previous:
        metric_dfs.append(
            previous.read(name).selectExpr("count(*) AS previous_row_count")
        )
    if name in _SUMMARY_ID_COLUMNS:
        facts_df = staged.read("fact_race_results").filter(
            all_not_null(*_SUMMARY_ID_COLUMNS[name])
        )
        metric_dfs.append(staged.read(name).selectExpr("total_points AS points"))
        metric_dfs.append(
            facts_df.selectExpr(
                "driver_Race_Points AS fact_points",
                "abs(fact_points) AS absolute_points",
            )
        )

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    metric_types = dict.fromkeys(
        ["row_count", "previous_row_count", "repeated_keys"], "long"
    )
    metric_types |= dict.fromkeys(
        ["points", "fact_points", "absolute_points"], "double"
    )
    agg_exprs = (
        F.zeroifnull(F.sum(metric if metric in combined_df.columns else F.lit(0)))
        .cast(data_type)
        .alias(metric)
        for metric, data_type in metric_types.items()
    )
    return combined_df.select(F.lit(name).alias("dataset"), *agg_exprs)

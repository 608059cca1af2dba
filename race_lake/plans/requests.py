"""Batch validation of run requests using the rules of ``RunConfig.check``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import first_match
from race_lake.plans.config import MODES, PROBLEMS
from race_lake.plans.datasets import DATASETS
from race_lake.sources.payloads import DEFAULT_BASE_URL, race_url


def validate_requests(
    requests_df: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return each request's run mode and either its first validation error (``problem``) or its source URL."""
    season = F.col("season_requested")
    race_round = F.col("round_requested")
    mode = F.coalesce("job_mode", F.lit("run"))
    refreshes_one = F.col("full_refresh").isNotNull()
    refreshes_all = F.col("full_refresh_all")
    failure_conditions = {
        "missing_parameter": season.isNull()
        | race_round.isNull()
        | (season == "")
        | (race_round == ""),
        "bad_mode": ~mode.isin(*MODES),
        "two_refreshes": refreshes_one & refreshes_all,
        "refresh_needs_run": (mode == "validate") & (refreshes_one | refreshes_all),
        "unknown_dataset": ~F.col("full_refresh").isin(*DATASETS),
    }
    problem = first_match({name: failure_conditions[name] for name in PROBLEMS})
    return requests_df.select(
        "request_id",
        mode.alias("run_mode"),
        problem.alias("problem"),
        F.when(problem.isNull(), race_url(base_url, season, race_round)).alias(
            "source_url"
        ),
    )

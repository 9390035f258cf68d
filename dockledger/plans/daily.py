"""The daily job: four stages, resumed on restart without repeating completed ones.

Each stage's tables and status are written to the lake in a single commit, so stages are atomic
even if the job is interrupted. Scheduling is left to an orchestrator.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dockledger.model.star import Model
from dockledger.operators.stacking import union_by_name, table_row_counts
from dockledger.plans.build import SILVER_AND_GOLD, rebuild
from dockledger.plans.publish import publish_gold_tables
from dockledger.quality.gates import QUALITY_REPORT, failed_checks, standard_checks
from dockledger.schemas import BRONZE, GOLD
from dockledger.sources.lake import Lake

# Stages in execution order, with the maximum number of attempts per run.
MAX_ATTEMPTS = {"ingest": 2, "transform": 2, "gate": 1, "publish": 2}
STAGE_OUTPUTS = {
    "ingest": tuple(BRONZE),
    "transform": SILVER_AND_GOLD,
    "gate": (QUALITY_REPORT,),
    "publish": tuple(GOLD),
}


def run_daily(
    lake: Lake,
    published: Lake,
    run_id: str,
    ingest: Callable[[Lake], object],
    transform: Callable[[Lake], object] = rebuild,
) -> DataFrame:
    """Start run ``run_id``, or resume it if it is the latest run recorded in ``lake``.

    ``ingest`` writes the bronze tables (see `load_bronze`) and ``transform`` writes silver and
    gold. Errors in either propagate, and the stage is retried on the next invocation. Returns
    each stage's ``position``, ``attempts``, ``status`` and output ``row_count``.
    """
    if lake.notes.get("run_id") != run_id:
        initial_state = {"attempts": 0, "status": "skipped", "stored": False}
        lake.notes |= {
            "run_id": run_id,
            "stages": {stage: dict(initial_state) for stage in MAX_ATTEMPTS},
        }
    actions = {
        "ingest": lambda: ingest(lake),
        "transform": lambda: transform(lake),
        "gate": lambda: lake.replace(
            QUALITY_REPORT, standard_checks(Model(lake.spark, lake))
        ),
        "publish": lambda: publish_gold_tables(lake, published, run_id),
    }
    for stage, state in lake.notes["stages"].items():
        if state["status"] != "succeeded" and state["attempts"] < MAX_ATTEMPTS[stage]:
            # Record the attempt as failed up front, so that it also counts if the job is killed.
            state |= {"attempts": state["attempts"] + 1, "status": "failed"}
            lake.commit()
            actions[stage]()
            gate_failed = stage == "gate" and failed_checks(lake[QUALITY_REPORT])
            state |= {
                "status": "failed" if gate_failed else "succeeded",
                "stored": True,
            }
            lake.commit()
        if state["status"] != "succeeded":
            break
    return stage_report(lake)


def run_succeeded(lake: Lake) -> bool:
    """Return whether every stage of the lake's latest run succeeded."""
    return all(
        state["status"] == "succeeded" for state in lake.notes["stages"].values()
    )


def stage_report(lake: Lake) -> DataFrame:
    """Return one row per stage of the lake's latest run."""
    stage_dfs = []
    for position, (stage, state) in enumerate(lake.notes["stages"].items(), start=1):
        if state["stored"]:
            counts = table_row_counts(lake.select(STAGE_OUTPUTS[stage]))
        else:
            counts = lake.spark.sql("SELECT 0L AS row_count")
        stage_dfs.append(
            counts.select(
                lit(stage).alias("stage"),
                lit(position).alias("position"),
                lit(state["attempts"]).alias("attempts"),
                lit(state["status"]).alias("status"),
                F.sum("row_count").alias("row_count"),
            )
        )
    return union_by_name(stage_dfs)

"""Write-audit-publish: readers see a load only after it has passed the quality gate."""

from pyspark.sql import DataFrame

from dockledger.model.star import Model
from dockledger.plans.build import CLUSTERING
from dockledger.quality.gates import check_and_record, enforce
from dockledger.schemas import GOLD
from dockledger.sources.compaction import compact_table
from dockledger.sources.lake import Lake


def validate_and_publish(
    staging: Lake, model: Model, published: Lake, load_id: int | str
) -> DataFrame:
    """Validate the load built in ``staging``, publish it, and return the quality report.

    A failed check raises `GateFailure` and nothing is published. In either case, ``staging``
    retains the load's tables and report for inspection.
    """
    report = check_and_record(staging, model)
    enforce(report)
    publish_gold_tables(staging, published, load_id)
    return report


def publish_gold_tables(staging: Lake, published: Lake, load_id: int | str) -> None:
    """Atomically switch the readers and views of ``published`` to the six staged gold tables.

    Tables modified since they were built are compacted first, so readers always get a single
    folder of plain Parquet per table. No other data is copied.
    """
    for name in GOLD:
        if len(staging.folders(name)) > 1:
            compact_table(staging, name, sort_by=CLUSTERING.get(name, ()))
    published.adopt(staging, GOLD)
    published.notes["load"] = load_id
    published.commit()


def get_published_load(published: Lake) -> int | str | None:
    """Return the ID of the currently published load, if any."""
    return published.notes.get("load")

"""Periodic table maintenance: compact files, expire old snapshots and find orphan files.

Maintenance removes files from the table but does not physically delete them by default. Paths that
are safe to delete are written to a manifest under the table's ``_garbage`` directory. If the caller
provides a ``delete`` function, executors call it on each partition of that manifest.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.utc import timestamp_lit
from gaugehouse.maintenance.compaction import compact
from gaugehouse.operators.files import ORPHAN_AGE, CompactionPolicy
from gaugehouse.operators.snapshots import ExpiryPolicy, get_expiry_cutoffs
from gaugehouse.sources import swaps
from gaugehouse.sources.history import VersionedTable
from gaugehouse.sources.scratch import save
from gaugehouse.sources.storage import list_objects
from gaugehouse.sources.tables import CatalogTable

logger = logging.getLogger(__name__)

DeleteFn = Callable[[Iterable[str]], None]

OK = "ok"
FAILED = "failed"
NOT_APPLICABLE = "not_applicable"

# Rewrites and aborted writes leave files in these paths, which Spark's file listing skips.
_HIDDEN_PATH_GLOBS = (
    f"{swaps.STAGED}/*",
    f"{swaps.REPLACED}/*",
    "_temporary/*",
    "_temporary/*/_temporary/*",
)
_DELETES_PER_TASK = 1000


class NotApplicableError(Exception):
    """Raised when a maintenance step does not apply to the table type."""


@dataclass(frozen=True)
class MaintenancePolicy:
    """Settings for compaction, snapshot expiry and orphan file removal."""

    compaction: CompactionPolicy = CompactionPolicy()
    expiry: ExpiryPolicy = ExpiryPolicy()
    orphan_age: timedelta = ORPHAN_AGE


class StepResult(NamedTuple):
    """Result of a maintenance step: ``ok`` with a summary, or another status with the reason."""

    step_no: int
    step: str
    status: str
    detail: str


def maintain(
    table: CatalogTable,
    as_of: datetime,
    policy: MaintenancePolicy = MaintenancePolicy(),
    delete: DeleteFn | None = None,
    after_step: Callable[[StepResult], object] = logger.info,
) -> list[StepResult]:
    """Run the maintenance steps in order. A failed step is reported and does not stop the rest."""
    steps = {
        "compact": lambda: "merged {} files into {}".format(
            *compact(table, policy.compaction)
        ),
        "expire": lambda: expire(table, as_of, policy.expiry, delete),
        "remove_orphans": lambda: remove_orphans(
            table, as_of, policy.orphan_age, delete
        ),
    }
    results = []
    for step_no, (step, run_step) in enumerate(steps.items(), start=1):
        try:
            if not table.is_plain:
                raise NotApplicableError(
                    "the table's own format or writer manages its files"
                )
            results.append(StepResult(step_no, step, OK, run_step()))
        except NotApplicableError as reason:
            results.append(StepResult(step_no, step, NOT_APPLICABLE, str(reason)))
        except Exception as error:
            logger.exception("step %s failed on %s", step, table.name)
            results.append(
                StepResult(step_no, step, FAILED, f"{type(error).__name__}: {error}")
            )
        after_step(results[-1])
    return results


def expire(
    table: CatalogTable,
    as_of: datetime,
    policy: ExpiryPolicy = ExpiryPolicy(),
    delete: DeleteFn | None = None,
) -> str:
    """Drop expired snapshots from the table, along with the files that only they reference."""
    if not isinstance(table, VersionedTable):
        raise NotApplicableError("the table keeps no history")
    swaps.recover_pending_swaps(table)
    cutoff_row = (
        get_expiry_cutoffs(table.snapshots(), as_of, policy)
        .select(F.unix_micros("horizon"))
        .first()
    )
    if cutoff_row is None:
        return "nothing to expire"
    return _clean_up_files(
        table, table.forget_before(F.timestamp_micros(F.lit(cutoff_row[0]))), delete
    )


def remove_orphans(
    table: CatalogTable,
    as_of: datetime,
    min_age: timedelta = ORPHAN_AGE,
    delete: DeleteFn | None = None,
) -> str:
    """Find files in the table's directory that neither it nor a retained snapshot references.

    Files newer than ``min_age`` are skipped because they may belong to an in-progress write.
    """
    swaps.recover_pending_swaps(table)
    root = table.location
    hidden_globs = [
        f"{root.path}/{pattern}"
        for pattern in _HIDDEN_PATH_GLOBS
        if root.names(pattern)
    ]
    candidate_files = (
        list_objects(table.spark, root.path, *hidden_globs)
        .filter(F.col("modified_at") < timestamp_lit(as_of - min_age))
        .withColumn("relative", F.substr("path", F.lit(len(root.path) + 2)))
    )
    if isinstance(table, VersionedTable):
        orphans = candidate_files.join(
            table.needed_files().toDF("relative"), "relative", "left_anti"
        )
    else:
        orphans = candidate_files.filter(F.col("relative").rlike(r"\A_[a-z]+/"))
    return _clean_up_files(table, orphans, delete)


def _clean_up_files(
    table: CatalogTable, files_to_delete: DataFrame, delete: DeleteFn | None
) -> str:
    manifest_path = f"{table.location.path}/_garbage/{uuid4().hex}"
    manifest = save(files_to_delete.select("path").hint("rebalance"), manifest_path)
    file_count = manifest.count()
    if delete and file_count:
        repartitioned_df = manifest.repartition(file_count // _DELETES_PER_TASK + 1)
        repartitioned_df.foreachPartition(lambda rows: delete(row.path for row in rows))
    return f"{file_count} files {'deleted' if delete else 'to delete'}, listed in {manifest_path}"

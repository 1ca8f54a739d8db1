"""The nightly update of the live shop: load what came in, then carry out the delete requests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.deletes import plan_deletes
from ledgerlens.plans.intake import NOW, TARGET_SPECS, load_chain
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import Shop
from ledgerlens.sources.versions import DECIDED, DELETED, ROWS, Part, Version, latest, publish, read, undecided

#: Name under which decided delete requests are kept.
REQUESTS = "delete_requests"


def nightly_update(spark: SparkSession, folder: str, intake: dict[str, DataFrame], requests: DataFrame,
                   now: dt.datetime = NOW) -> Version:
    """Append accepted intake to the live tables in ``folder``, then delete what is asked for and not in use.

    New rows count for the deletes: they can keep a parent or be deleted
    themselves.  Batches and requests that an earlier update decided are left
    out, so the intake may be handed over again, whole or after a stop.  The
    run's folder also keeps rejected rows as delivered with the rules they
    break (``quarantine``) and each request's outcome (``decided``).
    """
    ensure_checkpoint_dir(spark)
    version, run = latest(spark, folder), f"{folder}/runs/{uuid.uuid4()}"
    before = read(spark, version)
    fresh = {table: undecided(rows, version, table, "batch_id") for table, rows in intake.items()}
    parts = list(version.parts)

    def write(rows: DataFrame, kind: str, table: str, last_id: int | None = None) -> DataFrame:
        path = f"{run}/{kind}/{table}"
        rows.write.parquet(path)
        parts.append(Part(table, kind, path, last_id))
        return spark.read.schema(rows.schema).parquet(path)

    grown = before.by_name()
    for table, loaded in load_chain(fresh, before, now, version.last_ids()).items():
        loaded.rejected.write.parquet(f"{run}/quarantine/{table}")
        outcomes = write(loaded.outcomes, DECIDED, table)
        accepted = loaded.accepted.select(*TARGET_SPECS[table].schema.names)
        grown[table] = grown[table].unionByName(write(accepted, ROWS, table, outcomes.agg(F.max("last_id")).first()[0]))

    plan = plan_deletes(Shop(**grown), undecided(requests, version, REQUESTS, "request_id"))
    for table, ids in plan.deleted.items():
        write(ids, DELETED, table)
    write(plan.outcomes, DECIDED, REQUESTS)
    return publish(spark, folder, version.number + 1, parts)



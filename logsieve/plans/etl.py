"""The whole batch job: from two raw log snapshots to every published output.

Steps, in order:

1. clean_raw       clean the raw snapshot; Parquet by region, clustered by user
2. clean_modified  the same for the modified snapshot, in its own folder
3. table           overwrite the log table with the clean modified rows
4. reports         the six activity reports over the clean raw rows
5. clean_logs      replace the clean_logs table with the clean raw rows
6. dirty_logs      replace dirty_logs with the rejected raw rows, defaults filled
7. views           login, region IN and failed views over clean_logs
8. summary         one (total, failed) row for this run in log_summary_table
9. merge           stamp both clean snapshots, write the modified one as the
                   table, merge the raw one into it on log_id

Every step replaces its own output as a whole, and the summary row is keyed
by the run id, so running the job again after a stop at any point leaves
exactly what one uninterrupted run leaves. Later steps read the stored clean
copies rather than recomputing the rules, and only after they are complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logsieve import schema
from logsieve.operators.quality import RULE, bad_from_annotated, fill_defaults
from logsieve.operators.reports import log_summary, report_suite
from logsieve.plans.cdc import apply_cdc
from logsieve.plans.clean_job import run_clean_job
from logsieve.session import use_utc
from logsieve.sources.snapshots import SnapshotTable
from logsieve.sources.tables import TableStore

STEPS = (
    "clean_raw",
    "clean_modified",
    "table",
    "reports",
    "clean_logs",
    "dirty_logs",
    "views",
    "summary",
    "merge",
)


@dataclass
class EtlConfig:
    """Where the job writes and how it connects.

    output_dir holds the Parquet outputs and, without a JDBC URL, the
    catalog tables. run_id keys the summary row; by default it is the
    reference instant, so a rerun for the same instant replaces its row.
    """

    output_dir: str
    as_of: datetime | str | None = None
    database: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    run_id: str | None = None

    def paths(self) -> dict[str, str]:
        out = self.output_dir.rstrip("/")
        return {
            "clean_raw": f"{out}/clean/raw",
            "clean_modified": f"{out}/clean/modified",
            "table": f"{out}/table",
            "reports": f"{out}/reports",
            "tables": f"{out}/tables",
        }


def run_etl_job(
    spark: SparkSession,
    raw: DataFrame,
    modified: DataFrame,
    config: EtlConfig,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run all steps; returns the merged log table read back.

    ``on_step`` is called with each step's name once the step's output is
    complete, for progress reporting.
    """
    use_utc(spark)
    as_of = schema.as_of_instant(config.as_of)
    run_id = config.run_id or as_of.strftime("%Y-%m-%dT%H:%M:%SZ")
    paths = config.paths()
    done = on_step or (lambda _step: None)

    raw_run = run_clean_job(spark, raw, paths["clean_raw"], as_of)
    clean_raw = raw_run.clean
    done("clean_raw")
    clean_mod = run_clean_job(spark, modified, paths["clean_modified"], as_of).clean
    done("clean_modified")

    # The table may already carry the merge columns from an earlier run; the
    # clean rows fill them with NULL until the merge step stamps them.
    SnapshotTable(spark, paths["table"]).overwrite(clean_mod, evolve=True)
    done("table")

    report_suite(clean_raw).write.mode("overwrite").parquet(paths["reports"])
    done("reports")

    store = TableStore(
        spark,
        database=config.database,
        location=paths["tables"],
        jdbc_url=config.jdbc_url,
        jdbc_properties=config.jdbc_properties,
    )
    clean_logs = store.replace("clean_logs", clean_raw)
    done("clean_logs")
    # Rejected raw rows come from the rows tagged while cleaning, time as text.
    dirty = fill_defaults(bad_from_annotated(raw_run.annotated).drop(RULE))
    store.replace("dirty_logs", dirty)
    done("dirty_logs")
    store.create_views("clean_logs")
    done("views")
    store.append_for_run("log_summary_table", log_summary(clean_logs), run_id)
    done("summary")

    merged = apply_cdc(spark, clean_raw, clean_mod, paths["table"], as_of)
    done("merge")
    return merged

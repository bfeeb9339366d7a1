"""Reconstruct job runs from the load log, which has no run ID linking start and end rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, unix_micros, when

from freehold.functions.dates import MICROS_PER_SECOND
from freehold.operators.ordered import ordered_groups
from freehold.sources.run_log import FAILED, RUNNING, SUCCESS

ABANDONED, OPEN = "ABANDONED", "OPEN"


def summarize_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per RUNNING entry, paired with the job's next entry if that is SUCCESS or FAILED.

    A run with no end entry is ABANDONED if the job ran again and OPEN otherwise. ``attempt``
    counts a job's runs since its last success.
    """
    entries_df = log_df.filter(col("status").isin(RUNNING, SUCCESS, FAILED))
    runs_df = (
        ordered_groups(entries_df, ["package_name"], ["log_id"])
        .following("next", struct("status", "run_end", "rows_loaded", "error_message"))
        .filter(col("status") == RUNNING)
        .running_sum("run_no", lit(1))
        .previous("last_success", when(col("next.status") == SUCCESS, col("run_no")))
        .rows
    )
    end_entry = when(col("next.status") != RUNNING, col("next"))
    duration_micros = unix_micros(end_entry["run_end"]) - unix_micros("run_start")
    return runs_df.select(
        "log_id",
        "package_name",
        "run_start",
        coalesce(
            end_entry["status"], when(isnull("next"), OPEN).otherwise(ABANDONED)
        ).alias("outcome"),
        end_entry["rows_loaded"].alias("rows_loaded"),
        end_entry["error_message"].alias("error_message"),
        (duration_micros / MICROS_PER_SECOND).alias("duration_seconds"),
        (col("run_no") - coalesce("last_success", lit(0))).alias("attempt"),
    )

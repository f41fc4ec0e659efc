"""Scheduled jobs from the command line, each for the moment it runs unless told another.

    spark-submit --py-files feedpulse.zip feedpulse/jobs.py daily-report s3://bucket/warehouse/app
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedpulse.plans import etl, monitoring, reports
from feedpulse.session import build_session

#: Each job takes the session, the data folder, the run time and the output folder.
JOBS: dict[str, Callable[[SparkSession, str, dt.datetime, str | None], DataFrame]] = {
    "daily-report": lambda spark, data, at, out: reports.daily_report_job(spark, data, at.date(), out),
    "messenger-report": lambda spark, data, at, out: reports.messenger_report_job(spark, data, at.date(), out),
    "daily-slices": lambda spark, data, at, out: etl.daily_slice_etl_job(spark, data, at.date(), out),
    "slot-alerts": lambda spark, data, at, out: monitoring.slot_alert_job(spark, data, at, out_dir=out),
}


def run(spark: SparkSession, job: str, data_dir: str, at: dt.datetime | None = None,
        out_dir: str | None = None) -> DataFrame:
    """Run a job as of ``at``, by default now; pass the scheduled time to repeat an earlier run."""
    return JOBS[job](spark, data_dir, at or dt.datetime.now(), out_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description="Run a scheduled job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--at", type=dt.datetime.fromisoformat, help="run time, such as 2024-05-06T09:00")
    parser.add_argument("--out-dir")
    args = parser.parse_args()
    run(build_session(f"feedpulse {args.job}"), args.job, args.data_dir, args.at, args.out_dir).show(100, False)


if __name__ == "__main__":
    main()

"""Command line entry point: run the study, or one job, and write its result.

    spark-submit --py-files mailpulse.zip mailpulse/cli.py study DATA_DIR OUT_DIR
    spark-submit --py-files mailpulse.zip mailpulse/cli.py run JOB DATA_DIR OUT_PATH
    python -m mailpulse.cli list

(mailpulse.zip is the ``mailpulse`` folder zipped, so drivers and executors
can import the package.)

``study`` runs every stage under OUT_DIR and resumes from completed stages
when started again with the same OUT_DIR.  ``run`` writes one job's result
as Parquet to OUT_PATH, replacing earlier output.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    from mailpulse.plans import queries

    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mailpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    study = sub.add_parser("study", help="run the whole study with resumable stages")
    study.add_argument("data_dir")
    study.add_argument("out_dir")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_path")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0

    spark = SparkSession.builder.appName(f"mailpulse-{args.command}").getOrCreate()
    if args.command == "study":
        from mailpulse.plans.study import MailStudy
        from mailpulse.sources.tables import MailTables

        MailStudy(MailTables(spark, args.data_dir), args.out_dir).run().show(20, truncate=False)
        return 0

    registry = jobs()
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job over a landing folder and show or store its result.

    python -m churnscope retention_targets hdfs:///landing/retention \
        --as-of 2026-06-30 --output hdfs:///reports/retention_targets

or the same arguments after ``spark-submit churnscope/__main__.py`` on a
cluster, where the session takes its settings from the submission.

Runs ``churnscope.plans.jobs.run_<job>``. Without ``--output`` the first
``--show`` rows are printed; with it the full result is written as Parquet.
The job name ``sql`` instead registers the raw tables and derived relations
as views (see :mod:`churnscope.plans.views`) and runs ``--query``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from churnscope.plans import jobs


def job_names() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(jobs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnscope", description="Run a churnscope job.")
    parser.add_argument("job", choices=["sql", *job_names()])
    parser.add_argument("data_dir", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--as-of", help="reporting date, YYYY-MM-DD")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--query", help="SQL over the registered views, for the sql job")
    args = parser.parse_args(argv)
    if args.job == "sql" and not args.query:
        parser.error("the sql job needs --query")

    spark = SparkSession.builder.appName(f"churnscope-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(jobs.AS_OF_CONF, args.as_of)
    if args.job == "sql":
        from churnscope.plans.views import register_views

        register_views(spark, args.data_dir, jobs.as_of(spark))
        result = spark.sql(args.query)
    else:
        result = getattr(jobs, f"run_{args.job}")(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

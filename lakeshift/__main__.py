"""Command line: run one relocation job over a snapshot folder.

    python -m lakeshift scope   --tables DIR --workspace DIR
    python -m lakeshift plan    --tables DIR --workspace DIR
    python -m lakeshift copy    --tables DIR --workspace DIR --run-date LABEL [--lake-root DIR]
    python -m lakeshift retry   --tables DIR --workspace DIR --run-date LABEL --retry-label LABEL
    python -m lakeshift cutover --tables DIR --workspace DIR

``--tables`` holds one Parquet file per input table. ``--lake-root`` mirrors the
catalog's locations under a folder (``scheme://authority/path`` becomes
``DIR/scheme/authority/path``); without it locations are used as they are.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lakeshift")
    parser.add_argument("job", choices=["scope", "plan", "copy", "retry", "cutover"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--workspace", required=True)
    parser.add_argument("--type-of-data", default="Non-Enterprise")
    parser.add_argument("--schema-name", default="")
    parser.add_argument("--target-container", default="uc-managed")
    parser.add_argument("--run-date", default=None)
    parser.add_argument("--retry-label", default=None)
    parser.add_argument("--lake-root", default=None)
    args = parser.parse_args(argv)

    from lakeshift.plans.copy_run import RunSettings, UriMapper, full_copy_run, retry_copy_run, write_plan
    from lakeshift.plans.review_jobs import write_cutover_plan, write_scope
    from lakeshift.sources.tables import Tables

    spark = SparkSession.builder.appName(f"lakeshift-{args.job}").getOrCreate()
    t = Tables(spark, args.tables)
    scope_params = dict(type_of_data=args.type_of_data, schema_name=args.schema_name)
    if args.job == "scope":
        print(write_scope(spark, t, args.workspace, **scope_params))
        return
    if args.job == "cutover":
        write_cutover_plan(spark, t, args.workspace, target_container=args.target_container, **scope_params).show(
            20, truncate=False)
        return
    settings = RunSettings(
        workspace=args.workspace, run_date=args.run_date or dt.date.today().isoformat(),
        run_time=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0),
        target_container=args.target_container, locate=UriMapper(args.lake_root), **scope_params,
    )
    if args.job == "plan":
        write_plan(spark, t, settings).groupBy("action", "reason").count().show(truncate=False)
    elif args.job == "copy":
        full_copy_run(spark, t, settings).groupBy("status").count().show()
    else:
        if not args.retry_label:
            parser.error("retry needs --retry-label")
        retry_copy_run(spark, t, settings, retry_label=args.retry_label).groupBy("status").count().show()


if __name__ == "__main__":
    main()

"""Run one job from the command line.

    python -m newsdesk JOB DATA_FOLDER [--as-of YYYY-MM-DD] [--out PATH --format parquet|csv] [--show N]

Without ``--out`` the first rows are printed. ``spark.checkpoint.dir`` comes
from the Spark configuration (``spark-submit --conf``); in local mode an
unset value gets a temporary folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from newsdesk import jobs
from newsdesk.sources.export import export_csv, export_parquet


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="newsdesk", description="Run one newsdesk job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_folder")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"newsdesk-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_folder, **kwargs)
    if args.out:
        (export_csv if args.format == "csv" else export_parquet)(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

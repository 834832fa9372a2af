"""Run one job by name over a folder of tables and print or save its result.

    python -m landlens district_avg_price /data/tables [--out /data/out/result]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from landlens.plans.registry import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="landlens")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"landlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

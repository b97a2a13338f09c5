"""Command line: run one job over a folder of tables and write its result.

    python -m fiscalis entity_benchmarks /data/tables --out /data/out/entity_benchmarks
    spark-submit --py-files fiscalis.zip fiscalis/__main__.py entity_benchmarks \\
        s3a://bucket/tables --out s3a://bucket/out/entity_benchmarks

``--list`` prints the job names. The output is Parquet unless ``--format csv``.
"""

from __future__ import annotations

import argparse
import sys

from fiscalis.plans.catalog import jobs, run
from fiscalis.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fiscalis", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--department", help="department code for department jobs")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs())))
        return 0
    if not args.job or not args.tables or not args.out:
        parser.error("job, tables and --out are required")
    spark = build_session(f"fiscalis-{args.job}")
    kwargs = {"department": args.department} if args.department else {}
    result = run(spark, args.job, args.tables, **kwargs)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

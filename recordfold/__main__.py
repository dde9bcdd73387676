"""Command line: ``python -m recordfold <job> <project folder> <output root>``.

Jobs: consolidate, apply-dumps, load, backfill, copy-trips, export (see ``recordfold.plans.pipelines``),
and ``report <name>`` to write any report of ``recordfold.plans`` as Parquet.
"""

import argparse
import importlib

from recordfold.plans import pipelines
from recordfold.session import build_session
from recordfold.sources.dumps import read_dump_export, read_dump_folder

JOBS = {
    "consolidate": pipelines.consolidate,
    "apply-dumps": pipelines.apply_dumps,
    "load": pipelines.load,
    "backfill": pipelines.backfill,
    "copy-trips": pipelines.copy_trips,
    "export": pipelines.export,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="recordfold")
    parser.add_argument("job", help="consolidate, apply-dumps, load, backfill, copy-trips, export or report")
    parser.add_argument("folder", help="project folder with the <table>.parquet inputs")
    parser.add_argument("out", help="output root")
    parser.add_argument("--report", help="module.function of recordfold.plans, e.g. reports.room_daily_stats")
    parser.add_argument("--dumps", help="folder of <index>.json files to take dump lines from")
    parser.add_argument("--exported", help="folder that an export job has written, to take dump lines from")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.job == "report":
        module, name = args.report.rsplit(".", 1)
        job = getattr(importlib.import_module(f"recordfold.plans.{module}"), name)
        job(spark, args.folder).write.parquet(args.out)
        print(args.out)
    else:
        options = {}
        if args.dumps:
            options["lines"] = read_dump_folder(spark, args.dumps)
        elif args.exported:
            options["lines"] = read_dump_export(spark, args.exported)
        JOBS[args.job](spark, args.folder, args.out, **options).show(truncate=False)


if __name__ == "__main__":
    main()

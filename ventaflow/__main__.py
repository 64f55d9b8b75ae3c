"""Command line: ``python -m ventaflow run FOLDER [--out DIR]`` runs the whole
budget preparation; ``python -m ventaflow landed FOLDER [--out DIR]`` does so from a folder of
landed text files; ``python -m ventaflow report NAME FOLDER OUT`` writes one
report (direct, street, consolidated or current-year) as Latin-1 CSV, and its alerts
into ``OUT-alerts``; ``python -m ventaflow outputs FOLDER OUT [--stop-on-alerts]`` writes
all three reports with their alerts by line, or only the alerts if these are to stop the run.

On a cluster, submit this module with spark-submit; the session then comes
from the cluster's configuration (including ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ventaflow.plans import alerts, run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ventaflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p_run = sub.add_parser("run", help="route, load, enrich, allocate, consolidate and write all outputs")
    p_run.add_argument("folder", help="folder holding the raw-line tables as <name>.parquet")
    p_run.add_argument("--out", default=None, help="output root (default: under spark.checkpoint.dir)")
    p_land = sub.add_parser("landed", help="the same run from the text files of a landing folder")
    p_land.add_argument("folder", help="folder holding the landed extracts and the lookup sheet, at any depth")
    p_land.add_argument("--out", default=None, help="output root (default: under spark.checkpoint.dir)")
    p_rep = sub.add_parser("report", help="write one report and its alerts")
    p_rep.add_argument("name", choices=sorted(run.REPORTS))
    p_rep.add_argument("folder")
    p_rep.add_argument("out", help="new folder for the report")
    p_all = sub.add_parser("outputs", help="write the three reports and their alerts by line")
    p_all.add_argument("folder")
    p_all.add_argument("out", help="new folder for all outputs")
    p_all.add_argument("--stop-on-alerts", action="store_true", help="write no report if there is any alert")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("ventaflow")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if args.command == "run":
        run.budget_run(spark, args.folder, args.out).show(truncate=False)
    elif args.command == "landed":
        run.run_landing_folder(spark, args.folder, args.out).show(truncate=False)
    elif args.command == "outputs":
        alerts.write_all(spark, args.folder, args.out, args.stop_on_alerts).show(truncate=False)
    else:
        run.write_single_report(spark, args.name, args.folder, args.out)


if __name__ == "__main__":
    main()

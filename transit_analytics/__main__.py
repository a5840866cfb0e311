"""Command line: ``python -m transit_analytics <job> --tables DIR [--out DIR] [--run-date YYYY-MM-DD]``.

``matrix`` builds the estimate matrix and writes the dated CSV under
``--out``; ``models`` fits the duration models and writes them and their
test errors; ``trips`` writes the assembled trips as Parquet under ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from transit_analytics.plans import export_jobs, jobs, model_jobs
from transit_analytics.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="transit_analytics")
    parser.add_argument("job", choices=["matrix", "models", "trips"])
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", required=True, help="output folder on shared storage")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "matrix":
        export_jobs.transit_matrix_job(spark, args.tables, out_dir=args.out, run_date=args.run_date)
    elif args.job == "models":
        model_jobs.duration_model_comparison_job(
            spark, args.tables, models_dir=f"{args.out}/models").write.csv(
            f"{args.out}/duration_model_comparison", header=True)
    else:
        jobs.assemble_trips_job(spark, args.tables).write.parquet(f"{args.out}/trips")
    spark.stop()


if __name__ == "__main__":
    main()

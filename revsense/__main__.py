"""Run one job from the command line.

    python -m revsense daily_sentiment /data/reviews --out /data/reports/daily
    spark-submit --master yarn revsense/__main__.py score_review_stream /data/reviews

The job is the ``<name>_job`` function of one of the plan or streaming
modules.  Its result is written as Parquet to ``--out`` or, without it,
shown on the console.
"""

from __future__ import annotations

import argparse

from revsense.plans import label_quality, messages, prepare, reports, retraining, scoring, training, trends, wording
from revsense.session import build_session
from revsense.streaming import backfill, dashboard, live, overdue, scorer

MODULES = (reports, trends, prepare, wording, training, retraining, label_quality, scoring, messages, scorer, backfill,
           overdue, dashboard, live)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revsense", description="Run one review-sentiment job.")
    parser.add_argument("job", help="job name, for example daily_sentiment or train_sentiment_model")
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master; by default the one spark-submit sets")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for models, splits and stream checkpoints")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(args.master, app_name=f"revsense-{args.job}", checkpoint_dir=args.checkpoint_dir)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

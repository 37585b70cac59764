"""Command line entry points of the batch jobs.

    python -m stormlens.plans.cli clean-weather --weather W --out O [--strict] [--rollover]
    python -m stormlens.plans.cli clean-complaints --complaints C --out O [--dictionary D]
    python -m stormlens.plans.cli segment-models --feeds F --out O
    python -m stormlens.plans.cli percentile-table --scores S --out O
    python -m stormlens.plans.cli risk-lookup --requests R --table T --out O
    python -m stormlens.plans.cli offence-classifier --feeds F --out O

``--feeds`` is a folder holding complaint_feed.parquet, weather_feed.parquet and
risk_requests.parquet. Cluster settings (master, memory, checkpoint folder) come from
spark-submit or the environment, not from this module.
"""

import argparse

from pyspark.sql import SparkSession

from stormlens.plans import jobs


def main(argv=None):
    p = argparse.ArgumentParser(prog="stormlens")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("clean-weather")
    a.add_argument("--weather", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--strict", action="store_true")
    a.add_argument("--rollover", action="store_true")
    a = sub.add_parser("clean-complaints")
    a.add_argument("--complaints", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--dictionary")
    for name in ("segment-models", "offence-classifier"):
        a = sub.add_parser(name)
        a.add_argument("--feeds", required=True)
        a.add_argument("--out", required=True)
    a = sub.add_parser("percentile-table")
    a.add_argument("--scores", required=True)
    a.add_argument("--out", required=True)
    a = sub.add_parser("risk-lookup")
    a.add_argument("--requests", required=True)
    a.add_argument("--table", required=True)
    a.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"stormlens-{args.job}").getOrCreate()
    if args.job == "clean-weather":
        print(jobs.clean_weather_job(spark, args.weather, args.out, args.strict, args.rollover))
    elif args.job == "clean-complaints":
        print(jobs.clean_complaints_job(spark, args.complaints, args.out, args.dictionary))
    elif args.job == "segment-models":
        print(jobs.segment_models_job(spark, args.feeds, args.out))
    elif args.job == "offence-classifier":
        print(jobs.offence_classifier_job(spark, args.feeds, args.out))
    elif args.job == "percentile-table":
        print(jobs.percentile_table_job(spark, args.scores, args.out))
    elif args.job == "risk-lookup":
        print(jobs.risk_lookup_job(spark, args.requests, args.table, args.out))


if __name__ == "__main__":
    main()

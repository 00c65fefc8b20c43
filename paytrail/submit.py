"""The jobs as programs for ``spark-submit``.

    spark-submit --py-files paytrail.zip paytrail/submit.py build-day --source /topics/transactions \\
        --target /topics/profiles --checkpoint /checkpoints/builder --day 2026-01-31
    spark-submit ... paytrail/submit.py build --servers broker:9092 --topic transactions --target /topics/profiles ...
    spark-submit ... paytrail/submit.py load --servers broker:9092 --topic profiles --target /tables/profiles ...

Kafka and object-store credentials come from the Spark and Hadoop configuration; ``--kafka name=value`` adds
connector settings that are no secrets.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from paytrail.operators.table import ProfileTable
from paytrail.schemas import TOPIC_RECORD
from paytrail.sources.topics import read_kafka_topic
from paytrail.streaming import daily, jobs


def build_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """One day of a landed transaction topic to profile messages."""
    records = spark.read.schema(TOPIC_RECORD).parquet(args.source)
    done = daily.build_day(spark, records, args.target, args.checkpoint, args.day)
    print(f"{args.day}: {'published' if done else 'was finished before'}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    options = dict(setting.split("=", 1) for setting in args.kafka)
    trigger = {"processingTime": args.interval} if args.interval else None
    return {"records": read_kafka_topic(spark, args.servers, args.topic, options=options), "trigger": trigger}


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """The transaction topic to profile messages, continuously or until it is worked off."""
    jobs.await_all(jobs.start_profile_builder(
        spark, messages_path=args.target, records_path=f"{args.target}-records", checkpoint=args.checkpoint, dedupe=False,
        **_stream(spark, args)))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """The profile topic to the profile table, continuously or until it is worked off."""
    jobs.await_all(jobs.start_profile_loader(
        spark, table=ProfileTable(spark, args.target), checkpoint=args.checkpoint, quarantine_path=f"{args.target}-quarantine",
        **_stream(spark, args)))


def _arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(required=True)
    for name, job in (("build-day", build_day), ("build", build), ("load", load)):
        command = commands.add_parser(name, help=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("--target", required=True, help="folder to write to")
        command.add_argument("--checkpoint", required=True, help="folder that keeps the job's progress")
        if job is build_day:
            command.add_argument("--source", required=True, help="folder of the landed topic")
            command.add_argument("--day", required=True, type=date.fromisoformat, help="the day to work off, YYYY-MM-DD")
        else:
            command.add_argument("--servers", required=True, help="Kafka brokers, host:port,...")
            command.add_argument("--topic", required=True)
            command.add_argument("--interval", help="time between micro-batches; without it the job ends when the topic is worked off")
            command.add_argument("--kafka", action="append", default=[], metavar="NAME=VALUE")
    return parser


def main(arguments: list[str] | None = None) -> None:
    args = _arguments().parse_args(arguments)
    args.job(SparkSession.builder.appName("paytrail").getOrCreate(), args)


if __name__ == "__main__":
    main()

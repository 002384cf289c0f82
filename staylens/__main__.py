"""Command line: run the hotel-stay application (seed from history, then stream updates).

Example, with the Kafka and Elasticsearch connectors on the class path::

    spark-submit --packages ... -m staylens \\
        --bookings hdfs:///data/bookings --bookings-format avro \\
        --kafka-servers broker:9092 --weather-topic weather-by-hotel \\
        --work-dir hdfs:///jobs/preferences --sink search --es-nodes es1 --es-port 9200

Run ``python -m staylens --help`` for every option.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from staylens.operators import preferences as prefs
from staylens.plans.application import backfill_then_stream
from staylens.schemas import MESSAGE_SCHEMA
from staylens.sinks import BatchFolderSink, BulkFileSink, ConsoleSink, SearchIndexSink
from staylens.sources import decode_weather, read_topic, scan_booking_year, stream_bookings


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="staylens", description=__doc__.split("\n")[0])
    p.add_argument("--bookings", required=True, help="root folder of year=YYYY booking folders")
    p.add_argument("--bookings-format", default="avro", help="file format of the booking files")
    p.add_argument("--history-year", type=int, default=2016)
    p.add_argument("--update-year", type=int, default=2017)
    p.add_argument("--kafka-servers", help="bootstrap servers of the weather topic")
    p.add_argument("--weather-topic", default="weather-by-hotel")
    p.add_argument("--weather-dump", help="Parquet dump of the topic, instead of reading Kafka")
    p.add_argument("--work-dir", required=True, help="shared folder for snapshots and the checkpoint")
    p.add_argument("--sink", choices=["search", "bulk", "avro", "json", "console"], default="search")
    p.add_argument("--sink-path", help="output folder of the bulk, avro and json sinks")
    p.add_argument("--index", default="preferences")
    p.add_argument("--es-nodes", default="localhost")
    p.add_argument("--es-port", type=int, default=9200)
    p.add_argument("--id-column", help="document id column (e.g. hotelId) for one document per hotel")
    p.add_argument("--replay-safe", action="store_true",
                   help="one document per update under the id <hotelId>-<batch id>, so replays add no copies")
    p.add_argument("--seed-mode", choices=list(prefs.MODES), default=prefs.DURATION_ONLY)
    p.add_argument("--label-rule", choices=["argmax", "legacy"], default="argmax")
    p.add_argument("--until-done", action="store_true", help="stop once the files present are processed")
    p.add_argument("--refresh-weather", action="store_true",
                   help="re-read the weather topic in every micro-batch instead of once at start")
    p.add_argument("--partitions", type=int,
                   help="state and snapshot partitions of a new stream (default: spark.sql.shuffle.partitions)")
    p.add_argument("--max-files-per-trigger", type=int,
                   help="booking files per micro-batch (default: all new files), bounding each micro-batch")
    return p


def _sink(args: argparse.Namespace):
    if args.sink == "search":
        return SearchIndexSink(args.index, args.es_nodes, args.es_port, args.id_column,
                               replay_safe=args.replay_safe)
    if args.sink == "console":
        return ConsoleSink(100)
    if not args.sink_path:
        raise SystemExit(f"--sink {args.sink} needs --sink-path")
    if args.sink == "bulk":
        return BulkFileSink(args.sink_path, args.index, args.id_column, replay_safe=args.replay_safe)
    return BatchFolderSink(args.sink_path, args.sink)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("staylens").getOrCreate()
    if args.weather_dump:
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.weather_dump)
    elif args.kafka_servers:
        messages = read_topic(spark, args.kafka_servers, args.weather_topic)
    else:
        raise SystemExit("give --kafka-servers or --weather-dump")
    history = scan_booking_year(spark, args.bookings, args.history_year, args.bookings_format)
    stream = stream_bookings(spark, f"{args.bookings.rstrip('/')}/year={args.update_year}", args.bookings_format,
                             max_files_per_trigger=args.max_files_per_trigger)
    trigger = {"availableNow": True} if args.until_done else None
    query = backfill_then_stream(history, stream, decode_weather(messages), args.work_dir, _sink(args),
                                 trigger, seed_mode=args.seed_mode, label_rule=args.label_rule,
                                 partitions=args.partitions, refresh_weather=args.refresh_weather)
    query.awaitTermination()


if __name__ == "__main__":
    main()

"""The long-running analytics app: country, risk and alert streams together.

Starts the three queries, each with its own checkpoint folder under one
root, waits on all of them, and stops every query when one fails or the
process is interrupted.  Run it with::

    python -m aerorisk.streaming.app --kafka host:9092 --checkpoints s3://bucket/chk --results s3://bucket/results
"""

from __future__ import annotations

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerorisk.operators.joins import weather_intervals
from aerorisk.operators.windows import risk_stats_ordered, top_country_windows
from aerorisk.sources import decode_weather_responses, read_table
from aerorisk.streaming import jobs
from aerorisk.streaming.dashboard import start_dashboard

log = logging.getLogger(__name__)


def start_analytics(
    flight_messages: DataFrame,
    enriched_messages: DataFrame,
    checkpoint_root: str,
    results_root: str,
    fixed_triggers: bool = True,
    console: bool = False,
    dedupe: bool = True,
) -> list[StreamingQuery]:
    """Start the three streams; each keeps its whole result as a table under
    ``results_root``. With ``console`` each batch is also shown in part, as
    the busiest country windows, the risk windows by level, and alerts."""
    root, out = checkpoint_root.rstrip("/"), results_root.rstrip("/")
    streams = [
        ("country_stats", jobs.country_stats(flight_messages, dedupe), "complete", None, top_country_windows),
        ("risk_stats", jobs.risk_stats(enriched_messages, dedupe), "complete", jobs.RISK_TRIGGER, risk_stats_ordered),
        ("alerts", jobs.high_risk_alerts(enriched_messages, dedupe), "append", jobs.ALERT_TRIGGER, lambda alerts: alerts),
    ]
    started = []
    for name, df, mode, every, view in streams:
        trigger = ({"processingTime": every} if every else None) if fixed_triggers else {"availableNow": True}
        started.append(jobs.start_table(df, f"{root}/{name}", f"{out}/{name}", mode, trigger=trigger, view=view if console else None))
    return started


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; when one fails, or on an interrupt, stop all and raise the error."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)  # raises the query's error
        for q in queries:
            q.awaitTermination()
    except BaseException:
        log.exception("stopping all streams")
        raise
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def main(argv: list[str] | None = None) -> None:
    from aerorisk.session import build_session
    from aerorisk.sources.topics import ENRICHED_TOPIC, FLIGHT_TOPIC, read_kafka

    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--kafka", required=True, help="bootstrap servers")
    p.add_argument("--checkpoints", required=True, help="shared checkpoint folder")
    p.add_argument("--results", required=True, help="shared folder for the result tables")
    p.add_argument("--dashboard", action="store_true", help="also fold the enriched topic, from its first message, into the dashboard's state")
    p.add_argument("--weather", help="folder of the landed tables; weather_responses there enriches every airborne report, published to the enriched topic")
    args = p.parse_args(argv)
    spark = build_session("aerorisk-streams")
    flights = read_kafka(spark, args.kafka, FLIGHT_TOPIC)
    enriched = read_kafka(spark, args.kafka, ENRICHED_TOPIC)
    queries = start_analytics(flights, enriched, args.checkpoints, args.results, console=True, dedupe=False)
    if args.dashboard:
        history = read_kafka(spark, args.kafka, ENRICHED_TOPIC, starting_offsets="earliest")
        queries.append(start_dashboard(history, f"{args.checkpoints}/dashboard", f"{args.results}/dashboard", dedupe=False))
    if args.weather:
        table = f"{args.results}/weather_intervals/{uuid.uuid4().hex}"
        weather_intervals(decode_weather_responses(read_table(spark, args.weather, "weather_responses"))).write.parquet(table)
        messages = jobs.enriched_reports(flights, spark.read.parquet(table), dedupe=False)
        queries.append(jobs.start_topic(messages, f"{args.checkpoints}/enrich", args.kafka, ENRICHED_TOPIC))
    await_all(spark, queries)


if __name__ == "__main__":
    main()

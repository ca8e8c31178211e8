"""One entry point per named job: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the landed tables (``<root>/<table>.parquet``).
Each function reads the tables it needs with their explicit schemas, runs the
job and returns the result DataFrame (lazily, except the streaming jobs,
which run to the end of the available input first and return their result
table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorisk.plans import audits, collector, dashboard, producer, replay, weather_views
from aerorisk.session import run_folder
from aerorisk.sources import (
    decodable_enriched,
    decode_enriched_messages,
    decode_flight_messages,
    decode_position_polls,
    decode_weather_responses,
    latest_snapshot_records as _latest_snapshot_records,
    quarantine_messages as _quarantine_messages,
    quarantine_position_polls as _quarantine_position_polls,
    read_table,
    read_table_stream,
)

# ------------------------------------------------------------------ inputs


def _raw(spark: SparkSession, root: str, where=None, dedupe: bool = True) -> DataFrame:
    return decode_flight_messages(read_table(spark, root, "flight_messages"), dedupe=dedupe, where=where)


def _airborne():
    from aerorisk.operators.filters import is_airborne

    return is_airborne()


def _keyed(time_col: str = "timestamp"):
    return F.col("icao24").isNotNull() & F.col(time_col).isNotNull()


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return decode_enriched_messages(read_table(spark, root, "enriched_messages"))


def _decodable(spark: SparkSession, root: str) -> DataFrame:
    return decodable_enriched(read_table(spark, root, "enriched_messages"))


def _states(spark: SparkSession, root: str) -> DataFrame:
    return decode_position_polls(read_table(spark, root, "position_polls"))


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return decode_weather_responses(read_table(spark, root, "weather_responses"))


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "position_polls")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


# ------------------------------------------------------------- decoding


def decode_flight_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw-topic messages as typed flight columns; undecodable ones as all-NULL rows."""
    return _raw(spark, root)


def decode_enriched_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched-topic messages as flat flight, weather and assessment columns."""
    return _enriched(spark, root)


def decode_position_polls_job(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per reported aircraft state of every decodable poll."""
    return _states(spark, root)


def decode_weather_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per successful weather lookup, renamed, with the code's category."""
    return _weather(spark, root)


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of both topics that are not one JSON object, kept for inspection."""
    return _quarantine_messages(read_table(spark, root, "flight_messages"), read_table(spark, root, "enriched_messages"))


def quarantine_position_polls(spark: SparkSession, root: str) -> DataFrame:
    """Polls that yield no states, with the first reason that applies."""
    return _quarantine_position_polls(_polls(spark, root))


# ------------------------------------------------------ polls and weather


def enrichable_flights(spark: SparkSession, root: str) -> DataFrame:
    """Decoded states that can take weather: not on the ground, positioned."""
    return collector.enrichable_flights(_states(spark, root))


def flights_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Decoded states inside the polled continental box (edges included)."""
    return collector.flights_in_box(_states(spark, root))


def stride_sample(spark: SparkSession, root: str) -> DataFrame:
    """The collector's front-biased strided sample of 20 enrichable states per poll."""
    return collector.sampled_flights(_states(spark, root), collector.DEFAULT_SAMPLE).select("poll_id", "position", "rank")


def stride_sample_strict(spark: SparkSession, root: str) -> DataFrame:
    """The producer's sample of ten per poll; polls with fewer yield nothing."""
    return collector.sampled_flights(_states(spark, root), collector.PRODUCER_SAMPLE, strict=True).select(
        "poll_id", "position", "rank"
    )


def flight_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Each state with the lookup at its exact position within a minute after the poll."""
    return collector.flight_weather_join(_states(spark, root), _weather(spark, root))


def collect_enriched_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The batch collector's enriched, scored sample (30 per poll)."""
    return collector.collect_enriched_snapshot(_polls(spark, root), _responses(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The collector's flat 20-column feature table with units in the names."""
    enriched = collector.enriched_sample(_polls(spark, root), _responses(spark, root), collector.COLLECTOR_SAMPLE)
    return collector.feature_table(enriched)


def feature_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten feature rows of each poll, as the collector previews them."""
    return collector.feature_preview(collector.collect_enriched_snapshot(_polls(spark, root), _responses(spark, root)))


def high_risk_examples(spark: SparkSession, root: str) -> DataFrame:
    """The first three HIGH flights of each poll, as the collection summary prints them."""
    return collector.high_risk_examples(collector.collect_enriched_snapshot(_polls(spark, root), _responses(spark, root)))


def collector_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """The collector's printed summary: total, and count and percentage per
    level, over its own enriched sample (30 per poll)."""
    return collector.risk_summary(collector.collect_enriched_snapshot(_polls(spark, root), _responses(spark, root)))


def publish_flight_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded state as a keyed JSON message for the raw topic."""
    return producer.publish_flight_topic(_polls(spark, root))


def publish_enriched_topic(spark: SparkSession, root: str) -> DataFrame:
    """The producer's enriched, scored sample as keyed JSON for the enriched topic."""
    return producer.publish_enriched_topic(_polls(spark, root), _responses(spark, root))


def producer_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish every landed poll to tables of both topics; return the log of what each poll sent."""
    return producer.run(_polls(spark, root), _responses(spark, root), run_folder(spark, "producer_run"))


def message_field_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and field: in how many messages it is filled, null, absent or a misfit."""
    return audits.message_field_audit(read_table(spark, root, "flight_messages"), read_table(spark, root, "enriched_messages"))


def weather_coverage_per_poll(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: states, eligible states, and eligible states that found weather."""
    return audits.weather_coverage_per_poll(_polls(spark, root), _weather(spark, root))


def poll_failures_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed health: polls landed, decoded and rejected by reason, states delivered."""
    return audits.poll_failures_daily(_polls(spark, root))


def flight_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first states of each poll as the flight listing prints them."""
    return weather_views.flight_preview(_states(spark, root))


def assess_weather_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every lookup scored with the seven ordered rules (the last firing rule wins)."""
    return weather_views.assess_weather_risk(_weather(spark, root))


def assess_weather_risk_max_severity(spark: SparkSession, root: str) -> DataFrame:
    """Every lookup scored keeping the most severe level any rule sets."""
    return weather_views.assess_weather_risk_max_severity(_weather(spark, root))


def weather_report(spark: SparkSession, root: str) -> DataFrame:
    """Readable report columns per lookup, optional lines only when present."""
    return weather_views.weather_report(_weather(spark, root))


def airport_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Each named airport's newest lookup and assessment; airports without one kept."""
    return weather_views.airport_conditions(read_table(spark, root, "airports"), _weather(spark, root))


def airport_risk_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The risk level at each airport for every lookup made there."""
    return weather_views.airport_risk_timeline(read_table(spark, root, "airports"), _weather(spark, root))


def flight_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each airborne report with the newest lookup in its grid cell within an hour."""
    return weather_views.flight_weather_asof(_raw(spark, root, _airborne()), _weather(spark, root))


# ------------------------------------------------------------ raw topic


def flight_features(spark: SparkSession, root: str) -> DataFrame:
    """Airborne raw reports with altitude in feet, speed in mph and an altitude band."""
    return audits.flight_features(_raw(spark, root, _airborne()))


def altitude_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Airborne reports per country and altitude band."""
    return audits.altitude_band_counts(audits.flight_features(_raw(spark, root, _airborne())))


def dedup_flight_reports(spark: SparkSession, root: str) -> DataFrame:
    """One report per aircraft and poll time; the earliest arrival wins."""
    return audits.dedup_flight_reports(_raw(spark, root, _keyed()))


def current_aircraft_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest known report of every aircraft."""
    return audits.current_aircraft_state(_raw(spark, root, _keyed()))


def flight_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's reports split into segments at gaps of more than 20 minutes."""
    # The earliest report per (aircraft, poll time) already collapses landed
    # copies (they are identical), so the message-level dedup is skipped.
    return audits.flight_segments_from_messages(_raw(spark, root, _keyed(), dedupe=False))


def distinct_aircraft_per_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct aircraft, reports and airborne reports per country and day."""
    return audits.distinct_aircraft_per_country_day(_raw(spark, root, _keyed("event_time")))


def approx_distinct_aircraft_per_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct aircraft per country and day (within 10 %)."""
    return audits.approx_distinct_aircraft_per_country_day(_raw(spark, root, _keyed("event_time")))


def altitude_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile altitude per country."""
    return audits.altitude_quantiles_by_country(_raw(spark, root, _airborne()))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late both topics land against their poll time, per topic and hour."""
    return audits.late_arrivals(_raw(spark, root), _enriched(spark, root))


def ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Raw and enriched messages per poll time with running totals."""
    return producer.ingest_totals(_raw(spark, root), _enriched(spark, root))


# ------------------------------------------------------- enriched topic


def running_risk_totals(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard totals: all decodable enriched records and per stored level."""
    return dashboard.running_risk_totals(_decodable(spark, root))


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Decodable enriched records per country with the country's first arrival."""
    return dashboard.country_counts(_decodable(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The five countries with most enriched records; ties to the first seen."""
    return dashboard.top_countries(dashboard.country_counts(_decodable(spark, root)))


def alert_cards(spark: SparkSession, root: str) -> DataFrame:
    """An alert card for every HIGH enriched record, with the dashboard's defaults."""
    return dashboard.alert_cards(_decodable(spark, root))


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently arrived alert cards, oldest first."""
    return dashboard.latest_alerts(dashboard.alert_cards(_decodable(spark, root)))


def activity_rows(spark: SparkSession, root: str) -> DataFrame:
    """One activity row per decodable enriched record, with defaults."""
    return dashboard.activity_rows(_decodable(spark, root))


def recent_flights(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most recently arrived activity rows, oldest first."""
    return dashboard.recent_flights(dashboard.activity_rows(_decodable(spark, root)))


def activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """The newest twenty recent flights in feet, mph and degrees with a risk badge."""
    return dashboard.activity_feed(dashboard.recent_flights(dashboard.activity_rows(_decodable(spark, root))))


def risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative HIGH/MEDIUM/LOW just after each second's first message; latest fifty."""
    return dashboard.risk_trend(_decodable(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Total, and count and percentage per stored risk level."""
    return dashboard.risk_distribution(_decodable(spark, root))


def replayed_records(spark: SparkSession, root: str) -> DataFrame:
    """Enriched records sent more than once, with how far their weather drifted."""
    return audits.replayed_records(_decodable(spark, root))


def enriched_without_raw(spark: SparkSession, root: str) -> DataFrame:
    """Enriched records without a raw message of the same aircraft and poll time."""
    # Only the raw side's distinct keys matter, so its copies need no dedup.
    return audits.enriched_without_raw(_decodable(spark, root), _raw(spark, root, _keyed(), dedupe=False))


def risk_rescore_audit(spark: SparkSession, root: str) -> DataFrame:
    """Enriched records whose stored level differs from rescoring their weather."""
    return audits.risk_rescore_audit(_enriched(spark, root))


def enriched_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per distinct enriched record (replays dropped)."""
    return audits.enriched_feature_rows(_decodable(spark, root))


def risk_by_country_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily risk mix per country from distinct enriched records."""
    return audits.risk_by_country_daily(audits.enriched_feature_rows(_decodable(spark, root)))


def risk_level_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of a decision tree learning the stored level from weather."""
    from aerorisk.plans.model import risk_level_classifier as classify

    features = audits.enriched_feature_rows(_decodable(spark, root))
    return classify(features, model_path=run_folder(spark, "risk_level_classifier") + "/model")


# ------------------------------------------------------------- snapshots


def latest_snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the newest collector snapshot file, for replay."""
    return _latest_snapshot_records(read_table(spark, root, "collection_files"))


def snapshot_risk_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot's records by risk level in replay batches of five."""
    return replay.snapshot_risk_breakdown(_latest_snapshot_records(read_table(spark, root, "collection_files")))


# ------------------------------------------------------------- streaming


def _run_stream(spark: SparkSession, root: str, table: str, job: str, build, mode: str, key=None) -> DataFrame:
    from aerorisk.streaming.jobs import read_result, start_table

    folder = run_folder(spark, job)
    stream = read_table_stream(spark, root, table)
    q = start_table(build(stream), f"{folder}/checkpoint", f"{folder}/result", mode, key=key,
                    trigger={"availableNow": True}, name=None)
    q.awaitTermination()
    out = read_result(spark, f"{folder}/result", mode)
    if out is None:
        out = spark.createDataFrame([], build(read_table(spark, root, table)).schema)
    return out


def country_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream: airborne reports per country and 30-second event-time window (complete)."""
    from aerorisk.streaming.jobs import country_stats

    return _run_stream(spark, root, "flight_messages", "country_stats_stream", country_stats, "complete")


def country_stats_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Stream: the country windows with state bounded by a 10-minute watermark."""
    from aerorisk.streaming.jobs import country_stats_watermarked as build

    return _run_stream(spark, root, "flight_messages", "country_stats_watermarked", build, "update",
                       key=["origin_country", "window_start"])


def country_window_stats_clock(spark: SparkSession, root: str) -> DataFrame:
    """Stream: the country windows on the processing clock, never evicted."""
    from aerorisk.streaming.jobs import country_stats_clock

    return _run_stream(spark, root, "flight_messages", "country_window_stats_clock", country_stats_clock, "complete")


def risk_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream: enriched records per stored level and 30-second arrival window."""
    from aerorisk.streaming.jobs import risk_stats

    return _run_stream(spark, root, "enriched_messages", "risk_stats_stream", risk_stats, "complete")


def high_risk_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream: every HIGH enriched record as an append-only alert row."""
    from aerorisk.streaming.jobs import high_risk_alerts

    return _run_stream(spark, root, "enriched_messages", "high_risk_alert_stream", high_risk_alerts, "append")


def dashboard_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the dashboard fold over the whole topic; return its published views
    in long form: one row per (view, item) with a JSON payload."""
    published = dashboard_state_snapshot(spark, root)
    return published.select("view", F.col("item").cast("bigint").alias("item"), F.to_json(F.struct(*published.columns[2:])).alias("payload"))


def dashboard_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fold the enriched topic from its earliest message; return everything the
    dashboard then shows: one row per view and item."""
    from aerorisk.streaming.dashboard import DashboardState, snapshot, start_dashboard

    folder = run_folder(spark, "dashboard_state")
    stream = read_table_stream(spark, root, "enriched_messages")
    start_dashboard(stream, f"{folder}/checkpoint", f"{folder}/state", trigger={"availableNow": True}).awaitTermination()
    return snapshot(DashboardState(f"{folder}/state").views(spark))


def enrich_flight_topic(spark: SparkSession, root: str) -> DataFrame:
    """Stream: weather and delay risk for every airborne raw report, as messages for the enriched topic."""
    from aerorisk.operators.joins import weather_intervals
    from aerorisk.streaming.jobs import enriched_reports

    folder = run_folder(spark, "weather_intervals")
    # Worked out once, not anew for every batch of the stream.
    weather_intervals(_weather(spark, root)).write.parquet(folder)
    intervals = spark.read.parquet(folder)
    return _run_stream(spark, root, "flight_messages", "enrich_flight_topic", lambda messages: enriched_reports(messages, intervals), "append")


def history_store(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed feeds into a new history store; return its balance per feed and day."""
    from aerorisk.plans import history

    store = run_folder(spark, "history_store")
    history.load({source: read_table(spark, root, source) for source in history.FEEDS}, store)
    return history.balance(spark, store)


def airport_delay_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and hour: aircraft nearby, weather risk, and expected delays."""
    return weather_views.airport_delay_outlook(read_table(spark, root, "airports"), _raw(spark, root, _airborne(), dedupe=False), _weather(spark, root))


def risk_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """One notification per aircraft and high-risk episode."""
    return audits.risk_alert_episodes(audits.enriched_feature_rows(_decodable(spark, root)))


def snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot files of every poll, all states and the enriched sample, and read them back."""
    from aerorisk.sources.snapshots import read_files, snapshot_elements, write_files

    folder = run_folder(spark, "snapshot_archive")
    write_files(collector.state_files(_polls(spark, root)), folder)
    write_files(collector.snapshot_files(collector.enriched_sample(_polls(spark, root), _responses(spark, root), collector.COLLECTOR_SAMPLE)), folder)
    return snapshot_elements(read_files(spark, folder))


def feature_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table as CSV and return what is read from it."""
    folder = run_folder(spark, "feature_csv")
    collector.write_feature_csv(feature_table(spark, root), folder)
    return collector.read_feature_csv(spark, folder)


def top_country_windows(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest (country, 30-second window) pairs, as the country
    stream's console shows them."""
    from aerorisk.operators.windows import top_country_windows as top
    from aerorisk.streaming.jobs import country_stats

    return top(country_stats(read_table(spark, root, "flight_messages")))


def risk_stats_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Risk windows in the risk stream's console order: level, then window."""
    from aerorisk.operators.windows import risk_stats_ordered as ordered

    from aerorisk.streaming.jobs import risk_stats

    return ordered(risk_stats(read_table(spark, root, "enriched_messages")))


def stream_analytics_app(spark: SparkSession, root: str) -> DataFrame:
    """Start the three analytics streams together on the landed topics, wait
    for all, and report each stream's final result size."""
    from aerorisk.streaming.app import await_all, start_analytics
    from aerorisk.streaming.jobs import read_result

    folder = run_folder(spark, "stream_analytics_app")
    flights = read_table_stream(spark, root, "flight_messages")
    enriched = read_table_stream(spark, root, "enriched_messages")
    queries = start_analytics(flights, enriched, f"{folder}/checkpoints", f"{folder}/results", fixed_triggers=False)
    await_all(spark, queries)
    parts = []
    for name, mode in [("country_stats", "complete"), ("risk_stats", "complete"), ("alerts", "append")]:
        df = read_result(spark, f"{folder}/results/{name}", mode)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("result_rows")).select(F.lit(name).alias("stream"), "result_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


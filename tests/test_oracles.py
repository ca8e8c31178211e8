"""Jobs compared with the DuckDB SQL that states their results."""

from __future__ import annotations

from datetime import date, datetime

import duckdb
import pytest

from aerorisk import jobs
from aerorisk.oracles import ORACLE_SQL
from helpers import assert_same, rows
from bruteforce import micros

TABLES = ["flight_messages", "enriched_messages", "position_polls", "weather_responses", "collection_files", "airports"]
JOBS = {
    "country_stats_stream": jobs.country_stats_stream,
    "distinct_aircraft_per_country_day": jobs.distinct_aircraft_per_country_day,
    "decode_weather_responses": jobs.decode_weather_responses_job,
    "airport_risk_timeline": jobs.airport_risk_timeline,
    "late_arrivals": jobs.late_arrivals,
    "ingest_totals": jobs.ingest_totals,
    "running_risk_totals": jobs.running_risk_totals,
    "country_counts": jobs.country_counts,
    "top_countries": jobs.top_countries,
    "flight_features": jobs.flight_features,
    "altitude_band_counts": jobs.altitude_band_counts,
}


def duck_rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = {}
        for k, v in zip(names, r, strict=True):
            if isinstance(v, datetime):
                v = micros(v)
            elif isinstance(v, date):
                v = v.isoformat()
            d[k] = v
        out.append(d)
    return out


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_oracle(spark, sf01, odd, name, which):
    root = sf01 if which == "sf0.01" else odd
    expected = duck_rows(root, ORACLE_SQL[name])
    actual = rows(JOBS[name](spark, root))
    assert_same(actual, expected, list(expected[0].keys()))

"""Fetch current weather for a table of locations, on the executors.

Each enabled location is one request.  Requests are spread over tasks with ``repartition``; a
task sends its requests through a *transport* created on the executor, retries transient
failures a bounded number of times and emits one row per request with the final status, the
number of attempts and the body.  The transport is injected, so tests run without a network,
and the API key never appears in a column or error text.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Statuses worth another attempt: rate limiting and transient server errors (plus timeouts).
RETRY_STATUSES = (429, 500, 502, 503, 504)

FETCH_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A transport sends one request for a row (a dict of the request's columns) and returns
# (status, body); status None means no answer (timeout or connection failure).
Transport = Callable[[dict], tuple]


def url_transport(base_url: str, api_key: str, timeout_s: float = 10.0) -> Transport:
    """A transport that GETs ``base_url?q=<query>&appid=<key>`` with the standard library."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def send(row: dict) -> tuple:
        url = f"{base_url}?{urllib.parse.urlencode({'q': row['query'], 'appid': api_key})}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
        except (OSError, ValueError):  # timeouts, refused connections, bad URLs: no answer
            return None, None

    return send


def is_final(status: int | None, body: str | None) -> bool:
    """Whether another try is pointless: there is an answer, and no transient failure."""
    return status is not None and status not in RETRY_STATUSES


def is_json_answer(status: int | None, body: str | None) -> bool:
    """Whether the answer is status 200 with valid JSON."""
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        json.loads(body or "", parse_constant=refuse)
    except (ValueError, RecursionError):
        return False
    return status == 200


def http_json_fetch(locations: DataFrame, transport_factory: Callable[[], Transport],
                    retries: int = 2, partitions: int | None = None, backoff_s: float = 0.0,
                    done: Callable[[int | None, str | None], bool] = is_final,
                    request_cols=("location_id", "query"), keep_cols=()) -> DataFrame:
    """One fetch per enabled location: ``location_id, requested_at, received_at, status,
    attempts, body``.

    ``transport_factory`` is called once per task on the executor (connections are not
    serialised from the driver).  A request is retried at most ``retries`` times, until ``done``
    accepts its status and body.  The requests are spread evenly over ``partitions`` tasks, by
    default as many as the cluster runs at once; they wait for answers most of the time, so more
    may be worthwhile.  ``keep_cols`` are copied from the request in front of the result.
    """
    cols = list(dict.fromkeys([*keep_cols, *request_cols]))
    requests = locations.filter(F.col("enabled")).select(*cols) \
        .repartition(partitions or locations.sparkSession.sparkContext.defaultParallelism)
    schema = T.StructType([*[locations.schema[c] for c in keep_cols], *FETCH_SCHEMA.fields])

    def fetch(batches):
        send = transport_factory()
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                requested = pd.Timestamp.now(tz="UTC")
                status, body, attempts = None, None, 0
                while attempts <= retries:
                    attempts += 1
                    status, body = send(row)
                    if done(status, body):
                        break
                    if attempts <= retries and backoff_s:
                        time.sleep(backoff_s * attempts)
                out.append((*[row[c] for c in keep_cols], row["location_id"], requested, pd.Timestamp.now(tz="UTC"),
                            status, attempts, body))
            frame = pd.DataFrame(out, columns=schema.names)
            frame["status"] = frame["status"].astype("Int32")
            frame["attempts"] = frame["attempts"].astype("Int32")
            yield frame

    return requests.mapInPandas(fetch, schema)


def fetch_and_land(locations: DataFrame, transport_factory: Callable[[], Transport], landing_path: str,
                   run_key: str, **fetch_options) -> DataFrame:
    """Fetch every enabled location once and land the results under ``run=<run_key>``.

    Requests are side effects, so their results are written once and every later job reads the
    landed rows instead of fetching again.  A replay of the same run key replaces that run's
    folder (dynamic partition overwrite), so a retried run never lands a fetch twice.
    """
    from stratus.sinks import partitioned_overwrite

    fetched = http_json_fetch(locations, transport_factory, **fetch_options).withColumn("run", F.lit(run_key))
    partitioned_overwrite(fetched, landing_path, "run")
    return locations.sparkSession.read.schema(FETCH_SCHEMA).parquet(f"{landing_path.rstrip('/')}/run={run_key}")

"""Fetching current conditions for a table of locations.

A transport turns a DataFrame of requests (any columns plus ``url``) into the
same rows plus ``status, body, fetched_at``. ``HttpTransport`` calls the
service from executors, one client per partition, so the partition count caps
the number of concurrent requests. ``RecordedTransport`` answers from replies
recorded earlier, for backfills and offline runs.

Fetches are side effects: feed the result to one action, or persist it first.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.urls import request_url

REPLY_FIELDS = [
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
]


class HttpTransport:
    """HTTP GET per request with the standard library client.

    ``params`` (for example an API key) are added to each request URL at call
    time and never stored. An HTTP error keeps its status and body; a failed
    call without a reply gives null status and body.
    """

    def __init__(self, params: dict | None = None, timeout: float = 10.0,
                 partitions: int | None = None, headers: dict | None = None):
        self.params = dict(params or {})
        self.timeout = timeout
        self.partitions = partitions
        self.headers = dict(headers or {})

    def get(self, url: str):
        full = url
        if self.params:
            full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(self.params)
        request = urllib.request.Request(full, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, ValueError):
            return None, None

    def fetch(self, requests: DataFrame) -> DataFrame:
        schema = T.StructType(list(requests.schema.fields) + REPLY_FIELDS)
        get = self.get

        def call(batches):
            for pdf in batches:
                statuses, bodies, times = [], [], []
                for url in pdf["url"]:
                    status, body = get(url) if url is not None else (None, None)
                    statuses.append(status)
                    bodies.append(body)
                    times.append(datetime.now(timezone.utc))
                out = pdf.copy()
                out["status"] = statuses
                out["body"] = bodies
                out["fetched_at"] = times
                yield out

        spread = requests.repartition(self.partitions) if self.partitions else requests
        return spread.mapInPandas(call, schema)


class RecordedTransport:
    """Answer each request with the latest recorded reply for the same URL.

    ``replies`` holds ``city, status, body, fetched_at`` (and optionally
    ``response_id`` to break ties); the URL of a recorded reply is built from
    its city with the same ``base_url``. Requests without a recording get null
    status, body and call time.
    """

    def __init__(self, replies: DataFrame, base_url: str, city: str = "city"):
        self.replies = replies
        self.base_url = base_url
        self.city = city

    def fetch(self, requests: DataFrame) -> DataFrame:
        tiebreak = [F.col("response_id")] if "response_id" in self.replies.columns else []
        latest = (self.replies
                  .where(F.col(self.city).isNotNull())
                  .groupBy(request_url(self.base_url, F.col(self.city)).alias("_url"))
                  .agg(F.max(F.struct(F.col("fetched_at"), *tiebreak, F.col("status"),
                                      F.col("body"))).alias("_r")))
        joined = requests.join(latest, requests["url"] == latest["_url"], "left")
        return joined.select(*[requests[c] for c in requests.columns],
                             F.col("_r.status").alias("status"), F.col("_r.body").alias("body"),
                             F.col("_r.fetched_at").alias("fetched_at"))


def fetch_observations(locations: DataFrame, transport, base_url: str,
                       city: str = "city") -> DataFrame:
    """Call the service once per location, keeping each reply's status, body and call time."""
    requests = locations.withColumn("url", request_url(base_url, F.col(city)))
    return transport.fetch(requests)

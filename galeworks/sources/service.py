"""HTTP requests to the weather service, made in parallel by the executors."""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame

from galeworks.schemas import HTTP_RESPONSE_SCHEMA, record

# Takes a URL, headers and a timeout in seconds; returns the status and body, or raises.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


def http_transport() -> Transport:
    """Return a transport that makes real requests, as a closure that is serialized with the tasks."""

    def get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
        # Check the scheme: some URLs come from earlier responses, and urllib also opens local files.
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError("not an HTTP URL")
        request = urllib.request.Request(url, headers=dict(headers))
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return get


@dataclass(frozen=True)
class ServiceConfig:
    """Connection and concurrency settings for the weather service.

    At most ``tasks`` times ``threads`` requests run concurrently; ``tasks`` defaults to the
    cluster's parallelism. Public services expect a contact address in ``user_agent``.
    """

    base_url: str
    user_agent: str = "galeworks"
    timeout_seconds: float = 10
    tasks: int | None = None
    threads: int = 20
    transport: Transport = field(default_factory=http_transport)


def fetch_responses(requests_df: DataFrame, config: ServiceConfig) -> DataFrame:
    """Fetch each row's ``url`` and add ``status``, ``body``, ``error`` and ``fetched_at``.

    A failed request produces a row with an error and never fails the job. Write the result
    before using it, since every action on it would repeat the requests.
    """
    headers = {"User-Agent": config.user_agent, "Accept": "application/geo+json"}
    transport = config.transport
    timeout = config.timeout_seconds
    threads = config.threads
    arrow_types = (pa.int32(), pa.string(), pa.string(), pa.timestamp("us", "UTC"))
    response_fields = [
        pa.field(name, dtype)
        for name, dtype in zip(HTTP_RESPONSE_SCHEMA.names, arrow_types)
    ]

    def fetch_url(url: str) -> tuple[int | None, str | None, str | None, datetime]:
        try:
            status, body = transport(url, headers, timeout)
            error = f"HTTP {status}" if status >= 400 else None
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        return status, body, error, datetime.now(timezone.utc)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Response bodies are far larger than URLs, so keep only a few per thread in memory.
        chunk_size = 16 * threads
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    responses = pool.map(fetch_url, chunk["url"].to_pylist())
                    for response_field, values in zip(response_fields, zip(*responses)):
                        chunk = chunk.append_column(
                            response_field, pa.array(values, response_field.type)
                        )
                    yield chunk

    num_tasks = config.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
    return requests_df.repartition(num_tasks, "url").mapInArrow(
        fetch_batches, record(requests_df.schema, HTTP_RESPONSE_SCHEMA)
    )

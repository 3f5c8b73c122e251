"""Fetching the monthly archive over HTTP.

A *service* answers requests: ``service(request, timeout)`` gives the status
and the body of one :class:`ArchiveRequest`.  :class:`HttpArchive` is the real
one.  Every request has one deadline, from the connection to the last byte, and
whatever goes wrong gives an answer without status and body, never an error.

* :func:`fetch_archive` fetches a table of requests on the executors.
* :func:`fetch_once` does so for a month range and lands every answer once, for
  all later steps to read.
* :func:`archive_source` is the ``news_archive`` data source: a batch read has one
  partition per month, and a stream polls the months that the recency horizon
  touches.  Polls are logged before they are handed on, so a batch that is run
  again gets the same responses.

Options of the data source: ``url`` (the base; a month is
``{url}/{year}/{month}.json``), ``api.secret`` (sent as the ``api-key`` query
parameter; options with ``secret`` or ``url`` in their name are redacted from
plans), ``first`` and ``last`` (``YYYY-MM``), ``timeout`` (seconds, default 360),
and for streams ``horizon`` (seconds, default 1800) and ``log`` (a folder that
all executors share).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ..functions.months import Month, horizon_months, in_month_range, months_in_range
from .store import commits, live_commits, read_store, write_batch

RESPONSE_SCHEMA = ("response_id bigint, request_kind string, year int, month int, "
                   "requested_at timestamp, status int, body string")
DEFAULT_TIMEOUT_S = 360
DEFAULT_CONNECTIONS = 8
MONTHS_PER_LANDING = 12

Answer = tuple[int | None, str | None]


@dataclass(frozen=True)
class ArchiveRequest:
    """A request for one month; ``number`` counts repeated requests for it from 1."""

    year: int
    month: int
    number: int = 1
    key: str | None = field(default=None, repr=False)

    @property
    def path(self) -> str:
        return f"/{self.year}/{self.month}.json"


Service = Callable[[ArchiveRequest, float], Answer]


class HttpArchive:
    """The archive service at a base URL."""

    def __init__(self, url: str):
        self.url = url.rstrip("/")

    def __call__(self, request: ArchiveRequest, timeout: float) -> Answer:
        import urllib.error
        import urllib.request

        key = f"?api-key={quote(request.key, safe='')}" if request.key else ""
        try:
            with urllib.request.urlopen(self.url + request.path + key, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as fault:
            return fault.code, fault.read().decode("utf-8", errors="replace")


def answer(service: Service, request: ArchiveRequest, timeout: float = DEFAULT_TIMEOUT_S) -> Answer:
    """The service's answer, or (None, None) if it fails in any way or takes longer than ``timeout`` seconds in all.

    What went wrong is not passed on, since the text of an error may hold the key.
    """
    found: list[Answer] = []

    def ask() -> None:
        try:
            found.append(service(request, timeout))
        except Exception:  # any failure is a request without an answer
            found.append((None, None))

    worker = threading.Thread(target=ask, daemon=True)
    worker.start()
    worker.join(timeout)
    return found[0] if found else (None, None)


def _response_id(kind: str, year: int, month: int, which: object) -> int:
    digest = hashlib.sha256(f"{kind}:{year}-{month}:{which}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def fetch_archive(requests: DataFrame, service: Service, key: str | None = None, timeout: float = DEFAULT_TIMEOUT_S,
                  connections: int = DEFAULT_CONNECTIONS) -> DataFrame:
    """One row per request (``year, month, request_no``) with what the service answered.

    Requests are spread over ``connections`` tasks, each of which holds one
    response at a time.  Columns are those of landed responses, with
    ``request_no`` and ``path``; ``status`` and ``body`` are null without an answer.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                request = ArchiveRequest(row["year"], row["month"], row["request_no"], key)
                at = dt.datetime.now(dt.timezone.utc)
                status, body = answer(service, request, timeout)
                response = _response_id("archive", request.year, request.month, request.number)
                yield pa.RecordBatch.from_pylist([{
                    **row, "response_id": response, "request_kind": "archive", "requested_at": at, "status": status,
                    "body": body, "path": request.path}], schema=_ANSWERS)

    asked = requests.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("request_no").cast("int"))
    return asked.repartition(connections, "year", "month", "request_no").mapInArrow(fetch, ANSWER_SCHEMA)


ANSWER_SCHEMA = f"{RESPONSE_SCHEMA}, request_no int, path string"
_ANSWERS = pa.schema([("response_id", pa.int64()), ("request_kind", pa.string()), ("year", pa.int32()), ("month", pa.int32()),
                      ("requested_at", pa.timestamp("us", "UTC")), ("status", pa.int32()), ("body", pa.string()),
                      ("request_no", pa.int32()), ("path", pa.string())])


def month_requests(months: DataFrame) -> DataFrame:
    """One request for each row of ``year, month``."""
    return months.select("year", "month", F.lit(1).alias("request_no"))


def fetch_once(requests: DataFrame, first: Month, last: Month, service: Service, landing: str, key: str | None = None,
               timeout: float = DEFAULT_TIMEOUT_S, connections: int = DEFAULT_CONNECTIONS) -> DataFrame:
    """Fetch the requests for a month range and return the landed answers.

    A year's months are landed at a time.  Those that ``landing`` holds already
    are not requested again, so a run that stopped goes on where it was, and
    every later step reads the same answers.
    """
    spark, months = requests.sparkSession, months_in_range(first, last)
    _, landed, _ = live_commits(commits(spark, landing))
    for at in range(0, len(months), MONTHS_PER_LANDING):
        begin, end = months[at], months[min(at + MONTHS_PER_LANDING, len(months)) - 1]
        part = begin[0] * 100 + begin[1]
        if part not in landed:
            own = requests.where(in_month_range(F.col("year"), F.col("month"), begin, end))
            write_batch(fetch_archive(own, service, key, timeout, connections), part, landing)
    return landed_answers(spark, landing)


def landed_answers(spark: SparkSession, landing: str) -> DataFrame:
    """The answers that :func:`fetch_once` has landed."""
    return read_store(spark, landing, StructType.fromDDL(ANSWER_SCHEMA)).drop("stored_at", "batch_id")


def _month(text: str) -> Month:
    year, month = text.split("-")
    return int(year), int(month)


class MonthPartition(InputPartition):
    """One month to request, for a stream with the time of the poll."""

    def __init__(self, year: int, month: int, poll: str | None = None):
        self.year, self.month, self.poll = year, month, poll


def archive_source(service: Service | None = None) -> type[DataSource]:
    """The ``news_archive`` data source; ``service`` takes the place of the one at ``url``."""

    def ask(options: dict, year: int, month: int) -> Answer:
        timeout = float(options.get("timeout", DEFAULT_TIMEOUT_S))
        return answer(service or HttpArchive(options["url"]), ArchiveRequest(year, month, key=options.get("api.secret")), timeout)

    class ArchiveReader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def partitions(self) -> list[InputPartition]:
            return [MonthPartition(y, m) for y, m in months_in_range(_month(self.options["first"]), _month(self.options["last"]))]

        def read(self, partition: MonthPartition) -> Iterator[tuple]:
            at = dt.datetime.now(dt.timezone.utc)
            year, month = partition.year, partition.month
            yield (_response_id("archive", year, month, at.isoformat()), "archive", year, month, at, *ask(self.options, year, month))

    class LivePollReader(DataSourceStreamReader):
        """Offsets are the times of polls, and each month of a poll is fetched and logged by a task."""

        def __init__(self, options: dict):
            if "log" not in options:
                raise ValueError("live polls need the option log: a shared folder that keeps their responses")
            self.options = options

        def initialOffset(self) -> dict:
            return {"poll": ""}

        def latestOffset(self) -> dict:
            return {"poll": dt.datetime.now(dt.timezone.utc).isoformat()}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            if start == end:
                return []
            months = horizon_months(dt.datetime.fromisoformat(end["poll"]), int(self.options.get("horizon", 1800)))
            return [MonthPartition(y, m, end["poll"]) for y, m in months]

        def read(self, partition: MonthPartition) -> Iterator[tuple]:
            year, month = partition.year, partition.month
            at = dt.datetime.fromisoformat(partition.poll)
            name = f"{at:%Y%m%dT%H%M%S%f}-{year}-{month}.json"
            status, body = logged(self.options["log"], name, lambda: ask(self.options, year, month))
            yield (_response_id("poll", year, month, partition.poll), "poll", year, month, at, status, body)

        def commit(self, end: dict) -> None:
            """Nothing to do: logged polls stay, as the record of what the service sent."""

    class ArchiveSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "news_archive"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return ArchiveReader(self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return LivePollReader(self.options)

    return ArchiveSource


def logged(folder: str, name: str, ask: Callable[[], Answer]) -> Answer:
    """The answer that ``folder`` keeps under ``name``; if there is none yet, ``ask`` for it and keep it."""
    from pyarrow import fs

    files, root = fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))
    path = f"{root}/{name}"
    if files.get_file_info(path).type == fs.FileType.NotFound:
        files.create_dir(root, recursive=True)
        part = f"{root}/.{uuid.uuid4().hex}"
        with files.open_output_stream(part, compression=None) as out:
            out.write(json.dumps(ask()).encode())
        files.move(part, path)
    with files.open_input_stream(path, compression=None) as kept:
        return tuple(json.loads(kept.read()))

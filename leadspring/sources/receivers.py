"""Destinations for a batch of leads: an outbox folder or a webhook."""

from __future__ import annotations

import hashlib
import math
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspring.operators.joins import skew_join
from leadspring.sources.claims import Receipts
from leadspring.sources.folders import Folder
from leadspring.sources.literals import create_literal_df
from leadspring.sources.tables import AppendTable

# Persist receipts after this many pages per connection to limit redelivery after a crash.
_PAGES_PER_RECEIPT = 8


class Receiver(Protocol):
    @property
    def destination(self) -> str:
        """A stable identifier. A batch claimed for one destination is never sent to another."""

    def deliver(self, batch_id: str, payloads: DataFrame, receipts: Receipts) -> None:
        """Deliver one batch, raising if it is not fully accepted.

        ``payloads`` has one JSON object per lead in ``payload`` and a 1-based sequence number in
        ``seq_no``. A failed batch is retried with the same id and the ``receipts`` recorded by
        earlier attempts.
        """


class Endpoint(Protocol):
    def post_each(self, pages: DataFrame, attempt: int) -> DataFrame:
        """Post each row's ``body`` as page ``page`` of ``pages`` for its ``batch_id``.

        The result has ``batch_id``, ``page`` and ``refusal`` (the error, or null on success).
        Evaluating it sends the requests as a side effect, so it must be evaluated exactly once.
        """


class Outbox:
    """A folder with one JSON Lines subfolder per batch and a table of pre-serialized JSON arrays.

    Each line is ``{"seq_no":1,"lead":{...}}``. Reading files in name order yields lines in
    ``seq_no`` order. Delivery is idempotent: a redelivered batch is stored only once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self._queued = AppendTable(
            self.folder / "_queued", "batch_id string, body string"
        )

    @property
    def destination(self) -> str:
        return self.folder.qualified_path()

    def deliver(
        self, batch_id: str, payloads: DataFrame, receipts: Receipts | None = None
    ) -> None:
        target = self.folder / batch_id
        if target.exists():
            return
        line_expr = """concat('{"seq_no":', seq_no, ',"lead":', payload, '}')"""
        with target.draft() as staging:
            payloads.orderBy("seq_no").selectExpr(line_expr).write.text(staging.path)
            target.publish(staging)

    def queue(self, bodies: DataFrame) -> None:
        """Enqueue batches given as one ``body`` per ``batch_id``, skipping those already queued."""
        new_bodies = bodies.join(self._queued.read(), "batch_id", "left_anti")
        self._queued.append(self._queued.next_version(), new_bodies)

    def batch_ids(self) -> list[str]:
        return self.folder.names()

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the leads of one or all batches, with their ids, sequence number and raw payload."""
        spark = self.folder.spark
        paths = [
            (self.folder / name).path
            for name in self.batch_ids()
            if batch_id in (None, name)
        ]
        if paths:
            folder_name = F.split_part(
                F.col("_metadata.file_path"), F.lit("/"), F.lit(-2)
            )
            lines = spark.read.text(paths).withColumn("batch_id", folder_name)
        else:
            lines = create_literal_df(spark, [], "batch_id string, value string")
        line_schema = (
            "seq_no bigint, lead struct<workspace_id: string, account_id: string>"
        )
        return lines.select(
            "batch_id",
            F.from_json("value", line_schema).alias("line"),
            F.regexp_extract("value", '(?s),"lead":(.*)}', 1).alias("payload"),
        ).select("batch_id", "line.seq_no", "line.lead.*", "payload")

    def pages(self, page_size: int) -> DataFrame:
        """Paginate all batches for an ``Endpoint``. Each queued body is one page, unchanged."""
        queued = self._queued.read().withColumns({"page": F.lit(1), "pages": F.lit(1)})
        leads = self.read()
        page_counts = leads.groupBy("batch_id").agg(
            F.max(_page_number(page_size)).alias("pages")
        )
        return queued.unionByName(
            skew_join(_build_request_bodies(leads, page_size), page_counts, "batch_id")
        )


def _page_number(page_size: int) -> Column:
    return F.expr(f"CAST((seq_no - 1) DIV {page_size} + 1 AS int)")


def _build_request_bodies(payloads: DataFrame, page_size: int) -> DataFrame:
    sorted_payloads = "sort_array(collect_list(struct(seq_no, payload))).payload"
    pages = payloads.groupBy("batch_id", _page_number(page_size).alias("page"))
    return pages.agg(
        F.expr(f"concat('[', array_join({sorted_payloads}, ','), ']') AS body")
    )


def post_json(url: str, body: bytes, headers: dict[str, str], timeout: float) -> None:
    """POST ``body``, raising on any non-2xx response."""
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        urllib.request.build_opener(_NoRedirects).open(request, timeout=timeout).close()
    except urllib.error.HTTPError as error:
        with error:
            reason = error.read().decode(errors="replace")
        raise OSError(f"the webhook answered {error.code}: {reason}") from None


class _NoRedirects(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would resend the request without its body and report success."""

    def redirect_request(self, *_: object) -> None:
        return None


@dataclass(frozen=True)
class Webhook:
    """An HTTP endpoint that accepts JSON arrays of leads.

    Executors post one request per page, with at most ``connections`` concurrent requests. The
    endpoint can restore the order from the ``X-Batch-Id``, ``X-Page`` and ``X-Page-Count`` headers.
    An accepted page gets a receipt and is not posted again. Duplicates occur only after a lost
    response or an executor or run failure, and can be detected by their ``Idempotency-Key``.

    Set ``name`` if the URL may change while a batch is pending.
    """

    url: str
    page_size: int = 5000
    connections: int = 4
    timeout_seconds: float = 60.0
    post: Callable[[str, bytes, dict[str, str], float], None] = post_json
    name: str | None = None

    @property
    def destination(self) -> str:
        # Hash the URL because it is often a secret and this value is stored with the ledger.
        return (
            self.name or f"webhook-{hashlib.sha256(self.url.encode()).hexdigest()[:16]}"
        )

    def deliver(self, batch_id: str, payloads: DataFrame, receipts: Receipts) -> None:
        page_size = receipts.page_size(self.page_size)
        page_count = math.ceil(payloads.count() / page_size)
        pending_pages = sorted(set(range(1, page_count + 1)) - receipts.pages())
        errors = {}
        chunk_size = self.connections * _PAGES_PER_RECEIPT
        for start in range(0, len(pending_pages), chunk_size):
            chunk = pending_pages[start : start + chunk_size]
            in_range = F.col("seq_no").between(
                (chunk[0] - 1) * page_size + 1, chunk[-1] * page_size
            )
            leads = payloads.filter(in_range & _page_number(page_size).isin(chunk))
            pages = _build_request_bodies(
                leads.withColumn("batch_id", F.lit(batch_id)), page_size
            )
            results = self.post_each(
                pages.withColumn("pages", F.lit(page_count))
            ).collect()
            errors |= {
                result.page: result.refusal for result in results if result.refusal
            }
            if errors.keys() >= set(chunk):
                break
            receipts.add(set(chunk) - errors.keys())
        if errors:
            page, reason = min(errors.items())
            raise OSError(
                f"page {page} of {page_count} of batch {batch_id} was refused: {reason}"
            )

    def post_each(self, pages: DataFrame, attempt: int = 1) -> DataFrame:
        url = self.url
        post = self.post
        timeout = self.timeout_seconds

        def try_post_page(
            batch_id: str, page: int, pages: int, body: str
        ) -> str | None:
            headers = {
                "Content-Type": "application/json",
                "Idempotency-Key": f"{batch_id}:{page}",
                "X-Batch-Id": batch_id,
                "X-Page": str(page),
                "X-Page-Count": str(pages),
            }
            try:
                post(url, body.encode(), headers, timeout)
            except Exception as error:
                # Raising would trigger a task retry and repost the preceding pages.
                return f"{type(error).__name__}: {error}"
            return None

        def post_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                errors = pa.array(
                    [try_post_page(**row) for row in batch.to_pylist()], pa.string()
                )
                yield batch.select(["batch_id", "page"]).append_column(
                    "refusal", errors
                )

        return (
            pages.select("batch_id", "page", "pages", "body")
            .repartition(self.connections, "batch_id", "page")
            .sortWithinPartitions("batch_id", "page")
            .mapInArrow(post_pages, "batch_id string, page int, refusal string")
        )

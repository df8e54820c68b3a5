"""Test batch delivery to the outbox and webhook without opening network connections."""

from __future__ import annotations

import io
import json
import os
import time
import urllib.request
import urllib.response
from email.message import Message
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import TaskContext

from leadspring.operators.numbering import with_row_ids
from leadspring.plans.outreach.forward import forward_outbox
from leadspring.plans.outreach.run import run_outreach
from leadspring.rules import DEFAULT_RULES
from leadspring.sources.claims import Claims, ClaimOwner, Receipts
from leadspring.sources.ledger import Ledger
from leadspring.sources.literals import create_empty_df
from leadspring.sources.receivers import Outbox, Webhook, post_json
from leadspring.sources.schemas import SENT_LEADS
from tests.compare import column, to_sorted_tuples
from tests.tables import account, action, make_df, workspace, write_tables

URL = "http://receiver.invalid/leads"
LEADS = [{"account_id": f"a{i}", "note": 'é\n,"lead":}\u2028'} for i in range(1, 8)]


@pytest.fixture
def payloads(spark):
    serialized_leads = (json.dumps(lead, ensure_ascii=False) for lead in LEADS)
    return make_df(
        spark, "seq_no bigint, payload string", enumerate(serialized_leads, start=1)
    )


def test_outbox_delivery_is_idempotent_and_preserves_order(spark, payloads, output):
    outbox = Outbox(spark, output)
    outbox.deliver("batch", payloads)
    outbox.deliver("batch", payloads)
    files = sorted(Path(output).glob("*/part-*"))
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert records == [
        {"seq_no": seq_no, "lead": lead} for seq_no, lead in enumerate(LEADS, start=1)
    ]
    assert column(outbox.read().orderBy("seq_no"), "payload") == column(
        payloads, "payload"
    )


@pytest.fixture
def ledger(spark, output) -> Ledger:
    ledger = Ledger(spark, f"{output}/ledger")
    ledger.start_from(create_empty_df(spark, SENT_LEADS))
    return ledger


@pytest.fixture
def new_receipts(spark, ledger):
    owner = ClaimOwner("run", "webhook")
    return lambda: Receipts(
        Claims(ledger).claim(with_row_ids(spark.range(1)), owner), owner
    )


class FakeTransport:
    """Fake HTTP transport that records requests to a directory and can reject them by body content."""

    def __init__(self, log_dir: Path) -> None:
        self._folder = log_dir
        self.refuse_bodies_with(None)

        def post(url, body, headers, timeout):
            rejected_substring = json.loads((log_dir / "unwanted").read_text())
            accepted = (
                rejected_substring is None or rejected_substring not in body.decode()
            )
            request = {**headers, "body": body.decode(), "accepted": accepted}
            (log_dir / f"{time.time_ns()}-{uuid4()}.json").write_text(
                json.dumps(request)
            )
            if not accepted:
                raise OSError("no room")

        self.post = post

    def refuse_bodies_with(self, substring: str | None) -> None:
        (self._folder / "unwanted").write_text(json.dumps(substring))

    def requests(self, accepted: bool = True) -> list[dict]:
        requests = (
            json.loads(file.read_text()) for file in sorted(self._folder.glob("*.json"))
        )
        return [request for request in requests if request["accepted"] == accepted]

    def accounts(self) -> list[str]:
        return sorted(
            lead["account_id"]
            for r in self.requests()
            for lead in json.loads(r["body"])
        )


@pytest.fixture
def wire(tmp_path) -> FakeTransport:
    return FakeTransport(tmp_path)


@pytest.mark.parametrize(("page_size", "pages"), [(7, 1), (3, 3)])
def test_webhook_paginates_with_stable_idempotency_keys(
    payloads, wire, new_receipts, page_size, pages
):
    webhook = Webhook(URL, page_size, post=wire.post)
    webhook.deliver("batch", payloads, new_receipts())
    webhook.deliver("batch", payloads.repartition(5), new_receipts())
    requests = sorted(wire.requests(), key=lambda request: request["X-Page"])
    assert requests[::2] == requests[1::2]
    assert [
        (r["Idempotency-Key"], r["X-Page"], r["X-Page-Count"]) for r in requests[::2]
    ] == [(f"batch:{page}", str(page), str(pages)) for page in range(1, pages + 1)]
    assert [
        lead for request in requests[::2] for lead in json.loads(request["body"])
    ] == LEADS


def test_retried_task_resends_identical_pages(payloads, tmp_path, new_receipts):
    def record_and_crash_on_first_attempt(url, body, headers, timeout):
        attempt = TaskContext.get().attemptNumber()
        (tmp_path / f"{headers['Idempotency-Key']}.{attempt}").write_bytes(body)
        if attempt == 0:
            os._exit(1)

    webhook = Webhook(
        URL, page_size=4, connections=1, post=record_and_crash_on_first_attempt
    )
    webhook.deliver("batch", payloads, new_receipts())
    requests = {path.name: path.read_bytes() for path in tmp_path.glob("batch:*")}
    assert sorted(requests) == ["batch:1.0", "batch:1.1", "batch:2.1"]
    assert requests["batch:1.0"] == requests["batch:1.1"]


def test_rejected_page_does_not_duplicate_other_pages_or_block_new_leads(
    spark, tmp_path, wire, ledger
):
    def run_job(num_accounts: int, page_size: int) -> None:
        ids = [f"a{i:02d}" for i in range(num_accounts)]
        source = write_tables(
            tmp_path / f"tables-{num_accounts}-{page_size}",
            credit_usage=[action("w", id_, 9) for id_ in ids],
            workspaces=[workspace("w")],
            accounts=map(account, ids),
        )
        webhook = Webhook(URL, page_size, connections=1, post=wire.post)
        run_outreach(spark, source, DEFAULT_RULES, ledger, webhook)

    all_account_ids = [f"a{i:02d}" for i in range(12)]
    wire.refuse_bodies_with("a03")
    for num_accounts in (11, 12):
        with pytest.raises(OSError, match="page 4 of 11 .* no room"):
            run_job(num_accounts, page_size=1)
    assert wire.accounts() == [id_ for id_ in all_account_ids if id_ != "a03"]
    assert len(wire.requests(accepted=False)) == 4
    assert column(ledger.read(), "account_id") == ["a11"]

    wire.refuse_bodies_with(None)
    run_job(12, page_size=5)
    assert (
        wire.accounts()
        == sorted(column(ledger.read(), "account_id"))
        == all_account_ids
    )


def test_forward_outbox_records_accepted_batches_and_resumes_pending_batches(
    spark, payloads, output, wire, ledger
):
    outbox = Outbox(spark, f"{output}/outbox")
    webhook = Webhook(URL, post=wire.post)
    outbox.deliver("lines", payloads)
    # These request bodies are synthetic test data.
    valid_body = '[ {"account_id": "b", "user_credits": 7}, {"account_id": "b"} ]'
    bodies = [("ready", valid_body), ("cut", valid_body[:-3]), ("none", "[]")]
    for _ in range(2):
        outbox.queue(make_df(spark, "batch_id string, body string", bodies))

    wire.refuse_bodies_with("a5")
    skipped_batches = [("cut", "unreadable", 0, 0), ("none", "empty", 0, 0)]
    states = to_sorted_tuples(forward_outbox(outbox, ledger, webhook, page_size=3))
    assert states == sorted(
        [*skipped_batches, ("lines", "waiting", 4, 0), ("ready", "recorded", 1, 2)]
    )
    wire.refuse_bodies_with(None)
    states = to_sorted_tuples(forward_outbox(outbox, ledger, webhook, page_size=3))
    assert states == sorted(
        [*skipped_batches, ("lines", "recorded", 1, 7), ("ready", "recorded", 0, 2)]
    )

    assert valid_body in (request["body"] for request in wire.requests())
    assert wire.accounts() == sorted(column(ledger.read(), "account_id"))
    assert column(ledger.read().dropna(subset="total_credits"), "total_credits") == [
        7.0
    ]


@pytest.mark.parametrize("status", [200, 299, 302, 404, 500])
def test_post_json_succeeds_only_on_2xx_response(monkeypatch, status):
    requests = []

    def fake_http_open(_, request):
        requests.append((request.get_method(), request.data))
        headers = Message()
        headers["Location"] = f"{URL}/moved"
        response = urllib.response.addinfourl(
            io.BytesIO(b"the reason"), headers, URL, status
        )
        response.msg = "status text"
        return response

    monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", fake_http_open)
    if status < 300:
        post_json(URL, b"[]", {}, timeout=1)
    else:
        with pytest.raises(OSError, match=f"{status}: the reason"):
            post_json(URL, b"[]", {}, timeout=1)
    assert requests == [("POST", b"[]")]

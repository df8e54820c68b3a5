"""Randomly generated warehouse tables, biased toward edge cases.

Timestamps fall on day, lookback and session boundaries, totals hit the threshold exactly, refunds
are frequent, and every kind of null, duplicate and conflict occurs. All data is synthetic,
including the malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from leadspring.rules import DEFAULT_RULES
from tests.tables import NOW, account, action, workspace

_WORKSPACES = ["", "É", *(f"w{index}" for index in range(22))]
_ACCOUNTS = ["", "Ω", *(f"a{index}" for index in range(70))]
_CAPABILITIES = [*DEFAULT_RULES.capability_names, "Edit", "edit ", "", None]
_COSTS = [None, 0, 1, -1, *(n * 10_000_000 for n in (1, 1, 2, 2, 3, 6, -1, -2, -3, -6))]
_PLANS = ["basic"] * 6 + ["Basic", " basic", "team", "STARTER", None]
_TIME_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1)]
_TIMES_OF_DAY = [timedelta(minutes=n) for n in (0, 0, 10, 30, 60, 90, 15 * 60)]


class _RowGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.07) -> object:
        return None if self.random() < null_probability else value

    def moment(self) -> datetime:
        days_ago = self.choice(
            [self.randint(-2, 9), self.randint(0, 22), self.randint(0, 80)]
        )
        return (
            NOW
            - timedelta(days_ago)
            + self.choice(_TIMES_OF_DAY)
            + self.choice(_TIME_OFFSETS)
        )

    def email(self) -> str | None:
        name = "".join(self.choices("abé", k=self.randint(1, 4)))
        address = name + self.choice([""] * 8 + ["+x", "+TEST"]) + "@one.example"
        variants = [address] * 12 + [
            address.upper(),
            f" {address}",
            f"{name}@staff.example",
        ]
        return self.choice(
            [*variants, f"{name}@two.example", "", " ", "a@b@c", "+x@one", None]
        )

    def user(self) -> tuple[str | None, str | None]:
        """Pick a user key. Most accounts use their own workspace or the next, chaining workspaces."""
        account_index = self.randrange(len(_ACCOUNTS))
        workspace_index = account_index // 3 + (
            account_index % 3 == 2 and account_index % 7 != 0 and self.random() < 0.5
        )
        if self.random() < 0.3:
            account_index = self.randrange(6)
            workspace_index = 0
        return self.maybe(_WORKSPACES[workspace_index % len(_WORKSPACES)]), self.maybe(
            _ACCOUNTS[account_index]
        )

    def action(self, usage_id: int) -> dict:
        workspace_id, account_id = self.user()
        created_at = self.moment()
        delay = timedelta(self.choice([0, 0, 0, 1, 1, 3, 9, -2])) + self.choice(
            _TIME_OFFSETS
        )
        return {
            "usage_id": usage_id,
            "workspace_id": workspace_id,
            "account_id": account_id,
            "capability": self.choice(_CAPABILITIES),
            "micro_credits": self.choice(_COSTS),
            "created_at": self.maybe(created_at),
            "received_at": created_at + delay,
        }

    def workspace(self) -> dict:
        created_at = datetime(2026, 3, 23) + timedelta(self.choice([0, 7, 20.375, 41]))
        return {
            "workspace_id": self.maybe(self.choice(_WORKSPACES)),
            "workspace_name": self.choice(["One", 'Two "\\\n🙂', None]),
            "plan_name": self.choice(_PLANS),
            "workspace_created_at": self.maybe(created_at + self.choice(_TIME_OFFSETS)),
            "billable_accounts": self.maybe(self.randint(0, 4)),
            "is_internal_workspace": self.maybe(self.random() < 0.1),
        }

    def account(self) -> dict:
        phone = f"({self.randint(1, 9)}) {self.randint(0, 9)}"
        return {
            "account_id": self.maybe(self.choice(_ACCOUNTS)),
            "email": self.email(),
            "first_name": self.maybe("Ana"),
            "last_name": self.maybe("Bell"),
            "phone": self.choice(
                [phone, phone.replace(" ", "-"), "000-000", "n/a", None, None]
            ),
            "domain": self.choice(
                ["one.example", " ONE.example", "two.example", "", " ", None]
            ),
            "is_internal_account": self.maybe(self.random() < 0.1),
        }

    def crm_record(self, id_column: str, index: int) -> dict:
        created_at = self.choice([None, NOW, NOW - timedelta(1)])
        return {id_column: f"r{index}", "email": self.email(), "created_at": created_at}

    def sent(self) -> dict:
        return {
            "account_id": self.maybe(self.choice(_ACCOUNTS[3::3])),
            "workspace_id": self.maybe(self.choice(_WORKSPACES)),
            "email": self.email(),
            "total_credits": self.maybe(61.5),
            "sfdc_lead_id": self.maybe("stale", 0.7),
            "sfdc_contact_id": self.maybe("stale", 0.7),
            "batch_id": self.maybe(f"b{self.randrange(30)}"),
            "sent_at": self.maybe(self.moment() - timedelta(self.choice([0, 21]))),
        }

    def post(self, post_id: int) -> dict:
        def make_lead() -> dict:
            prefix = self.choice(["user", "total"])
            ids = dict(zip(("workspace_id", "account_id"), self.user(), strict=True))
            usage = {
                f"{prefix}_credits": self.choice([70, 0.25, None]),
                f"{prefix}_actions": 3,
            }
            return ids | usage | {"email": self.email(), "unknown": {"nested": [1]}}

        body = json.dumps([make_lead() for _ in range(self.randint(0, 4))])
        return {
            "post_id": post_id,
            "batch_id": f"b{self.randrange(30)}",
            "attempt": self.choice([1, 2]),
            "posted_at": NOW
            - timedelta(hours=9 * self.randrange(6))
            + self.choice(_TIME_OFFSETS),
            "http_status": self.choice([200, 200, 299, 199, 300, 500, None]),
            "body": self.choice(
                [body] * 9 + [body[:-1], f"{body} x", body[1:-1], "[1]", None]
            ),
        }

    def feed_line(self, line_id: int, usage: list[dict]) -> dict:
        new_action = self.action(self.randint(len(usage) - 20, len(usage) + 20))
        fields = dict(self.choice([new_action, new_action, self.choice(usage)]))
        received_at = fields.pop("received_at")
        fields["created_at"] = fields["created_at"] and fields["created_at"].isoformat()
        invalid_values_by_field = {
            "usage_id": [None, "soon", 2**63],
            "micro_credits": ["n/a", 1.5, 2**63, ""],
            "created_at": ["2026-02-30T00:00:00Z", "2026-05-18T09:00:00", "today"],
        }
        for name, invalid_values in invalid_values_by_field.items():
            value = (
                self.choice(invalid_values) if self.random() < 0.08 else fields[name]
            )
            variants = (
                [value] if value is None else [value, str(value), {"value": str(value)}]
            )
            fields[name] = self.choice(variants)
        line = json.dumps(fields)
        raw_line = self.choice(
            [line] * 25 + [line[:-9], line + line, f"[{line}]", "", "7", None]
        )
        return {"line_id": line_id, "received_at": received_at, "raw_line": raw_line}

    def change(self, change_id: int) -> dict:
        return {
            "change_id": change_id,
            "workspace_id": self.choice(
                [_WORKSPACES[0], self.choice([*_WORKSPACES, "unlisted"])]
            ),
            "plan_name": self.choice([*_PLANS, "team", "enterprise"]),
            "billable_accounts": self.maybe(self.randint(0, 4)),
            "is_deleted": self.random() < 0.15,
            "changed_at": self.moment(),
        }

    def assignment(self, assignment_id: int) -> dict:
        return {
            "assignment_id": assignment_id,
            "workspace_id": self.maybe(self.choice(_WORKSPACES)),
            "arm": self.choice(["send", "control"] * 4 + ["Send", "pending", None]),
            "assigned_at": self.moment() - timedelta(14),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def _make_contact_boundary_tables() -> dict[str, list[dict]]:
    """Build qualifying users contacted once: just before, at, or just after the 21-day cutoff."""
    sent_times = {
        f"rested{offset}": NOW - timedelta(days=21, microseconds=offset)
        for offset in (1, 0, -1)
    }
    return {
        "credit_usage": [
            action("calm", account_id, 30, usage_id=-index)
            for index, account_id in enumerate(sent_times, 1)
        ],
        "workspaces": [workspace("calm")],
        "accounts": [account(account_id) for account_id in sent_times],
        "sent_leads": [
            {"account_id": account_id, "sent_at": sent_at}
            for account_id, sent_at in sent_times.items()
        ],
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    usage = [generator.action(index) for index in range(1500)]
    tables = {
        "credit_usage": usage,
        "workspaces": [generator.workspace() for _ in range(50)],
        "accounts": [generator.account() for _ in range(130)],
        "crm_leads": [generator.crm_record("lead_id", index) for index in range(60)],
        "crm_contacts": [
            generator.crm_record("contact_id", index) for index in range(60)
        ],
        "sent_leads": [generator.sent() for _ in range(35)],
        "webhook_posts": [generator.post(index) for index in range(70)],
        "usage_feed": [generator.feed_line(index, usage) for index in range(200)],
        "workspace_changes": [generator.change(index) for index in range(140)],
    }
    boundary_tables = _make_contact_boundary_tables()
    tables = {
        name: generator.with_copies(rows + boundary_tables.get(name, []))
        for name, rows in tables.items()
    }
    return tables | {
        "holdout_arms": generator.with_copies(
            [generator.assignment(index) for index in range(40)]
        )
    }

"""Sequential pure-Python reference implementation used to verify parallel settlement."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

from tests.support.tables import read_rows

EXACT_DECIMAL_CONTEXT = Context(prec=2_000, rounding=ROUND_HALF_UP)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), context=EXACT_DECIMAL_CONTEXT)


class SerialBank:
    """Reference bank that loads an input directory and tracks balances, daily totals and payment outcomes."""

    def __init__(self, data_dir: str):
        self.accounts = sorted(
            read_rows(data_dir, "bank_accounts"), key=lambda row: row["account_id"]
        )
        self.customers = {
            row["customer_id"]: row for row in read_rows(data_dir, "bank_customers")
        }
        self.rates = read_rows(data_dir, "exchange_rates")
        unique_requests = {
            row["seq"]: row for row in read_rows(data_dir, "payment_requests")
        }.values()
        self.queue = sorted(
            unique_requests, key=lambda row: (row["requested_at"], row["seq"])
        )
        self.transfers = [row for row in self.queue if row["kind"] == "transfer"]
        self.balances = {row["account_id"]: row["balance"] for row in self.accounts}
        self.sent = defaultdict(Decimal)
        for row in read_rows(data_dir, "bank_transactions"):
            if row["created_at"] and row["amount_kzt"]:
                self.sent[row["from_account_id"], row["created_at"].date()] += row[
                    "amount_kzt"
                ]
        self.booked: list[tuple] = []
        self.seen: dict[int, dict] = {}
        self._by_number, self._by_iin = {}, {}
        for row in reversed(self.accounts):
            self._by_number[row["account_number"], False] = row
            if row["is_active"]:
                self._by_number[row["account_number"], True] = self._by_iin[
                    self.holder(row)["iin"]
                ] = row

    def account(
        self, account_number: str | None, active_only: bool = True
    ) -> dict | None:
        return (
            None
            if account_number is None
            else self._by_number.get((account_number, active_only))
        )

    def holder(self, account: dict) -> dict:
        return self.customers.get(account["customer_id"], defaultdict(lambda: None))

    def value(self, request: dict) -> Decimal | None:
        valid_rates = [
            (row["valid_from"], row["rate_id"], row["rate"])
            for row in self.rates
            if request["currency"] is not None
            and (row["from_currency"], row["to_currency"])
            == (request["currency"], "KZT")
            and row["valid_from"]
            and row["valid_to"]
            and row["valid_from"] <= request["requested_at"] <= row["valid_to"]
        ]
        rate = (
            1 if request["currency"] == "KZT" else max(valid_rates, default=[None])[-1]
        )
        return (
            None
            if rate is None or request["amount"] is None
            else EXACT_DECIMAL_CONTEXT.multiply(request["amount"], rate)
        )

    def exceeds_limit(self, request: dict, source: dict) -> bool:
        limit = self.holder(source)["daily_limit_kzt"]
        total = EXACT_DECIMAL_CONTEXT.add(
            self.sent[source["account_id"], request["requested_at"].date()],
            self.value(request),
        )
        return (
            request["ignore_daily_limit"] is False
            and limit is not None
            and total > limit
        )

    def lacks(self, account: dict, amount: Decimal) -> bool:
        balance = self.balances[account["account_id"]]
        return balance is not None and balance < amount

    def add(self, account: dict | None, amount: Decimal) -> None:
        if account and self.balances[account["account_id"]] is not None:
            self.balances[account["account_id"]] = round_to_cents(
                self.balances[account["account_id"]] + amount
            )

    def run(self, *kinds: str) -> dict[int, tuple]:
        """Settle requests of the given kinds and return their results keyed by ``seq``."""
        handlers = {"transfer": self._transfer, "salary_batch": self._batch}
        with localcontext(EXACT_DECIMAL_CONTEXT):
            return {
                row["seq"]: handlers[row["kind"]](row)
                for row in self.queue
                if row["kind"] in kinds
            }

    def _move(
        self,
        request: dict,
        source: dict,
        target: dict,
        amount: Decimal,
        amount_kzt: Decimal,
    ) -> None:
        self.add(source, -amount)
        self.add(target, amount)
        self.sent[
            source["account_id"], request["requested_at"].date()
        ] += round_to_cents(amount_kzt)
        self.booked.append(
            (
                source["account_id"],
                target["account_id"],
                round_to_cents(amount),
                round_to_cents(amount_kzt),
            )
        )

    def _transfer(self, request: dict) -> tuple:
        amount = request["amount"]
        amount_kzt = self.value(request)
        source = self.account(request["from_account"])
        target = self.account(request["to_account"])
        checks = {
            "INVALID_AMOUNT": lambda: amount is None,
            "A001": lambda: not source,
            "A002": lambda: not target,
            "A003": lambda: self.holder(source)["status"] not in (None, "active"),
            "A004": lambda: self.lacks(source, amount),
            "A006": lambda: amount_kzt is None,
            "A005": lambda: self.exceeds_limit(request, source),
        }
        if source:
            self.seen[request["seq"]] = {
                "balance": self.balances[source["account_id"]],
                "today_total": self.sent[
                    source["account_id"], request["requested_at"].date()
                ],
            }
        error_code = next(
            (code for code, is_violated in checks.items() if is_violated()), None
        )
        if error_code:
            return error_code, None
        self._move(request, source, target, amount, amount_kzt)
        return "SUCCESS", round_to_cents(amount_kzt)

    def _batch(self, request: dict) -> tuple:
        payer = self.account(request["from_account"])
        lines = _parse_payment_lines(request["payments"])
        if not payer:
            return "NO_ACCOUNT", None, None, None
        if lines is None:
            return "BAD_PAYMENTS", None, None, None
        if self.lacks(payer, sum(amount or 0 for _, amount in lines)):
            return "NO_FUNDS", None, None, None
        failures = []
        for iin, amount in lines:
            payee = None if iin is None else self._by_iin.get(iin)
            if not payee:
                failures.append(
                    (
                        iin,
                        f"No active account for IIN {'<NULL>' if iin is None else iin}",
                    )
                )
            elif amount is None:
                failures.append((iin, "Invalid amount"))
            elif self.holder(payer)["status"] not in (None, "active"):
                failures.append((iin, "Customer not active"))
            elif self.lacks(payer, amount):
                failures.append((iin, "Insufficient funds"))
            elif abs(round_to_cents(amount)) >= 10**16:
                failures.append((iin, "numeric field overflow"))
            else:
                self._move(request, payer, payee, amount, amount)
        return "DONE", len(lines) - len(failures), len(failures), failures


def _parse_payment_lines(payments_json: str | None) -> list[tuple] | None:
    try:
        elements = json.loads(
            payments_json or "", parse_float=Decimal, parse_int=Decimal
        )
    except ValueError:
        return None
    if not isinstance(elements, list):
        return None
    lines = []
    for element in elements:
        iin, amount = (
            element.get(key) if isinstance(element, dict) else None
            for key in ("iin", "amount")
        )
        if isinstance(amount, str) and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)", amount, re.ASCII
        ):
            amount = Decimal(amount)
        if not isinstance(amount, Decimal | None):
            return None
        lines.append((None if iin is None else str(iin), amount))
    return lines

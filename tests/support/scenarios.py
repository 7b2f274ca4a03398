"""Builders for small synthetic bank datasets whose results depend heavily on processing order."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

START = datetime(2025, 6, 24, 9)


def customer(
    customer_id: int, limit: int | None = None, status: str | None = "active"
) -> dict:
    return {
        "customer_id": customer_id,
        "iin": f"{customer_id:012d}",
        "status": status,
        "daily_limit_kzt": limit,
    }


def account(number: int, balance: int | str | None, **overrides: object) -> dict:
    return {
        "account_id": number,
        "customer_id": number,
        "account_number": f"N{number}",
        "currency": "KZT",
        "balance": None if balance is None else Decimal(balance),
        "is_active": True,
        **overrides,
    }


def rate(
    rate_id: int,
    currency: str,
    value: str | None,
    from_day: float = -1,
    to_day: float = 30,
) -> dict:
    return {
        "rate_id": rate_id,
        "from_currency": currency,
        "to_currency": "KZT",
        "rate": None if value is None else Decimal(value),
        "valid_from": START + timedelta(from_day),
        "valid_to": START + timedelta(to_day),
    }


def transfer(
    seq: int, source: int, target: int, amount: int | str | None, **overrides: object
) -> dict:
    return {
        "seq": seq,
        "requested_at": START,
        "kind": "transfer",
        "from_account": f"N{source}",
        "to_account": f"N{target}",
        "amount": None if amount is None else Decimal(amount),
        "currency": "KZT",
        "ignore_daily_limit": False,
        **overrides,
    }


def salary_batch(
    seq: int, source: int, payments: list | str | None, **overrides: object
) -> dict:
    return {
        "seq": seq,
        "requested_at": START,
        "kind": "salary_batch",
        "from_account": f"N{source}",
        "payments": json.dumps(payments) if isinstance(payments, list) else payments,
        **overrides,
    }


def payment_line(payee_id: int, amount: object, **overrides: object) -> dict:
    return {"iin": f"{payee_id:012d}", "amount": amount, **overrides}


def make_high_contention_bank(
    seed: int, requests: int = 400, num_accounts: int = 12
) -> dict[str, list[dict]]:
    """Generate tables with low balances and frequent payments. Account 1 sends about a third of the requests."""
    rng = random.Random(seed)
    account_ids = range(1, num_accounts + 1)
    queue = []
    for seq in range(requests):
        source = 1 if rng.random() < 0.33 else rng.randint(1, num_accounts + 1)
        requested_at = START + timedelta(hours=rng.randrange(60))
        if rng.random() < 0.2:
            amounts = [5, 20.25, "12.50", -30, None, 7.005, -2.995, 0.004]
            lines = [
                payment_line(rng.randint(1, num_accounts + 1), rng.choice(amounts))
                for _ in range(rng.randrange(6))
            ]
            queue.append(salary_batch(seq, source, lines, requested_at=requested_at))
        else:
            overrides = {
                "requested_at": requested_at,
                "currency": rng.choice(["KZT"] * 6 + ["USD", "USD", "GBP", None]),
                "ignore_daily_limit": rng.choice([False] * 6 + [True, None]),
            }
            amount = rng.choice([10, 20, 30, 50, 80, "0.01", "33.33", 0, -15, None])
            queue.append(
                transfer(
                    seq, source, rng.randint(1, num_accounts + 1), amount, **overrides
                )
            )
    statuses = {3: "frozen", 4: None}
    balances = {5: None, 6: -40}
    return {
        "bank_customers": [
            customer(n, rng.choice([60, 150, None]), statuses.get(n, "active"))
            for n in account_ids
        ],
        "bank_accounts": [
            account(n, balances.get(n, rng.choice([0, 50, 100]))) for n in account_ids
        ],
        "exchange_rates": [
            rate(1, "USD", "1.500015"),
            rate(2, "USD", "2", 1, 1.5),
            rate(3, "USD", None, 2, 2.1),
        ],
        "bank_transactions": [
            {
                "transaction_id": 70,
                "from_account_id": 1,
                "amount_kzt": 30,
                "created_at": START,
            }
        ],
        "audit_log": [{"log_id": 500}],
        "payment_requests": queue + queue[:25],
    }

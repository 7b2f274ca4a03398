"""Jobs on a bank's customers, accounts, ledger, audit log and payment queue."""

from tallyhouse.bank.audit import (
    audit_field_changes,
    audit_json_search,
    audit_key_value_table,
    ledger_audit_reconciliation,
    merge_customer_changes,
)
from tallyhouse.bank.changelog import account_write_contention, apply_committed_changes
from tallyhouse.bank.estimates import (
    approx_amount_quantiles,
    approx_daily_active_accounts,
    approx_heavy_senders,
)
from tallyhouse.bank.layouts import (
    account_bucket_layout,
    account_pair_lookup,
    active_account_lookup,
    customer_email_lookup,
    ledger_day_layout,
    storage_report,
)
from tallyhouse.bank.ledger import (
    account_statement,
    append_ledger_rows,
    delete_restrict_accounts,
    ledger_rate_reconciliation,
    post_balances,
)
from tallyhouse.bank.load import bank_load
from tallyhouse.bank.payroll import payroll_payment_lines
from tallyhouse.bank.queue import (
    process_payment_queue,
    process_salary_batches,
    process_transfers,
    transfer_audit_trail,
)
from tallyhouse.bank.reports import (
    customer_balance_summary,
    daily_transaction_report,
    largest_transactions,
    salary_batch_summary,
)
from tallyhouse.bank.risk import transaction_failure_model, unusual_transaction_scores
from tallyhouse.bank.searches import stored_layout_search
from tallyhouse.bank.status_history import customer_status_history
from tallyhouse.bank.surveillance import (
    dormant_accounts,
    linked_account_groups,
    reciprocal_transfers,
    suspicious_activity,
    suspicious_customers,
)
from tallyhouse.bank.transfers import (
    convert_currency,
    daily_limit_check,
    guarded_debits,
    transfer_if_sufficient,
    validate_transfers,
)

__all__ = [
    "account_bucket_layout",
    "account_pair_lookup",
    "account_statement",
    "account_write_contention",
    "active_account_lookup",
    "append_ledger_rows",
    "apply_committed_changes",
    "approx_amount_quantiles",
    "approx_daily_active_accounts",
    "approx_heavy_senders",
    "audit_field_changes",
    "audit_json_search",
    "audit_key_value_table",
    "bank_load",
    "convert_currency",
    "customer_balance_summary",
    "customer_email_lookup",
    "customer_status_history",
    "daily_limit_check",
    "daily_transaction_report",
    "delete_restrict_accounts",
    "dormant_accounts",
    "guarded_debits",
    "largest_transactions",
    "ledger_audit_reconciliation",
    "ledger_day_layout",
    "ledger_rate_reconciliation",
    "linked_account_groups",
    "merge_customer_changes",
    "payroll_payment_lines",
    "post_balances",
    "process_payment_queue",
    "process_salary_batches",
    "process_transfers",
    "reciprocal_transfers",
    "salary_batch_summary",
    "storage_report",
    "stored_layout_search",
    "suspicious_activity",
    "suspicious_customers",
    "transaction_failure_model",
    "transfer_audit_trail",
    "transfer_if_sufficient",
    "unusual_transaction_scores",
    "validate_transfers",
]

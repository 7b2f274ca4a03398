"""Tests for report thresholds, options and views, using datasets small enough to verify by hand."""

from datetime import timedelta

from tallyhouse import bank, staff
from tallyhouse.plans.views import drop_view, read_view, rename_view
from tallyhouse.sources.store import read_tables
from tallyhouse.staff.departments import build_roster
from tests.support.compare import collect_sorted
from tests.support.scenarios import START, account, customer, rate
from tests.support.tables import add_file, write_tables


def test_balance_summary_uses_point_in_time_exchange_rates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bank_customers=[
            customer(1, limit=2_000),
            customer(2, limit=0),
            customer(3),
            customer(4),
            customer(5),
        ],
        bank_accounts=[
            account(1, 8, currency="USD"),
            account(2, 4_000),
            account(3, 1),
            account(4, 1, currency="GBP"),
        ],
        exchange_rates=[rate(1, "USD", "500", 0, 1), rate(2, "USD", "470", -9, 0)],
    )
    bank.customer_balance_summary(spark, data_dir, as_of=START)
    summary_df = spark.sql("SELECT * EXCEPT (full_name) FROM customer_balance_summary")
    assert collect_sorted(summary_df) == [
        (1, 4_000, 200.0, 2),
        (2, 4_000, None, 2),
        (3, 1, None, 4),
        (4, None, None, 1),
    ]
    earlier_summary_df = bank.customer_balance_summary(
        spark, data_dir, as_of=START - timedelta(microseconds=1)
    )
    assert earlier_summary_df.filter("customer_id = 1").first().total_kzt == 3_760


def test_suspicious_activity_threshold_boundaries(spark, tmp_path):
    offsets_by_sender = {
        1: [0, 60],
        2: [0, 0],
        3: [0, 59.999999],
        4: range(0, 3_601, 360),
        5: range(0, 3_700, 361),
        None: [0, 0],
    }
    ledger = [
        {
            "from_account_id": sender,
            "created_at": START + timedelta(seconds=offset),
            "amount_kzt": 5_000_000,
        }
        for sender, offsets in offsets_by_sender.items()
        for offset in offsets
    ]
    ledger = [
        {"transaction_id": n, **row}
        for n, row in enumerate([*ledger, {"amount_kzt": 5_000_001}])
    ]
    data_dir = write_tables(tmp_path, bank_transactions=ledger)
    assert bank.suspicious_activity(spark, data_dir).count() == len(ledger) - 2
    flagged_df = bank.suspicious_activity(spark, data_dir, flagged_only=True)
    assert collect_sorted(
        flagged_df.select(
            "transaction_id", "hour_count", "is_large", "is_frequent", "is_rapid"
        )
    ) == [
        (2, 2, False, False, True),
        (3, 2, False, False, True),
        (5, 2, False, False, True),
        (16, 11, False, True, False),
        (30, 0, True, False, False),
    ]
    relaxed_thresholds = {"large_kzt": 6_000_000, "per_hour": 11, "rapid_seconds": 1}
    assert (
        bank.suspicious_activity(
            spark, data_dir, flagged_only=True, **relaxed_thresholds
        ).count()
        == 2
    )


def test_view_reflects_source_changes_and_can_be_renamed_and_dropped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        employees=[{"emp_id": 1, "salary": 55_000}, {"emp_id": 2, "salary": 55_001}],
    )
    assert staff.top_performers(spark, data_dir).count() == 1
    add_file(data_dir, "employees", [{"emp_id": 3, "salary": 90_000}])
    for _ in range(2):
        rename_view(spark, "top_performers", "best_paid")
    assert collect_sorted(read_view(spark, "best_paid").select("emp_id")) == [
        (2,),
        (3,),
    ]
    drop_view(spark, "best_paid")
    assert not spark.catalog.tableExists("best_paid") and not spark.catalog.tableExists(
        "top_performers"
    )


def test_roster_is_independent_of_block_size(spark, rough_dir):
    tables = read_tables(spark, rough_dir, "departments", "employees", "projects")
    assert collect_sorted(build_roster(*tables, block_size=2)) == collect_sorted(
        build_roster(*tables)
    )

"""Verify that rerunning a job after new files arrive either processes them idempotently or raises an error."""

import pytest

from tallyhouse import staff
from tallyhouse.bank.load import insert_delivery, load_delivery
from tallyhouse.errors import InputChanged
from tallyhouse.jobs import get_all_jobs, plain_sql
from tallyhouse.sources.schemas import schema_of
from tallyhouse.sources.store import Store, read_table
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.scenarios import (
    START,
    account,
    salary_batch,
    customer,
    payment_line,
    transfer,
)
from tests.support.side_by_side import submit_checks
from tests.support.tables import add_file, write_tables


def day(day_number):
    """Return the input rows for the given day, keyed by table name."""
    payment = {
        "from_account_id": 1,
        "to_account_id": 2,
        "amount": 10 * day_number,
        "status": "completed",
    }
    change = {
        "txn_id": day_number,
        "account_id": 1,
        "amount": 3 + 2 * day_number,
        "logged_at": START,
    }
    seq = 10 * day_number
    return {
        "bank_transactions": [{"transaction_id": -day_number, **payment}],
        "payment_requests": [
            transfer(seq, 1, 2, 30),
            transfer(seq + 1, 1, 9, 80),
            salary_batch(seq + 2, 1, [payment_line(2, 5)]),
        ],
        "change_log": [
            {"seq": seq, "op": "add", **change},
            {"seq": seq + 1, "op": "commit", **change},
        ],
        "employees": [{"emp_id": day_number, "department": "IT", "salary": 50_000}],
        "customer": [{"c_custkey": day_number, "c_name": "Ann", "c_acctbal": -1}],
    }


EXPECTED_ROWS = {
    "apply_committed_changes": [(1, 112), (2, 0)],
    "transfer_if_sufficient": [(1, 40, 2, 2), (2, 60, 0, 0)],
}
SQL_VERIFIED_JOBS = [
    "append_ledger_rows",
    "bank_load",
    "database_backup",
    "delete_cascade_customers",
    "department_raises_returning",
    "payroll_payment_lines",
    "post_balances",
    "shop_validated_load",
    "validate_transfers",
]


@pytest.fixture(scope="module")
def second_runs(request, spark, tmp_path_factory):
    def check_rerun(name):
        base_dir = tmp_path_factory.mktemp(name)
        data_dir = write_tables(
            base_dir, bank_accounts=[account(1, 100), account(2, 0)], **day(1)
        )
        get_all_jobs()[name](spark, data_dir, str(base_dir / "output"))
        for table, rows in day(2).items():
            add_file(data_dir, table, rows)
        result_df = get_all_jobs()[name](spark, data_dir, str(base_dir / "output"))
        if name in EXPECTED_ROWS:
            assert collect_sorted(result_df) == EXPECTED_ROWS[name]
        else:
            assert_matches_sql(result_df, plain_sql()[name], data_dir)

    yield from submit_checks(request, check_rerun)


@pytest.mark.parametrize("name", [*EXPECTED_ROWS, *SQL_VERIFIED_JOBS])
def test_rerun_processes_new_input(second_runs, name):
    second_runs[name].result()


def test_step_rejects_new_input_after_downstream_commit(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, **day(1))
    for _ in range(2):
        staff.department_raises_returning(spark, data_dir, output_dir)
        staff.staff_maintenance_run(spark, data_dir, output_dir)
    add_file(data_dir, "employees", day(2)["employees"])
    with pytest.raises(InputChanged, match="new output folder"):
        staff.department_raises_returning(spark, data_dir, output_dir)
    assert Store(spark, output_dir).version == 2


def write_input_batch(batch_dir, **tables):
    for table, rows in tables.items():
        add_file(batch_dir, table, rows)
    return str(batch_dir)


def test_batch_is_validated_against_existing_rows(spark, tmp_path, output_dir):
    first_dir = write_input_batch(tmp_path / "first", bank_customers=[customer(5)])
    load_delivery(spark, first_dir, output_dir, 1)
    customers = [
        customer(5),
        customer(1) | {"iin": customer(5)["iin"]},
        customer(2, status="gone") | {"iin": "same"},
        *[customer(customer_id) | {"iin": "same"} for customer_id in (3, 4)],
        *[customer(6)] * 2,
        *[customer(customer_id) | {"iin": None} for customer_id in (7, 8)],
    ]
    second_dir = write_input_batch(
        tmp_path / "second",
        bank_customers=customers,
        bank_accounts=[account(n, 0) for n in (3, 4, 5)],
    )
    for _ in range(2):
        assert [
            row[2:]
            for row in collect_sorted(load_delivery(spark, second_dir, output_dir, 2))
        ] == [
            *[(3, "inserted", None), (4, "orphan", None), (5, "inserted", None)],
            *[
                (1, "key_taken", 5),
                (2, "bad_value", None),
                (3, "inserted", None),
                (4, "key_repeated", 3),
            ],
            *[
                (5, "id_taken", None),
                *[(6, "id_repeated", None)] * 2,
                (7, "inserted", None),
                (8, "inserted", None),
            ],
        ]
    assert [
        row[0]
        for row in collect_sorted(read_table(spark, output_dir, "bank_customers"))
    ] == [3, 5, 7, 8]
    assert read_table(spark, output_dir, "bank_customers_quarantine").count() == 6
    with pytest.raises(InputChanged, match="new number"):
        load_delivery(spark, first_dir, output_dir, 2)


def test_one_invalid_row_can_reject_entire_insert(spark, tmp_path, output_dir):
    batch_dir = write_input_batch(
        tmp_path / "offered", bank_customers=[customer(1), customer(2, status="gone")]
    )
    result_df = load_delivery(spark, batch_dir, output_dir, 1, reject_whole=True)
    assert collect_sorted(result_df.select("row_id", "verdict")) == [
        (1, "rejected"),
        (2, "bad_value"),
    ]
    assert read_table(spark, output_dir, "bank_customers").isEmpty()


def test_batch_of_new_ids_is_scanned_only_twice(spark, output_dir):
    store = Store(spark, output_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    for batch_id in (1, 2):
        rows_read.value = 0
        rdd = spark.sparkContext.parallelize(
            [customer(10 * batch_id + n) for n in range(5)], 1
        ).map(count_read)
        result_df = insert_delivery(
            store, batch_id, {"bank_customers": rdd.toDF(schema_of("bank_customers"))}
        )
        assert [row.verdict for row in result_df.collect()] == ["inserted"] * 5
        assert rows_read.value == 2 * 5


def test_load_handles_null_ids_duplicate_ids_and_empty_tables_idempotently(
    spark, tmp_path, output_dir
):
    batches = [
        [],
        [(None, "inserted"), (None, "inserted")],
        [
            (None, "inserted"),
            (1, "inserted"),
            (2, "id_repeated"),
            (2, "id_repeated"),
            (9, "inserted"),
        ],
        [(0, "inserted"), (1, "id_taken"), (1, "id_taken")],
        [(9, "id_taken"), (10, "inserted")],
    ]
    for batch_id, expected in enumerate(batches):
        batch_dir = write_input_batch(
            tmp_path / str(batch_id),
            exchange_rates=[{"rate_id": row_id} for row_id, _ in expected],
        )
        for _ in range(2):
            assert (
                collect_sorted(
                    load_delivery(spark, batch_dir, output_dir, batch_id).select(
                        "row_id", "verdict"
                    )
                )
                == expected
            )
    assert [
        row[0]
        for row in collect_sorted(read_table(spark, output_dir, "exchange_rates"))
    ] == [*[None] * 3, 0, 1, 9, 10]


def test_load_is_idempotent_with_duplicate_parent_rows(spark, tmp_path, output_dir):
    store = Store(spark, output_dir)
    store.append(
        "bank_customers",
        spark.createDataFrame([customer(1)] * 2, schema_of("bank_customers")),
    )
    store.commit()
    batch_dir = write_input_batch(tmp_path / "offered", bank_accounts=[account(1, 0)])
    first_result = collect_sorted(load_delivery(spark, batch_dir, output_dir, 1))
    assert (
        collect_sorted(load_delivery(spark, batch_dir, output_dir, 1)) == first_result
    )

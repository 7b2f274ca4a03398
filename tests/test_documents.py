"""Tests for strict JSON parsing and semantic equality. Malformed JSON inputs are synthetic test data."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse import bank
from tallyhouse.functions import documents
from tallyhouse.sources.store import read_table
from tests.support.compare import collect_sorted
from tests.support.scenarios import account, salary_batch, customer
from tests.support.tables import write_tables

JSON_TYPE_CASES = {
    ' {"a": 1, "a": [2]}\n': "object",
    "[]": "array",
    '"1"': "string",
    "-1.50e3": "number",
    "12345678901234567890.5": "number",
    "false": "boolean",
    "null": "null",
}
INVALID_JSON = [
    "",
    " ",
    '{"a": 1} x',
    "{}{}",
    "1, 2",
    "1] x",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    "[1",
]


def make_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_parser_accepts_only_one_complete_json_value(spark):
    parsed_df = documents.with_parsed_json(
        make_text_df(spark, [*JSON_TYPE_CASES, *INVALID_JSON, None]), value="text"
    )
    assert dict(
        parsed_df.select("text", documents.kind("value")).collect()
    ) == JSON_TYPE_CASES | dict.fromkeys([*INVALID_JSON, None])


def test_json_equals_ignores_formatting_but_not_type(spark):
    cases = [
        ("5", "5.00", True),
        ("500", "5e2", True),
        ("5", '"5"', False),
        ("null", "null", True),
        ('"\\u0041"', '"A"', True),
        ('"1.0"', '"1"', False),
        ("9007199254740993", "9007199254740992", False),
        (
            '{"a": [1e10, {"b": 2}], "c": null}',
            '{"c":null,"a":[10000000000,{"b":2.0}]}',
            True,
        ),
        ("[1e0, 2]", "[2, 1]", False),
        ("[1e0]", "[1, 1]", False),
    ]
    parsed_df = documents.with_parsed_json(
        spark.createDataFrame(cases, ["one", "other", "wanted"]), a="one", b="other"
    )
    assert (
        parsed_df.select(
            "one", "other", documents.json_equals(col("a"), col("b"))
        ).collect()
        == cases
    )


def test_json_contains_is_type_sensitive_and_top_level_only(spark):
    matching = [
        '{"id": 1, "a.b": null}',
        '{"x": 0, "a.b": null, "\\u0069d": 1.0}',
        '{"id": 2, "a.b": null, "id": 1}',
    ]
    non_matching = [
        '{"id": 1}',
        '[{"id": 1, "a.b": null}]',
        '{"in": {"id": 1, "a.b": null}}',
        '{"id": 1, "a.b": null',
        None,
    ]
    non_matching += [
        f'{{"id": {value}, "a.b": null}}' for value in ('"1"', "1.5", "true", "[1]")
    ]
    result_df = documents.filter_json_contains(
        make_text_df(spark, matching + non_matching), "text", '{"id": 1, "a.b": null}'
    )
    assert [row.text for row in result_df.collect()] == matching


def test_empty_pattern_matches_every_object(spark):
    assert collect_sorted(
        documents.filter_json_contains(
            make_text_df(spark, ["{}", "[]", "1", None]), "text", "{}"
        )
    ) == [("{}",)]


@pytest.mark.parametrize(
    "pattern", ["[1]", "1", '{"a": {"b": 1}}', '{"a": []}', '{"a": NaN}', "{"]
)
def test_search_rejects_unsupported_patterns(spark, sample_dir, pattern):
    with pytest.raises(ValueError, match="pattern must be a JSON object"):
        bank.audit_json_search(spark, sample_dir, pattern)


def test_merge_distinguishes_null_from_missing_and_applies_deletes(spark, tmp_path):
    changes = [
        (1, "UPDATE", '{"status": null, "phone": 5, "email": "old", "email": "new"}'),
        (2, "UPDATE", '{"phone": "lost"}'),
        (2, "DELETE", None),
        (2, "UPDATE", '{"email": "again"}'),
        (3, "DELETE", "{}"),
        (3, "INSERT", '["no object"]'),
        (4, "INSERT", "{}"),
    ]
    audit_rows = [
        {
            "log_id": log_id,
            "table_name": "customers",
            "record_id": record_id,
            "action": action,
            "new_values": new_values,
        }
        for log_id, (record_id, action, new_values) in enumerate(changes)
    ]
    customers = [
        {**customer(customer_id), "phone": "kept"} for customer_id in (1, 2, 3)
    ]
    merged_df = bank.merge_customer_changes(
        spark, write_tables(tmp_path, audit_log=audit_rows, bank_customers=customers)
    )
    assert collect_sorted(merged_df) == [
        (1, None, "new", "kept"),
        (2, None, "again", None),
        (4, None, None, None),
    ]


def test_payroll_lines_parse_irregular_elements_and_quarantine_non_array_batches(
    spark, tmp_path, output_dir
):
    payments = """[
        {"iin": "000000000001", "amount": 1.005, "description": "SALARY June"},
        {"iin": 17, "amount": "-2.5", "description": " bonus"},
        {"amount": 1.5e2, "description": 7}, {"amount": "1e2"}, {"amount": "3\\n"}, {"amount": 1e16}, null
    ]"""
    tables = {"bank_customers": [customer(1)], "bank_accounts": [account(1, 0)]}
    requests = [
        salary_batch(1, 1, payments),
        salary_batch(2, 1, "{}"),
        salary_batch(3, 1, []),
    ]
    data_dir = write_tables(tmp_path, **tables, payment_requests=requests)
    assert [
        row[2:]
        for row in collect_sorted(
            bank.payroll_payment_lines(spark, data_dir, output_dir)
        )
    ] == [
        ("000000000001", Decimal("1.01"), "SALARY June", 1),
        ("17", Decimal("-2.50"), "salary  bonus", None),
        (None, 150, "salary 7", None),
        *[(None, None, "salary payment", None)] * 4,
    ]
    assert collect_sorted(
        read_table(spark, output_dir, "payroll_quarantine").select(
            "seq", "raw_payments"
        )
    ) == [(2, "{}")]


def test_amounts_are_not_double_rounded(spark, tmp_path):
    amounts = [
        "0.0049999999999999999999",
        "0.004" + "9" * 60,
        "4999999999999999999999e-24",
        "5e-3",
    ]
    requests = [
        salary_batch(
            1, 1, "[" + ",".join(f'{{"amount":{text}}}' for text in amounts) + "]"
        )
    ]
    lines_df = bank.payroll_payment_lines(
        spark, write_tables(tmp_path, payment_requests=requests)
    )
    assert [row[3] for row in collect_sorted(lines_df)] == [0, 0, 0, Decimal("0.01")]


def test_parser_raises_when_session_disallows_duplicate_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    with pytest.raises(ValueError, match="allowDuplicateKeys"):
        documents.with_parsed_json(session.sql("SELECT '{}' AS text"), value="text")

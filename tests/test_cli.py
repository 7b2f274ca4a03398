"""Test that the CLI parses typed options and passes them to jobs."""

from datetime import datetime

from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import get_all_jobs


def test_every_job_is_listed_in_help_and_has_docstring():
    usage = build_parser().format_help()
    assert all(name in usage and job.__doc__ for name, job in get_all_jobs().items())


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    queue_args = parse(
        [
            "process_payment_queue",
            "in",
            "--output-dir",
            "out",
            "--as-of",
            "2025-01-02 03:00",
        ]
    )
    assert (queue_args.data_dir, queue_args.output_dir, queue_args.as_of) == (
        "in",
        "out",
        datetime(2025, 1, 2, 3),
    )
    stream_args = parse(
        ["stream_process_transfers", "in", "--files-per-batch", "2", "--settle-late"]
    )
    assert (
        stream_args.files_per_batch,
        stream_args.poll_seconds,
        stream_args.settle_late,
    ) == (2, None, True)


def test_save_option_writes_result_as_parquet(
    spark, sample_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)
    main(["largest_transactions", sample_dir, "--count", "3", "--save", output_dir])
    assert spark.read.parquet(output_dir).count() == 3

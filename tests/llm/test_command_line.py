"""Tests for the corpus jobs' command-line interface."""

from lookalike.cli import build_parser, build_job_kwargs
from lookalike.llm.__main__ import JOBS


def test_parsed_command_runs_job(spark, small_dir):
    args = build_parser(JOBS).parse_args(
        ["formatted_conversations", small_dir, "--loss-roles", "nobody"]
    )
    formatted = args.job(spark, **build_job_kwargs(args.job, vars(args))).collect()
    assert formatted and not any(row.loss_spans for row in formatted)

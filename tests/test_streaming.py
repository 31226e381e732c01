"""Tests for streaming failure recovery and late or duplicate records. File contents are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lookalike import streaming
from lookalike.definitions import load_sql_definitions
from lookalike.session import session_settings
from lookalike.sources.batch_table import BatchTable
from lookalike.streaming.contacts import ContactStream
from lookalike.streaming.deliveries import AttributeFileStream
from lookalike.streaming.job import StreamJob
from lookalike.streaming.prospects import (
    LevelCountStream,
    ListingPurchaseStream,
    ScoringStream,
)
from lookalike.streaming.sales import (
    BuyerRegistryStream,
    CohortStream,
    NewBuyerStream,
    WeeklyCohortStream,
)
from tests.comparison import to_indexed_pandas, run_sql, collect_sorted_tuples
from tests.tables import (
    to_arrow_table,
    make_change_record,
    read_tables,
    make_sale,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Return a function that writes rows to a job's input directories and runs the job.

    If ``crash`` is set, the job fails right after writing that table and is then restarted.
    """

    def run(
        job: StreamJob, *rows_per_input: list[dict], crash: BatchTable | None = None
    ) -> None:
        input_dirs = [tmp_path / "inboxes" / name for name in job.inputs]
        for input_dir, rows in zip(input_dirs, rows_per_input, strict=True):
            input_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow_table(input_dir.name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        if crash:
            original_write = BatchTable.write

            def write_then_fail(table, *args):
                original_write(table, *args)
                if table is crash:
                    raise RuntimeError("power cut")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(BatchTable, "write", write_then_fail)
                job.catch_up(*input_dirs)
        job.catch_up(*input_dirs)

    return run


def test_cohort_stream_deduplicates_sales_lines(spark, tmp_path, deliver):
    job = CohortStream(spark, tmp_path)
    deliver(job, [make_sale(), make_sale(), make_sale(invoice_no=2, is_closed=1)])
    deliver(job, [make_sale(is_closed=1)])
    deliver(
        job,
        [
            make_sale(loaded_at=datetime(2030, 1, 1)),
            make_sale(quantity=5),
            make_sale(invoice_no=3),
        ],
        crash=job.table,
    )
    assert collect_sorted_tuples(job.result().select("invoice_no")) == [
        (1,),
        (1,),
        (3,),
    ]


def test_state_is_consistent_after_batch_replay(spark, tmp_path, deliver):
    job = BuyerRegistryStream(spark, tmp_path)
    deliver(
        job,
        [
            make_sale(warehouse_key=9),
            make_sale(customer_key=2, invoice_date_key=20180330),
        ],
    )
    deliver(
        job, [make_sale(invoice_date_key=20160101, warehouse_key=55)], crash=job.table
    )
    deliver(job, [make_sale(), make_sale(invoice_date_key=None)])
    assert collect_sorted_tuples(job.result()) == [
        (1, 3, 20160101, 20190115, 9, True),
        (2, 1, 20180330, 20180330, 2, False),
    ]


def test_running_stream_ingests_file_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = WeeklyCohortStream(spark, tmp_path)
    input_dir.mkdir()
    for name in ("new", "old"):
        pq.write_table(to_arrow_table("fact_sales", [make_sale()]), tmp_path / name)
    os.utime(tmp_path / "old", (0, 0))
    query = job.start(input_dir, every="100 milliseconds")
    try:
        for expected_count, name in enumerate(("new", "old"), 1):
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
            assert job.result().first().line_count == expected_count
    finally:
        query.stop()


def test_new_buyers_are_aggregated_across_batches(spark, tmp_path, deliver):
    crosswalk_rows = [
        {"row_ord": row_ord, "customer_key": key, "enterprise_no": "7"}
        for row_ord, key in enumerate([1, 1, 2])
    ]
    job = NewBuyerStream(
        spark, write_tables(tmp_path / "in", crosswalk=crosswalk_rows), tmp_path
    )
    deliver(job, [make_sale(), make_sale(customer_key=3)], crash=job.table)
    deliver(job, [make_sale(), make_sale(customer_key=2, invoice_date_key=20180401)])
    assert collect_sorted_tuples(job.result()) == [("A7", 3, 20180401, 2, None)]


def test_listing_purchase_join_is_independent_of_arrival_order(
    spark, tmp_path, deliver
):
    def make_listing(key):
        return {
            "row_ord": key,
            "customer_key": key,
            "listed_at": datetime(2019, 1, 1, 23),
        }

    def make_purchases(key):
        return [
            make_sale(customer_key=key, invoice_date_key=date_key)
            for date_key in (20190101, 20190102, 20190401, 20190402)
        ]

    job = ListingPurchaseStream(spark, tmp_path)
    deliver(job, [make_listing(1)], make_purchases(2), crash=job.listings)
    deliver(
        job,
        [make_listing(2), make_listing(3)],
        make_purchases(1) + make_purchases(3),
        crash=job.pairs,
    )
    deliver(job, [], make_purchases(1)[2:3])
    actual = collect_sorted_tuples(job.result().select("prospect_row", "days_after"))
    assert actual == [(1, 1), (1, 90), (1, 90), (2, 1), (2, 90), (3, 1), (3, 90)]


def test_contact_stream_applies_change_with_highest_sequence_number(
    spark, tmp_path, deliver
):
    accounts = to_arrow_table(
        "dim_customer",
        [{"customer_key": key, "mailing_city": "old"} for key in (1, 2, 3, 4)],
    )
    job = ContactStream(spark, spark.createDataFrame(accounts), tmp_path)
    deliver(
        job,
        [
            make_change_record(5, 1, "D"),
            make_change_record(6, 2),
            make_change_record(7, 3),
        ],
        crash=job.table,
    )
    late_changes = [
        make_change_record(1, 1, mailing_city="late"),
        make_change_record(2, 2, mailing_city="late"),
    ]
    deliver(job, [*late_changes, make_change_record(8, 3, mailing_city="back")])
    actual = collect_sorted_tuples(
        job.result().select("customer_key", "mailing_city", "last_change_seq")
    )
    assert actual == [(3, "Back", 8), (4, "Old", None)]


def test_large_file_is_numbered_across_partitions_and_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = AttributeFileStream(spark, tmp_path)
    input_dir.mkdir()
    (input_dir / "large.csv").write_bytes(
        b"".join(b"A%d,CAF\xc9,,,,,,\r\n" % line_no for line_no in range(1, 3001))
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        job.catch_up(input_dir)
    (input_dir / "small.csv").write_bytes(
        b'header\n\n"open\nB1,,,,,,,\nA1,a\rb,,,,4+,,\n'
    )
    (input_dir / "empty.csv").write_bytes(b"header\n\r\n")
    job.catch_up(input_dir)
    load_log = [
        (Path(name).name, *counts)
        for name, *counts in collect_sorted_tuples(job.result())
    ]
    assert load_log == [
        ("large.csv", 2999, 0, 0, 0, 2999, 2999),
        ("small.csv", 0, 1, 1, 1, 0, 0),
    ]
    accepted_df = job.accepted.read().select(
        "line_no", "enterprise_key", "be_company_name"
    )
    assert collect_sorted_tuples(accepted_df) == [
        (line_no, f"A{line_no}", "CAFÉ") for line_no in range(2, 3001)
    ]
    quarantined_df = job.quarantine.read().select("line_no", "status")
    assert collect_sorted_tuples(quarantined_df) == [
        (3, "malformed"),
        (4, "bad_key"),
        (5, "bad_number"),
    ]


def test_streaming_scores_match_batch_scores(spark, data_dir, campaign, candidates):
    actual = to_indexed_pandas(
        streaming.stream_prospect_scores(
            spark, data_dir, model_dir=f"{campaign}/model"
        ),
        "row_ord",
    )
    excluded = (
        run_sql(data_dir, load_sql_definitions()["prospect_exclusions"])
        .to_pandas()
        .set_index("row_ord")
        .sort_index()
    )
    assert actual.score[actual.status == "scored"].equals(candidates.score)
    assert actual.status[actual.score.isna()].equals(excluded.reason)


def test_recovers_from_crash_between_score_and_quarantine_writes(
    spark, data_dir, campaign, candidates, tmp_path, deliver
):
    prospects = read_tables(data_dir)["prospects"]
    job = ScoringStream(spark, f"{campaign}/model", tmp_path)
    deliver(job, prospects[:300], crash=job.scores)
    deliver(ScoringStream(spark, f"{campaign}/model", tmp_path), prospects[300:])
    actual = to_indexed_pandas(job.result(), "row_ord")
    assert len(actual) == len(prospects) and actual.score.dropna().equals(
        candidates.score
    )


def test_rare_level_becomes_frequent_after_crash_recovery(spark, tmp_path, deliver):
    job = LevelCountStream(spark, tmp_path, state_partitions=2)
    column = "be_yellow_page_code"
    deliver(job, [{column: 1}] * 17 + [{column: 2}])
    deliver(job, [{column: 2}, {column: 3}], crash=job.table)
    assert collect_sorted_tuples(job.result().where(f"column_name = '{column}'")) == [
        (column, "1", 17, 20),
        (column, "2", 2, 20),
    ]
    assert len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 2


@pytest.mark.parametrize("files", [1, 2, 6])
def test_backfill_reads_table_in_place_and_picks_up_new_files(spark, tmp_path, files):
    table_dir = tmp_path / "in" / "fact_sales.parquet"
    job = WeeklyCohortStream(spark, tmp_path / "out")
    table_dir.mkdir(parents=True)
    for file_index in range(files):
        pq.write_table(
            to_arrow_table("fact_sales", [make_sale()]),
            table_dir / f"{file_index}.parquet",
        )
    assert job.backfill(table_dir.parent).first().line_count == files
    assert job.table.last_batch() + 1 == min(files, 3)
    pq.write_table(
        to_arrow_table("fact_sales", [make_sale()]), table_dir / "later.parquet"
    )
    assert job.backfill(table_dir.parent).first().line_count == files + 1
    with pytest.raises(ValueError, match="other inputs"):
        job.backfill(write_tables(tmp_path / "elsewhere"))


@pytest.mark.parametrize(
    ("stream", "table"),
    [(CohortStream, "cohort"), (ListingPurchaseStream, "purchases")],
)
def test_batch_does_not_read_history_of_other_periods(
    spark, tmp_path, deliver, stream, table
):
    job = stream(spark, tmp_path)
    listing = {"row_ord": 1, "customer_key": 1, "listed_at": datetime(2019, 1, 1)}
    deliver(job, *[[], [make_sale(invoice_date_key=20180401)]][-len(job.inputs) :])
    # Deliberately corrupt the old file so that the batch fails if it is read.
    (old_file,) = (tmp_path / table).rglob("*.parquet")
    old_file.write_bytes(b"unreadable")
    deliver(job, *[[listing], [make_sale()]][-len(job.inputs) :])
    assert (job.table if stream is CohortStream else job.pairs).read_batch(
        1
    ).count() == 1

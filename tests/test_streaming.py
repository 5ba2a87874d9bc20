"""Streams give the same tables however their rows are batched, stopped and replayed."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from starmill import streaming
from starmill.plans.medals.increments import DIM_ATHLETE_TABLE, FACT_WINS_TABLE
from starmill.sources.folders import Folder
from starmill.sources.tables import Sources
from starmill.streaming.batches import start_streaming_load
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.tables import add_rows, copy_sources, add_feed_files, read_source

STREAMED_TABLES = {
    streaming.stream_sales_reason_load: "order_headers",
    streaming.stream_medal_star: "medal_results",
    streaming.stream_rate_upsert: "currency_rates",
    streaming.stream_file_intake: "export_files",
}


def split_source_table(source_dir, folder, table, count):
    """Copy the sources with only one random part of ``table``; return the folder and the other parts."""
    rows = read_source(source_dir, table).to_pylist()
    random.Random(6).shuffle(rows)
    first, *others = (rows[start::count] for start in range(count))
    return (
        copy_sources(
            source_dir, folder, lambda name, rows: first if name == table else rows
        ),
        others,
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["stop before publishing", "stop after publishing"]
)
@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_batches_and_restarts_do_not_change_the_result(
    spark, odd_data, tmp_path, monkeypatch, job, published
):
    table = STREAMED_TABLES[job]
    target = str(tmp_path / "warehouse")
    publish = Folder.touch
    data_dir, parts = split_source_table(odd_data, tmp_path, table, 3)
    job(spark, data_dir, target)
    for part in parts:
        add_rows(tmp_path, table, part)

    def stop(folder, marker):
        if published:
            publish(folder, marker)
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(Folder, "touch", stop)
        job(spark, data_dir, target, files_per_batch=1)
    resumed = job(spark, data_dir, target, files_per_batch=1)
    assert_rows_equal(
        resumed.drop("athlete_id"), job(spark, odd_data).drop("athlete_id").collect()
    )


def test_athlete_keys_stay_and_leave_no_gaps(spark, small_data, tmp_path, warehouse):
    data_dir, (rest,) = split_source_table(small_data, tmp_path, "medal_results", 2)
    streaming.stream_medal_star(spark, data_dir, warehouse.folder.root)
    earlier = collect_sorted_rows(warehouse.read(DIM_ATHLETE_TABLE))
    streaming.stream_medal_star(
        spark, add_rows(tmp_path, "medal_results", rest), warehouse.folder.root
    )
    athletes = collect_sorted_rows(warehouse.read(DIM_ATHLETE_TABLE))
    assert set(earlier) < set(athletes)
    keys = list(range(1, len(athletes) + 1))
    assert sorted(key for key, _, _ in athletes) == keys
    assert (
        sorted({row.athlete_id for row in warehouse.read(FACT_WINS_TABLE).collect()})
        == keys
    )


def test_correction_moves_a_line_and_an_older_delivery_does_not(
    spark, tmp_path, warehouse
):
    arrivals = [
        (5, "1|20130101|7|SO1|1|2|3.0\nbroken"),
        (9, "1|20130202|7|SO1|1|4|6.0"),
        (7, "1|20130303|7|SO1|1|9|9"),
    ]
    for day, content in arrivals:
        data_dir = add_feed_files(tmp_path, "warehouse", {str(day): content}, day)
        totals = streaming.stream_file_intake(spark, data_dir, warehouse.folder.root)
    assert_rows_equal(totals, [(20130202, 1, 4, 6)])
    assert_rows_equal(
        warehouse.read("live_rejected_sales_records").select("record"), [("broken",)]
    )


def test_stream_without_any_file_has_an_empty_table(spark, tmp_path):
    (tmp_path / "currency_rates.parquet").mkdir()
    assert streaming.stream_rate_upsert(spark, str(tmp_path)).isEmpty()


def test_stream_with_an_interval_keeps_running(spark, tmp_path, warehouse):
    stream = Sources(spark, add_rows(tmp_path, "territories", [])).stream("territories")
    query = start_streaming_load(
        stream,
        lambda batch, _: warehouse.append("t", batch),
        warehouse,
        "t",
        every="1 second",
    )
    try:
        for count in (1, 2):
            add_rows(tmp_path, "territories", [{"territoryid": count}])
            query.processAllAvailable()
            assert warehouse.read("t").count() == count
    finally:
        query.stop()


# Made-up rows for each stream, by a serial number ``id``, and the stored table that grows with them.
_DATE_EXPR = "timestamp_ntz'2001-01-01' + make_dt_interval(id div 50)"
_SALES_LINES_EXPR = (
    "transform(sequence(id, id + 99), n -> concat('1|20130101|7|SO', n, '|1|2|3.0'))"
)
SEQUENTIAL_ROW_EXPRS = {
    "order_headers": {"salesorderid": "id", "salesreasons": "array(1)"},
    "order_details": {"salesorderid": "id", "salesorderdetailid": "id"},
    "medal_results": {
        **dict.fromkeys(
            [
                "discipline_title",
                "event_title",
                "medal_type",
                "slug_game",
                "country_name",
            ],
            "'x'",
        ),
        "medal_id": "id",
        "athlete_full_name": "concat('Athlete ', id)",
    },
    "currency_rates": {
        **dict.fromkeys(["currencyratedate", "modifieddate"], _DATE_EXPR),
        "currencyrateid": "id",
        "fromcurrencycode": "'x'",
        "tocurrencycode": "string(id % 50)",
    },
    "export_files": {
        "feed": "if(id % 100 = 0, 'warehouse', NULL)",
        "file_path": "string(id)",
        "delivered_at": _DATE_EXPR,
        "file_bytes": f"if(id % 100 = 0, binary(array_join({_SALES_LINES_EXPR}, '\\n')), NULL)",
    },
}


def count_rows_scanned(spark, action):
    """The rows that Spark's tasks read from files while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()
    first = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = (stage for stage in range(first, context.dagScheduler().nextStageId()))
    known = (
        stage
        for stage in stages
        if spark.sparkContext.statusTracker().getStageInfo(stage)
    )
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in known
    )


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_small_batch_with_a_late_row_reads_a_small_share_of_a_backfill(
    spark, tmp_path, warehouse, job
):
    history = 400_000
    late = 150_000
    data_dir = str(tmp_path)
    add_rows(
        tmp_path,
        "games_hosts",
        [{"game_slug": "x", "game_location": "x", "game_year": 2000}],
    )
    add_rows(
        tmp_path, "country_sources", [{"country_name": "x", "source_name": "list"}]
    )

    def arrive(table, condition):
        columns = (
            f"{value} AS {name}" for name, value in SEQUENTIAL_ROW_EXPRS[table].items()
        )
        rows = spark.range(history + 100).where(condition).selectExpr(*columns)
        rows.write.option("parquet.page.row.count.limit", 2000).parquet(
            f"{data_dir}/{table}.parquet", mode="append"
        )

    arrive("order_details", "true")
    arrive(STREAMED_TABLES[job], f"id < {history} AND id != {late}")
    job(spark, data_dir, warehouse.folder.root)
    arrive(STREAMED_TABLES[job], f"id >= {history} OR id = {late}")
    assert (
        0
        < count_rows_scanned(spark, lambda: job(spark, data_dir, warehouse.folder.root))
        < history / 20
    )

"""End-to-end tests for the command-line interface."""

from forgepulse.cli import main
from forgepulse.schemas import (
    EVENT_SCHEMA,
    FEED_PAGE_SCHEMA,
    FLAT_BATCH_SCHEMA,
    RAW_EVENT_SCHEMA,
)
from tests.builders import (
    CLOCK,
    parse_timestamp,
    make_page_body,
    make_page,
    raw_event,
    write_file,
)
from tests.compare import rows


def test_commands_run_end_to_end(spark, tmp_path, capsys):
    old_events = [{"type": "ForkEvent", "created_at": parse_timestamp("2023-01-01")}]
    flat_events = [
        {"run_id": 9, "source_ord": 0, "type": "WatchEvent", "inserted_at": CLOCK}
    ]
    history = write_file(tmp_path / "history", 1, old_events, EVENT_SCHEMA)
    batches = write_file(tmp_path / "batches", 1, flat_events, FLAT_BATCH_SCHEMA)
    landing = write_file(
        tmp_path / "landing",
        1,
        [make_page(1, text=make_page_body(2))],
        FEED_PAGE_SCHEMA,
    )
    store_arg = f"--store {tmp_path}/store"
    export_path = f"{tmp_path}/data/repo_events.parquet"

    def run(command, *extra_args):
        main([*command.split(), *extra_args])

    def run_and_read(command, *extra_args):
        output_path = f"{tmp_path}/result-of-{command.split()[0]}"
        run(f"{command} --save {output_path}", *extra_args)
        return spark.read.parquet(output_path)

    run(f"adopt {history} {store_arg}")
    run(f"ingest --landing {landing} {store_arg} --then-export {export_path}")
    assert "stored" in capsys.readouterr().out
    write_file(
        tmp_path / "landing",
        2,
        [make_page(2, text=make_page_body(1))],
        FEED_PAGE_SCHEMA,
    )
    run(f"stream-ingest --landing {landing} {store_arg} --once")
    run(f"append {batches} {store_arg}")
    assert run_and_read(f"audit {store_arg} --export {export_path}").count() == 2

    run(f"compact {store_arg}")
    run(f"expire {store_arg} --clock 2024-01-31")
    run(f"export {store_arg} --export {export_path} --by-day")
    expected_counts = [("PushEvent", 3), ("WatchEvent", 1)]
    count_query = "SELECT type, count(*) AS count FROM events GROUP BY type"
    assert (
        rows(run_and_read(f"sql --export {export_path}", count_query))
        == expected_counts
    )
    assert (
        rows(run_and_read(f"report event_type_counts --data {tmp_path}/data"))
        == expected_counts
    )
    for command in (
        f"dashboard --export {export_path}",
        f"live dashboard {store_arg} --state {tmp_path}/live --once",
    ):
        assert (
            rows(run_and_read(command).filter("panel = 'types'"), "label", "count")
            == expected_counts
        )

    capsys.readouterr()
    run(f"unused {export_path}")
    assert capsys.readouterr().out == ""
    run(f"unused {tmp_path}/store/events")
    unused = [line.rpartition("/")[2] for line in capsys.readouterr().out.splitlines()]
    assert unused == ["0000000001", "0000000002", "day=2023-01-01"]


def test_erase_prints_paths_of_adopted_raw_archive(spark, tmp_path, capsys):
    texts = ['{"actor": {"login": "gone"}}', "{}"]
    raw_path = write_file(
        tmp_path / "raw", 1, map(raw_event, range(2), texts), RAW_EVENT_SCHEMA
    )
    requests = write_file(tmp_path / "requests", 1, [{"actor": "gone"}], EVENT_SCHEMA)
    main(f"adopt {raw_path} --raw --store {tmp_path}/store".split())
    main(f"erase {requests} --store {tmp_path}/store --save {tmp_path}/report".split())
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == [("raw", "src/feed", 1, 1)]
    assert capsys.readouterr().out.split() == [f"file:{raw_path}"]

"""Tests that streaming jobs match their SQL definitions after every micro-batch, across restarts and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kithlens.sources.dataset import Dataset
from kithlens.sources.layouts import ACCESS_LOG, FRIENDSHIPS
from kithlens.sources.rejects import read_rejected
from kithlens.streaming import ingest, people, traffic
from kithlens.streaming.runner import read_line_stream, read_table_stream
from tests.networks import TABLE_FIELDS, make_arrow_table, write_dataset, write_text
from tests.support import to_multiset, collect_multiset

pytestmark = pytest.mark.slow

STREAMS = {
    ingest.stream_access_ingest: ["access_lines"],
    traffic.stream_hourly_top_pages: ["access_log"],
    traffic.stream_country_traffic: ["access_log", "profiles"],
    traffic.stream_visit_sessions: ["access_log"],
    people.stream_inactive_users: ["access_log"],
    people.stream_repeat_visitors: ["access_log"],
    people.stream_unvisited_friends: ["friendships", "access_log"],
    people.stream_above_average_users: ["friendships", "profiles"],
}


class LandingZone:
    """Streaming source directories, plus a batch dataset of all rows delivered so far."""

    def __init__(self, spark, base_dir, profiles=()):
        self.spark, self.folder = spark, Path(base_dir)
        self.arrived = {
            "profiles": list(profiles),
            "friendships": [],
            "access_log": [],
            "access_lines": [],
        }
        for table in self.arrived:
            self.watched(table).mkdir(parents=True)
        self.deliver()

    def watched(self, table):
        return self.folder / "inbox" / f"{table}.parquet"

    def deliver(self, **tables):
        for table, rows in tables.items():
            self.arrived[table] += rows
            staging_path = self.folder / "upload"
            pq.write_table(make_arrow_table(rows, TABLE_FIELDS[table]), staging_path)
            staging_path.rename(
                self.watched(table)
                / f"{len(os.listdir(self.watched(table))) + 1}.parquet"
            )
        write_dataset(self.folder, **self.arrived)

    def catch_up(self, job):
        readers = {
            "profiles": lambda: Dataset(self.spark, str(self.folder)).profiles,
            "friendships": lambda: read_table_stream(
                self.spark, str(self.watched("friendships")), FRIENDSHIPS
            ),
            "access_log": lambda: read_table_stream(
                self.spark, str(self.watched("access_log")), ACCESS_LOG
            ),
            "access_lines": lambda: read_line_stream(
                self.spark, str(self.watched("access_lines"))
            ),
        }
        return collect_multiset(
            job(
                *(readers[table]() for table in STREAMS[job]),
                str(self.folder / "table"),
            )
        )


def accesses(*events):
    return [
        (0, person_id, page_id, 1, access_time)
        for person_id, page_id, access_time in events
    ]


def test_resuming_stream_with_different_parameters_raises(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    args = read_table_stream(
        spark, str(landing_zone.watched("access_log")), ACCESS_LOG
    ), str(tmp_path / "table")
    landing_zone.deliver(access_log=accesses((1, 9, 5)))
    for days in (5, 5.0):
        assert people.stream_inactive_users(*args, days=days).count() == 1
    with pytest.raises(ValueError, match="was built with now 1000000, days 5"):
        people.stream_inactive_users(*args, now=2_000_000)


def test_late_events_merge_sessions_and_extend_session_start(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    job = traffic.stream_visit_sessions
    landing_zone.deliver(
        access_log=accesses((1, 9, 0), (1, 9, 3600), (1, 9, 5401), (2, 9, 0))
    )
    assert landing_zone.catch_up(job) == to_multiset(
        [(1, 0, 0, 1), (1, 3600, 3600, 1), (1, 5401, 5401, 1), (2, 0, 0, 1)]
    )
    landing_zone.deliver(access_log=accesses((1, 9, 1800), (2, 9, -1800)))
    assert landing_zone.catch_up(job) == to_multiset(
        [(1, 0, 3600, 3), (1, 5401, 5401, 1), (2, -1800, 0, 2)]
    )


def test_ingest_reads_only_day_partitions_present_in_batch(spark, tmp_path):
    def run_ingest():
        return ingest.stream_access_ingest(
            read_line_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "table")
        )

    write_text(tmp_path / "inbox" / "a.csv", ["1,1,2,1,50", "2,1,2,1,90000"])
    run_ingest()
    for old_day_file in (tmp_path / "table").glob("*/access_day=0/part-*"):
        old_day_file.write_bytes(b"unreadable")
    outlier_records = [
        (4, 1, 2, 1, day * 86400, day) for day in range(100, 20_600, 100)
    ]
    lines = [
        "2,1,2,1,90000",
        "3,1,2,1,90001",
        *(",".join(map(str, record[:5])) for record in outlier_records),
    ]
    write_text(tmp_path / "inbox" / "late" / "b.csv", lines)
    run_ingest()
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "table" / "commit=1"))
    ) == to_multiset([(3, 1, 2, 1, 90001, 1), *outlier_records])


def test_ingest_deduplicates_batch_spanning_many_days(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    lines = [(day, "a.csv", f"0,1,2,1,{day * 86400}") for day in range(205)]
    for batch in (lines[:200], lines):
        landing_zone.deliver(access_lines=batch)
        assert landing_zone.catch_up(ingest.stream_access_ingest).total() == len(batch)


def test_above_average_users_drops_unchanged_user_when_mean_rises(spark, tmp_path):
    two_profiles = [(page_id, None, None, None, None) for page_id in range(2)]
    landing_zone = LandingZone(spark, tmp_path, two_profiles)
    job = people.stream_above_average_users
    landing_zone.deliver(friendships=[(0, 1, 9, None)] * 2)
    assert landing_zone.catch_up(job) == to_multiset([(1, 2)])
    landing_zone.deliver(friendships=[(0, None, 9, None)] * 2)
    assert landing_zone.catch_up(job) == to_multiset([])


def test_text_ingest_deduplicates_records_and_stores_rejects(spark, tmp_path):
    # The malformed line is synthetic.
    write_text(
        tmp_path / "inbox" / "a.csv", ["x,1,2,1,50", "7,1,2,1,50", "7,1,2,n/a,50"]
    )
    write_text(
        tmp_path / "inbox" / "b.csv", [",1,2,1,50", "+07,1,2,1,50", "7,1,3,1,50"]
    )
    table_path = str(tmp_path / "table")
    ingested_df = ingest.stream_access_ingest(
        read_line_stream(spark, str(tmp_path / "inbox"), files_per_batch=1), table_path
    )
    assert collect_multiset(ingested_df) == to_multiset(
        [(None, 1, 2, 1, 50), (7, 1, 2, 1, 50), (7, 1, 3, 1, 50)]
    )
    rejected_df = read_rejected(spark, f"{table_path}/commit=*")
    assert collect_multiset(rejected_df.select("line_id", "reason")) == to_multiset(
        [(3, "not an integer: access_type")]
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    job = people.stream_inactive_users
    landing_zone.deliver(access_log=accesses((1, 9, 5)))
    assert landing_zone.catch_up(job) == to_multiset([(1, 5, 999_995)])
    landing_zone.deliver(access_log=accesses((1, 9, 900_000)))
    os.utime(landing_zone.watched("access_log") / "2.parquet", (1000, 1000))
    assert landing_zone.catch_up(job) == to_multiset([])


def test_repeat_visits_are_detected_across_batches(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    job = people.stream_repeat_visitors
    for page_ids, expected in (
        ([7, 8, 9], []),
        ([7, 10], [(1, 5, 4)]),
        ([8, 11, 11], [(1, 8, 5)]),
    ):
        landing_zone.deliver(
            access_log=accesses(*((1, page_id, None) for page_id in page_ids))
        )
        assert landing_zone.catch_up(job) == to_multiset(expected)


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    stream_df = read_table_stream(
        spark, str(landing_zone.watched("access_log")), ACCESS_LOG
    )
    table_path = tmp_path / "table"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            people.stream_inactive_users,
            stream_df,
            str(table_path),
            every="200 milliseconds",
        )
        try:
            for person_id in (0, 1):
                landing_zone.deliver(access_log=accesses((person_id, 9, 0)))
                deadline = time.monotonic() + 120
                while not (table_path / f"commit={person_id}" / "_SUCCESS").exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
                spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_multiset(future.result()) == to_multiset(
        [(0, 0, 1_000_000), (1, 0, 1_000_000)]
    )


def test_existing_table_without_checkpoint_raises(spark, tmp_path):
    write_text(tmp_path / "table" / "commit=0" / "_SUCCESS", [])
    with pytest.raises(FileExistsError, match="checkpoint"):
        LandingZone(spark, tmp_path).catch_up(people.stream_inactive_users)

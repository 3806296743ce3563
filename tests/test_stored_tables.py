"""Tests for loads, merges and exports across reruns and crashes. All records are synthetic."""

import gzip
import os
from functools import partial

import pytest

from kithlens.plans import archiving, exports, loads, merges
from kithlens.session import settings
from kithlens.sources import deliveries
from kithlens.sources.deliveries import DeliveryError
from kithlens.sources.rejects import RejectedLineError, read_rejected
from kithlens.storage import folders
from kithlens.storage.tables import CommitLog
from tests.networks import (
    make_access_log_df,
    make_friendships_df,
    make_profiles_df,
    write_dataset,
    write_text,
)
from tests.support import to_multiset, make_fail_once, collect_multiset, read_text_lines


def simulate_crash_before_publish(monkeypatch):
    monkeypatch.setattr(folders, "_rename", make_fail_once(folders._rename))
    return pytest.raises(OSError, match="stopped")


def test_load_ingests_each_file_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    write_text(
        input_dir / "day 1" / "part.csv", ["1,1,2,work", "1,1,2,work", "x,3,4", "5,,6"]
    )
    day1_rows = to_multiset([(1, 1, 2, "work"), (1, 1, 2, "work"), (None, 3, 4, None)])
    assert (
        collect_multiset(loads.read_friendships(spark, f"{input_dir}/*", table_path))
        == day1_rows
    )
    assert (
        collect_multiset(loads.read_friendships(spark, f"{input_dir}/*", table_path))
        == day1_rows
    )

    write_text(input_dir / "day 2" / "part.csv", ["9,7,8,007"])
    with simulate_crash_before_publish(monkeypatch):
        loads.read_friendships(spark, f"{input_dir}/*", table_path)
    assert collect_multiset(spark.read.parquet(table_path).drop("commit")) == day1_rows
    assert collect_multiset(
        loads.read_friendships(spark, f"{input_dir}/*", table_path)
    ) == day1_rows + to_multiset([(9, 7, 8, "007")])
    rejected_df = read_rejected(spark, f"{table_path}/commit=*").select(
        "source", "line_id", "reason", "raw_line"
    )
    assert collect_multiset(rejected_df) == to_multiset(
        [("friendships", 4, "not an integer: person_id", "5,,6")]
    )


def test_load_skips_ingested_text_files_and_reads_new_files_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "PATHS_PER_SCAN", 2)
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    input_dir.mkdir()
    (input_dir / "old.csv.gz").write_bytes(compressed := gzip.compress(b"0,0,0\n"))
    loads.read_friendships(spark, str(input_dir), table_path)
    (input_dir / "old.csv.gz").write_bytes(bytes(len(compressed)))
    for friendship_id, name in enumerate(
        ["a b.csv", "[c]*{d}?.csv", "100%+é.csv", "deep/e.csv", "f.csv"], 1
    ):
        write_text(input_dir / name, [f"{friendship_id},0,0"])
    assert collect_multiset(
        loads.read_friendships(spark, str(input_dir), table_path).select(
            "friendship_id"
        )
    ) == to_multiset(zip(range(6)))


def test_load_raises_if_ingested_file_has_changed(spark, tmp_path):
    def make_loaders(lines):
        write_dataset(
            tmp_path, access_lines=[(n, "a.csv", line) for n, line in enumerate(lines)]
        )
        sources = {
            "text": write_text(tmp_path / "a.csv", lines),
            "archive": f"{tmp_path}/access_lines.parquet",
        }
        return [
            partial(loads.read_access_log, spark, path, f"{tmp_path}/{name}")
            for name, path in sources.items()
        ]

    assert [loader().count() for loader in make_loaders(["1,1,2,1,50"])] == [1, 1]
    for loader in make_loaders(["1,1,2,1,50", "2,1,2,1,60"]):
        with pytest.raises(DeliveryError, match="a.csv has changed"):
            loader()


def test_large_archive_file_names_are_not_inlined_in_query_plan(
    spark, tmp_path, either_plan
):
    def write_archive(num_files):
        write_dataset(
            tmp_path,
            friendship_lines=[
                (n, f"file-{n}.csv", f"{n},1,2") for n in range(num_files)
            ],
        )
        return f"{tmp_path}/friendship_lines.parquet"

    assert (
        loads.read_friendships(spark, write_archive(10), f"{tmp_path}/table").count()
        == 10
    )
    delivery = deliveries.find_new_delivery(
        spark, write_archive(100_000), CommitLog(spark, f"{tmp_path}/table")
    )
    assert "file-" not in delivery.lines._jdf.queryExecution().toString()
    loaded_df = loads.read_friendships(
        spark, write_archive(100_000), f"{tmp_path}/table"
    )
    assert loaded_df.count() == loaded_df.distinct().count() == 100_000


def test_load_rejects_number_after_byte_order_mark(spark, tmp_path):
    path = write_text(
        tmp_path / "profiles.csv", ["\ufeff1,Ada,B,1,golf", "2,Ben,B,1,golf"]
    )
    assert collect_multiset(
        loads.read_profiles(spark, path, f"{tmp_path}/table")
    ) == to_multiset([(2, "Ben", "B", 1, "golf")])
    assert collect_multiset(
        read_rejected(spark, f"{tmp_path}/table/commit=*").select("line_id")
    ) == to_multiset([(1,)])


def test_strict_load_writes_nothing_if_a_line_is_rejected(spark, tmp_path):
    path = write_text(
        tmp_path / "profiles.csv",
        ["1,Ada,B,1,golf", "page_id,name,nationality,country_code,hobby"],
    )
    with pytest.raises(RejectedLineError):
        loads.read_profiles(spark, path, str(tmp_path / "table"), strict=True)
    assert not (tmp_path / "table").exists()


def test_strict_load_of_valid_lines_has_no_rejects(spark, tmp_path):
    path = write_text(tmp_path / "profiles.csv", ["1,Ada,B  ,1,golf"])
    table_path = str(tmp_path / "table")
    assert collect_multiset(
        loads.read_profiles(spark, path, table_path, strict=True)
    ) == to_multiset([(1, "Ada", "B  ", 1, "golf")])
    assert read_rejected(spark, f"{table_path}/commit=*").isEmpty()


def test_access_day_filter_prunes_other_partitions(spark, tmp_path):
    path = write_text(
        tmp_path / "access.csv", ["1,1,2,1,-1", "2,1,2,1,86399", "3,1,2,1,86400"]
    )
    access_log_df = loads.read_access_log(spark, path, str(tmp_path / "table"))
    for other_day_file in (tmp_path / "table").glob("*/access_day=[01]/part-*"):
        other_day_file.write_bytes(b"unreadable")
    assert collect_multiset(access_log_df.filter("access_day = -1")) == to_multiset(
        [(1, 1, 2, 1, -1, -1)]
    )


def test_merge_saved_counts_deduplicates_by_file_name(spark, tmp_path, monkeypatch):
    counts_path = str(tmp_path / "counts")
    file_a = write_text(
        tmp_path / "monday" / "a.csv", ["0,0,1", "0,0,+01", "0,0,2", "0,0,n/a"]
    )
    resent_a = write_text(
        tmp_path / "tuesday" / "a.csv", ["0,0,1", "0,0,+01", "0,0,2", "0,0,n/a"]
    )
    file_b = write_text(tmp_path / "tuesday" / "b.csv", ["0,0,2", "0,0,3"])
    assert collect_multiset(
        merges.merge_saved_counts(spark, [file_a, resent_a], counts_path)
    ) == to_multiset([(1, 2), (2, 1)])

    with simulate_crash_before_publish(monkeypatch):
        merges.merge_saved_counts(spark, file_b, counts_path)
    assert collect_multiset(merges.saved_counts(spark, counts_path)) == to_multiset(
        [(1, 2), (2, 1)]
    )
    for _ in range(2):
        assert collect_multiset(
            merges.merge_saved_counts(spark, [resent_a, file_b], counts_path)
        ) == to_multiset([(1, 2), (2, 2), (3, 1)])
    assert sorted(read_text_lines(tmp_path / "counts" / "commit=1")) == [
        "1\t2",
        "2\t2",
        "3\t1",
    ]
    assert read_rejected(spark, f"{counts_path}/commit=*").count() == 1


def test_file_in_two_archives_is_counted_once(spark, tmp_path):
    write_dataset(
        tmp_path,
        access_lines=[(1, "a.csv", "0,0,1")],
        profile_lines=[(1, "a.csv", "0,0,1")],
    )
    archives = [
        str(tmp_path / "access_lines.parquet"),
        str(tmp_path / "profile_lines.parquet"),
    ]
    assert collect_multiset(
        merges.merge_saved_counts(spark, archives, str(tmp_path / "counts"))
    ) == to_multiset([(1, 1)])


@pytest.mark.parametrize("order", ["ab", "bab"])
def test_upsert_keeps_latest_profile_regardless_of_merge_order(spark, tmp_path, order):
    files = {
        "a": write_text(
            tmp_path / "a.csv", ["1,Zed,B,1,golf", "1,Ada,B,1,golf", "2,Ben,B,2,chess"]
        ),
        "b": write_text(
            tmp_path / "b.csv", ["2,,,3", "1,Broken,B,x,golf", "3,Cy,B,1,judo"]
        ),
    }
    for name in order:
        profiles_df = merges.upsert_profiles(
            spark, files[name], str(tmp_path / "table")
        )
    expected = [
        (1, "Ada", "B", 1, "golf", 2),
        (2, None, None, 3, None, 1),
        (3, "Cy", "B", 1, "judo", 3),
    ]
    assert collect_multiset(profiles_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("earlier", "later", "order"),
    [
        ("mon/a.csv", "tue/a.csv", "path"),
        ("part-9.csv", "part-10.csv", "path"),
        ("thu/a.csv", "fri/a.csv", "modified"),
    ],
)
def test_upsert_does_not_compare_line_numbers_across_text_files(
    spark, tmp_path, earlier, later, order
):
    new_file = write_text(tmp_path / later, ["1,New,B,1,golf"])
    old_file = write_text(tmp_path / earlier, ["2,Ben,B,1,golf", "1,Old,B,1,golf"])
    os.utime(old_file, (1000, 1000))
    for path in (new_file, old_file):
        profiles_df = merges.upsert_profiles(
            spark, path, str(tmp_path / "table"), order
        )
    assert collect_multiset(profiles_df.select("name")) == to_multiset(
        [("New",), ("Ben",)]
    )


def test_upsert_raises_on_ambiguous_file_order(spark, tmp_path):
    table_path = str(tmp_path / "table")
    merges.upsert_profiles(
        spark, write_text(tmp_path / "part-7.csv", ["1,Ada,B,1,golf"]), table_path
    )
    write_dataset(tmp_path, profile_lines=[(1, "a.csv", "1,Bea,B,1,golf")])
    for conflicting_path in (
        write_text(tmp_path / "part-07.csv", ["1,Bea,B,1,golf"]),
        f"{tmp_path}/profile_lines.parquet",
    ):
        with pytest.raises(DeliveryError, match="came later"):
            merges.upsert_profiles(spark, conflicting_path, table_path)


def test_late_file_splits_version_and_crash_preserves_history(
    spark, tmp_path, monkeypatch
):
    def merge_history(*lines):
        (input_dir := tmp_path / str(lines[0][0])).mkdir(exist_ok=True)
        write_dataset(
            input_dir,
            profile_lines=[
                (line_id, "a.csv", f"1,{name},B,1") for line_id, name in lines
            ],
        )
        return merges.profile_history(
            spark, f"{input_dir}/profile_lines.parquet", f"{tmp_path}/table"
        )

    def collect_versions(history_df):
        return sorted(
            history_df.select("version", "name", "from_line", "to_line").collect()
        )

    assert collect_versions(merge_history((10, "Ada"), (30, "Ada"))) == [
        (1, "Ada", 10, None)
    ]
    with simulate_crash_before_publish(monkeypatch):
        merge_history((5, "Ada"), (20, ""))
    assert collect_versions(
        merges.stored_profile_history(spark, f"{tmp_path}/table")
    ) == [(1, "Ada", 10, None)]
    for _ in range(2):
        assert collect_versions(merge_history((5, "Ada"), (20, ""))) == [
            (1, "Ada", 5, 20),
            (2, None, 20, 30),
            (3, "Ada", 30, None),
        ]


def test_live_and_archived_tables_are_published_atomically_with_all_columns(
    spark, tmp_path, monkeypatch
):
    access_log_df = make_access_log_df(
        spark, [(1, 2, 568_000), (2, 1, 5), (2, 3, 568_001), (None, 3, 0)]
    )
    input_dfs = (
        make_profiles_df(spark, [(1, 44), (2, 44)]),
        make_friendships_df(spark, [(2, 1), (2, None)]),
        access_log_df,
    )
    with simulate_crash_before_publish(monkeypatch):
        archiving.archive_inactive_accounts(*input_dfs, f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        archiving.read_shelf(spark, f"{tmp_path}/out", "profiles")
    assert (
        archiving.archive_inactive_accounts(*input_dfs, f"{tmp_path}/out").count() == 8
    )
    for name, df in zip(archiving.TABLES, input_dfs):
        rows = df.collect()
        for archived, expected in (
            (True, rows[: len(rows) // 2]),
            (False, rows[len(rows) // 2 :]),
        ):
            assert collect_multiset(
                archiving.read_shelf(spark, f"{tmp_path}/out", name, archived)
            ) == to_multiset(expected)


def test_failed_upsert_preserves_previous_profiles(spark, tmp_path, monkeypatch):
    table_path = str(tmp_path / "table")
    update_file = write_text(tmp_path / "b.csv", ["1,Bea,B,1,golf"])
    merges.upsert_profiles(
        spark, write_text(tmp_path / "a.csv", ["1,Ada,B,1,golf"]), table_path
    )
    with simulate_crash_before_publish(monkeypatch):
        merges.upsert_profiles(spark, update_file, table_path)
    assert merges.current_profiles(spark, table_path).first().name == "Ada"
    assert merges.upsert_profiles(spark, update_file, table_path).first().name == "Bea"


def test_sorted_counts_are_globally_ordered_across_part_files(spark, tmp_path):
    ids = [-20, -3, *range(0, 300, 7)]
    friendships_df = make_friendships_df(
        spark, [(None, friend_id) for friend_id in reversed(ids)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        positions_df = exports.write_sorted_counts(
            friendships_df, str(tmp_path / "number"), str(tmp_path / "text")
        )
    text_sorted_ids = sorted(ids, key=str)
    assert len(list((tmp_path / "text").glob("part-*"))) > 1
    assert read_text_lines(tmp_path / "number") == [f"{i}\t1" for i in ids]
    assert read_text_lines(tmp_path / "text") == [f"{i}\t1" for i in text_sorted_ids]
    assert collect_multiset(positions_df) == to_multiset(
        (i, 1, ids.index(i) + 1, text_sorted_ids.index(i) + 1) for i in ids
    )


def test_new_person_summary_replaces_previous_summary(spark, tmp_path):
    common_args = (
        make_friendships_df(spark, [(1, 2)]),
        make_access_log_df(spark, [(2, 1, 5)]),
        str(tmp_path / "summary"),
    )
    old_df = exports.write_person_summary(
        make_profiles_df(spark, [(1, 44)]), *common_args
    )
    new_df = exports.write_person_summary(
        make_profiles_df(spark, [(2, 44)]), *common_args
    )
    assert collect_multiset(old_df) == to_multiset(
        [(1, "P1", 0, 1, 1, 0, 1, "never", False)]
    )
    assert collect_multiset(new_df) == to_multiset(
        [(2, "P2", 1, 0, 0, 1, 0, "inactive", False)]
    )

"""Test the ten report jobs end to end, from text input to text output, against hand-computed results."""

import math
from pathlib import Path

import pytest
from kithlens.analytics import activity, contacts, degrees
from kithlens.analytics.profiles import pages_by_country, users_by_nationality
from kithlens.plans import report_run, reports
from kithlens.plans.all_reports import run_all_reports
from kithlens.sources.records import read_sources
from kithlens.sources.rejects import RejectedLineError, read_rejected
from kithlens.sources.report_text import render_report
from kithlens.storage import folders
from tests.networks import write_text
from tests.support import to_multiset, make_fail_once, collect_multiset, read_text_lines

# These profiles and the malformed lines below are synthetic test data.
PROFILE_LINES = [
    "1,Ada,British   ,44,chess",
    "2,Ben,British   ,44,rowing",
    "3,Cy,British,44,golf",
    "4,Dee,French    ,33,chess",
    "5,Eli,French    ,33,piano",
    "6,Fay,American  ,1,hiking",
    "7,Gil,American  ,1,piano",
    "8,Ada,british   ,44,tennis",
    "9,Ivo,American  ,1,golf",
    "10,Jo,German    ,49,chess",
]
FRIENDS = {
    1: [2, 3, 4, 4, 5],
    2: [1, 3, 6],
    3: [1, 2],
    4: [4],
    5: [1, 2, 99],
    6: [1],
    7: [1, 8],
    77: [1, 2, 3],
}
VISITS = {
    1: [(2, 100), (2, 568000), (3, 200)],
    2: [(1, 568001), (4, 300)],
    3: [(1, 566704)],
    4: [(4, 10), (4, 1000500)],
    5: [(99, 0), (99, -5)],
    6: [(5, -7)],
    8: [(6, 900000), (7, 900001), (8, 900002), (1, 900003)],
}
UNVISITED = {1: [4, 5], 2: [3, 6], 3: [2], 5: [1, 2], 6: [1], 7: [1, 8], 77: [1, 2, 3]}
FRIEND_COUNTS_BY_NAME = zip(
    "Ada,Ben,Cy,Dee,Eli,Fay,Gil,Ada,Ivo,Jo,".split(","),
    [6, 4, 3, 3, 1, 1, 0, 1, 0, 0, 1],
)

EXPECTED = {
    "users_by_nationality": ["British   \tAda, chess", "British   \tBen, rowing"],
    "top_pages": [
        "1\tAda from British   ",
        "2\tBen from British   ",
        "3\tCy from British",
        "4\tDee from French    ",
        "5\tEli from French    ",
        "6\tFay from American  ",
        "7\tGil from American  ",
        "99\t",
    ],
    "top_pages_with_counts": [
        "1\tAda from British    has 3 accesses",
        "4\tDee from French     has 3 accesses",
        "2\tBen from British    has 2 accesses",
        "99\t has 2 accesses",
        "3\tCy from British has 1 accesses",
        "5\tEli from French     has 1 accesses",
        "6\tFay from American   has 1 accesses",
        "7\tGil from American   has 1 accesses",
    ],
    "pages_by_country": ["1\t3", "33\t2", "44\t4", "49\t1"],
    "friend_counts": [
        f"{name}\thas {count} friends" for name, count in FRIEND_COUNTS_BY_NAME
    ],
    "repeat_visitors": ["1\t3, 2", "4\t2, 1", "5\t2, 1"],
    "unvisited_friends": [
        f"{person}\t{friend}"
        for person, friends in UNVISITED.items()
        for friend in friends
    ],
    "inactive_users": [
        f"{person}\t{days} days since last access."
        for person, days in [(1, "5.0"), (3, 5.01), (5, 11.57), (6, 11.57)]
    ],
    "above_average_users": [
        f"{person}\tis famous and happy with {count} friends"
        for person, count in [(1, 5), (2, 3), (5, 3), (77, 3)]
    ],
    "above_average_users_named": ["\t3", "Ada\t5", "Ben\t3", "Eli\t3"],
}
ANALYSES = {
    users_by_nationality: ["profiles"],
    activity.top_pages: ["access_log", "profiles"],
    activity.top_pages_with_counts: ["access_log", "profiles"],
    pages_by_country: ["profiles"],
    degrees.friend_counts: ["friendships", "profiles"],
    activity.repeat_visitors: ["access_log"],
    contacts.unvisited_friends: ["friendships", "access_log"],
    activity.inactive_users: ["access_log"],
    degrees.above_average_users: ["friendships", "profiles"],
    degrees.above_average_users_named: ["friendships", "profiles"],
}
UNORDERED_REPORTS = {"users_by_nationality", "above_average_users_named"}
EXPECTED_SIZES = to_multiset(
    (name, len(lines), sum(map(len, lines))) for name, lines in EXPECTED.items()
)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivered")
    friendships = [
        f"0,{person},{friend},work"
        for person, friends in FRIENDS.items()
        for friend in friends
    ]
    accesses = [
        f"0,{person},{page},1,{time}"
        for person, visits in VISITS.items()
        for page, time in visits
    ]
    return {
        "profile_files": write_text(input_dir / "profiles.csv", PROFILE_LINES),
        "friendship_files": write_text(input_dir / "friendships.csv", friendships),
        "access_files": [
            write_text(input_dir / "early.csv", accesses[:4]),
            write_text(input_dir / "late.csv", accesses[4:]),
        ],
    }


@pytest.fixture(scope="module")
def all_reports(spark, files, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")
    return root, collect_multiset(
        run_all_reports(spark, **files, output_root=str(root))
    )


def read_report_lines(root, name):
    lines = read_text_lines(root / name)
    return sorted(lines) if name in UNORDERED_REPORTS else lines


@pytest.mark.parametrize("name", EXPECTED)
def test_report_text(all_reports, name):
    root, _ = all_reports
    assert read_report_lines(root, name) == EXPECTED[name]
    assert (root / name / "_SUCCESS").exists()


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_analyses_on_typed_tables_match_report_text(spark, files, analysis):
    tables = read_sources(
        spark, dict(zip(("profiles", "friendships", "access_log"), files.values()))
    )
    rendered_df = render_report(
        analysis(*(tables[name] for name in ANALYSES[analysis])), analysis.__name__
    )
    assert sorted(row.report_line for row in rendered_df.collect()) == sorted(
        EXPECTED[analysis.__name__]
    )


def test_run_all_reports_returns_output_summary(all_reports):
    root, sizes = all_reports
    assert sizes == EXPECTED_SIZES
    assert {path.name for path in root.iterdir()} == EXPECTED.keys()


def test_restart_skips_completed_reports_and_reruns_incomplete_ones(
    spark, files, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        report_run, "write_report", make_fail_once(report_run.write_report)
    )
    with pytest.raises(OSError, match="stopped"):
        run_all_reports(spark, **files, output_root=str(tmp_path))
    completed_dirs = sorted(tmp_path.iterdir())
    assert len(completed_dirs) == 9

    (completed_dirs.pop() / "_SUCCESS").unlink()
    parts_before = [sorted(report_dir.glob("part-*")) for report_dir in completed_dirs]
    assert (
        collect_multiset(run_all_reports(spark, **files, output_root=str(tmp_path)))
        == EXPECTED_SIZES
    )
    assert [
        sorted(report_dir.glob("part-*")) for report_dir in completed_dirs
    ] == parts_before
    assert {name: read_report_lines(tmp_path, name) for name in EXPECTED} == EXPECTED


def test_completed_run_does_not_reread_input(spark, all_reports):
    root, sizes = all_reports
    assert (
        collect_multiset(run_all_reports(spark, "gone", "gone", "gone", str(root)))
        == sizes
    )


def test_existing_output_dir_raises_and_is_not_modified(spark, files, tmp_path):
    existing_file = Path(write_text(tmp_path / "out" / "keep.txt", ["mine"]))
    with pytest.raises(FileExistsError):
        reports.pages_by_country(
            spark, files["profile_files"], str(existing_file.parent)
        )
    assert list(existing_file.parent.iterdir()) == [existing_file]


def test_top_pages_writes_top_counts_and_excludes_unvisited_pages(
    spark, files, tmp_path
):
    inputs = files["access_files"], files["profile_files"]
    visited_df = reports.top_pages(
        spark, *inputs, str(tmp_path / "counts"), str(tmp_path / "a"), k=11
    )
    all_pages_df = reports.top_pages_with_counts(
        spark, *inputs, str(tmp_path / "b"), k=11
    )
    assert visited_df.count() == 9
    assert read_text_lines(tmp_path / "counts")[:4] == ["1\t3", "4\t3", "2\t2", "99\t2"]
    assert collect_multiset(
        all_pages_df.filter("accesses = 0").select("page_id")
    ) == to_multiset([(9,), (10,)])


def test_failed_job_leaves_no_partial_output_and_can_be_rerun(
    spark, files, tmp_path, monkeypatch
):
    args = (
        files["friendship_files"],
        files["profile_files"],
        str(tmp_path / "counts"),
        str(tmp_path / "out"),
    )
    monkeypatch.setattr(
        report_run, "write_report", make_fail_once(report_run.write_report)
    )
    with pytest.raises(OSError, match="stopped"):
        reports.friend_counts(spark, *args)
    assert list(tmp_path.iterdir()) == []
    result_df = reports.friend_counts(spark, *args)
    assert "1\t6" in read_text_lines(tmp_path / "counts")
    assert collect_multiset(
        report_run.read_report(spark, str(tmp_path / "out"))
    ) == collect_multiset(result_df)


def test_existing_counts_dir_is_accepted_only_by_rerun_of_same_job(
    spark, files, tmp_path, monkeypatch
):
    inputs = (files["friendship_files"], files["profile_files"])
    counts_path = str(tmp_path / "counts")
    monkeypatch.setattr(folders, "_rename", make_fail_once(folders._rename, on_call=2))
    with pytest.raises(OSError, match="stopped"):
        reports.friend_counts(spark, *inputs, counts_path, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["counts"]
    reports.friend_counts(spark, *inputs, counts_path, str(tmp_path / "out"))
    assert read_text_lines(tmp_path / "out") == EXPECTED["friend_counts"]
    with pytest.raises(FileExistsError, match="counts"):
        reports.top_pages(
            spark,
            files["access_files"],
            files["profile_files"],
            counts_path,
            str(tmp_path / "other"),
        )


def test_friend_counts_text_order_sorts_ids_lexicographically(spark, files, tmp_path):
    inputs = files["friendship_files"], files["profile_files"]
    reports.friend_counts(
        spark, *inputs, str(tmp_path / "counts"), str(tmp_path / "out"), text_order=True
    )
    lines_by_id = dict(zip([*range(1, 11), 99], EXPECTED["friend_counts"]))
    assert read_text_lines(tmp_path / "out") == [
        lines_by_id[page_id] for page_id in sorted(lines_by_id, key=str)
    ]


def test_mixed_feed_report_matches_unvisited_friends(spark, files, tmp_path):
    reports.mixed_feed_report(
        spark,
        [*files["access_files"], files["friendship_files"]],
        str(tmp_path / "out"),
    )
    assert read_text_lines(tmp_path / "out") == EXPECTED["unvisited_friends"]


def test_job_validates_only_the_fields_it_uses(spark, tmp_path):
    lines = ["1,A,B,zz,x", "1,A,B", '1,"Al",B,+03,x,extra', "", "1,A"]
    profiles_path = write_text(tmp_path / "profiles.csv", lines)
    by_nationality = reports.users_by_nationality(
        spark, profiles_path, str(tmp_path / "a"), nationality="B"
    )
    by_country = reports.pages_by_country(spark, profiles_path, str(tmp_path / "b"))

    assert collect_multiset(by_nationality.select("report_line")) == to_multiset(
        [("B\tA, x",), ("B\tA, ",), ('B\t"Al", x',)]
    )
    assert collect_multiset(by_country) == to_multiset([(3, 1, "3\t1")])
    assert collect_multiset(
        read_rejected(spark, str(tmp_path / "b")).select(
            "line_id", "reason", "raw_line"
        )
    ) == to_multiset(
        [
            (1, "not an integer: country_code", "1,A,B,zz,x"),
            (2, "too few fields", "1,A,B"),
            (4, "empty line", ""),
            (5, "too few fields", "1,A"),
        ]
    )


def test_strict_mode_raises_on_rejected_line_and_accepts_valid_input(
    spark, files, tmp_path
):
    malformed_path = write_text(
        tmp_path / "damaged.csv", [*PROFILE_LINES, "11,Kit,French    ,n/a,golf"]
    )
    with pytest.raises(
        RejectedLineError, match="damaged.csv: not an integer: country_code"
    ):
        reports.pages_by_country(
            spark, malformed_path, str(tmp_path / "out"), strict=True
        )
    reports.pages_by_country(
        spark, files["profile_files"], str(tmp_path / "out"), strict=True
    )
    assert read_text_lines(tmp_path / "out") == EXPECTED["pages_by_country"]


def test_top_pages_distinguishes_empty_profile_from_missing_profile(spark, tmp_path):
    profiles_path = write_text(tmp_path / "profiles.csv", ["1"])
    access_path = write_text(tmp_path / "access.csv", ["0,9,1", "0,9,2"])
    reports.top_pages(
        spark,
        access_path,
        profiles_path,
        str(tmp_path / "counts"),
        str(tmp_path / "out"),
    )
    assert read_text_lines(tmp_path / "out") == ["1\t from ", "2\t"]


def test_explicit_threshold_overrides_mean(spark, files, tmp_path):
    inputs = files["friendship_files"], files["profile_files"]
    result_df = reports.above_average_users_named(
        spark, *inputs, str(tmp_path / "out"), threshold=0.5
    )
    assert {row.person_id for row in result_df.collect()} == FRIENDS.keys()


def test_above_average_users_is_empty_without_profiles(spark, files, tmp_path):
    blank_path = write_text(tmp_path / "profiles.csv", ["", ""])
    assert reports.above_average_users(
        spark, files["friendship_files"], blank_path, str(tmp_path / "out")
    ).isEmpty()


def test_inactive_users_applies_custom_cutoff_and_avoids_scientific_notation(
    spark, files, tmp_path
):
    reports.inactive_users(
        spark,
        files["access_files"],
        str(tmp_path / "out"),
        now=86400 * 10**8,
        days=10**8,
    )
    assert read_text_lines(tmp_path / "out") == [
        f"{person}\t100000000.0 days since last access." for person in (5, 6)
    ]


def test_days_since_rounding_follows_report_format_operation_order(spark):
    midpoints_df = spark.range(432, 1_000_000, 864).selectExpr(
        "1000000 - id AS last_time"
    )
    for last_time, days in activity.with_days_since(midpoints_df).collect():
        assert (
            days == math.floor((1_000_000 - last_time) / 60 / 60 / 24 * 100 + 0.5) / 100
        )

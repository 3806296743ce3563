"""Builders for small test networks. All people, names and malformed lines are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithlens.sources.layouts import ACCESS_LOG, FRIENDSHIP_TIMES, FRIENDSHIPS, PROFILES

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
LINE_FIELDS = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
TABLE_FIELDS = {
    "profiles": PROFILES.fields,
    "friendships": FRIENDSHIPS.fields,
    "friendship_times": FRIENDSHIP_TIMES.fields,
    "access_log": ACCESS_LOG.fields,
    "profile_lines": LINE_FIELDS,
    "friendship_lines": LINE_FIELDS,
    "access_lines": LINE_FIELDS,
}


def make_arrow_table(rows, fields):
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)


def write_dataset(directory, **tables):
    """Write a dataset directory from lists of tuples. Omitted tables are written empty."""
    for name, fields in TABLE_FIELDS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), fields),
            Path(directory) / f"{name}.parquet",
        )
    return str(directory)


def write_text(path, lines):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_friendships_df(spark, pairs):
    """Build a friendships DataFrame from ``(person, friend)`` pairs."""
    return spark.createDataFrame(
        make_arrow_table(
            [(i, a, b, None) for i, (a, b) in enumerate(pairs)], FRIENDSHIPS.fields
        )
    )


def make_access_log_df(spark, accesses):
    """Build an access log DataFrame from ``(visitor, page, time)`` triples."""
    rows = [
        (i, visitor, page, 1, time) for i, (visitor, page, time) in enumerate(accesses)
    ]
    return spark.createDataFrame(make_arrow_table(rows, ACCESS_LOG.fields))


def make_profiles_df(spark, id_code_pairs):
    """Build a profiles DataFrame from ``(id, country code)`` pairs."""
    return spark.createDataFrame(
        make_arrow_table(
            [(i, f"P{i}", None, code, None) for i, code in id_code_pairs],
            PROFILES.fields,
        )
    )


def make_edge_case_network(seed):
    """Generate rows for all tables, with nulls, duplicates, ties, extreme ids, hot keys and malformed lines."""
    rng = random.Random(seed)
    ids = [*range(-3, 45), 1_000_002, 2**40, 2**63 - 1, -(2**63)]
    hot_key = 7

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_person_id():
        return maybe_null(hot_key if rng.random() < 0.33 else rng.choice(ids))

    def random_time(entity_id):
        boundary_times = [
            -86401,
            -86400,
            -1,
            0,
            59,
            60,
            1800,
            3600,
            5999,
            6000,
            86400,
            345599,
            345600,
            432000,
            568000,
        ]
        if entity_id is not None and entity_id % 3 == 0:
            return maybe_null(rng.choice(boundary_times))
        base_times = [
            *boundary_times,
            568001,
            1_000_000,
            2**31 - 1,
            rng.randrange(0, 1_000_000, 900),
        ]
        return maybe_null(rng.choice(base_times) + rng.choice([0, 0, 1, -1, 30, 1800]))

    names = [
        "Ada",
        "ada",
        "Zed",
        "",
        "12345",
        "Öz",
        "～",
        "🌱",
        'Al "B"',
        "Lee, Jo",
        "Tab\tby",
        "back\\slash",
    ]
    nationalities = [
        "British   ",
        "British",
        "british   ",
        " BRITISH",
        "French    ",
        "ÉCOSSAIS",
        "",
        "   ",
    ]
    hobbies = ["chess     ", "Chess", "golf      ", "", "unknown"]
    profiles = [
        (
            page_id,
            *(
                maybe_null(rng.choice(values))
                for values in (names, nationalities, [1, 2, 3, 0, -1], hobbies)
            ),
        )
        for page_id in [hot_key] * 25 + rng.choices(ids, k=60)
    ] + [(70, None, None, None, None)]
    friendships = [
        (
            i % 200,
            random_person_id(),
            random_person_id(),
            rng.choice(["work      ", "3", "", None]),
        )
        for i in range(420)
    ]
    visitors = [random_person_id() for _ in range(1100)]
    access_log = [
        (
            i % 700,
            visitor,
            random_person_id(),
            maybe_null(1 + i % 6),
            random_time(visitor),
        )
        for i, visitor in enumerate(visitors)
    ]
    friendships += friendships[:20] + [(1, 5, 6, "club")] * 130
    access_log += access_log[:40] + [(1, hot_key, 9, 1, 3600)] * 300

    tables = {
        "profiles": profiles,
        "friendships": friendships,
        "access_log": access_log,
    }
    for name, rows in zip(
        ("profile_lines", "friendship_lines", "access_lines"), list(tables.values())
    ):
        rng.shuffle(rows)
        lines = [
            (3 * i, f"{name}-{i * 5 // len(rows)}.csv", _to_raw_line(row, rng))
            for i, row in enumerate(rows)
        ]
        tables[name] = rng.sample(lines, len(lines))
    tables["friendship_times"] = [
        (i % 190, random_time(i) if i % 2 else -86400) for i in range(260)
    ] + [(1, 60)] * 130
    return tables


def _to_raw_line(row, rng):
    fields = ["" if value is None else str(value) for value in row]
    if rng.random() < 0.15:
        index = rng.randrange(len(fields))
        templates = [
            "+{}",
            "00{}",
            " {}",
            "{} ",
            "{}.0",
            '"{}"',
            "\ufeff{}",
            "n/a",
            "2147483648",
            "9" * 20,
            "٣",
            "-",
        ]
        fields[index] = rng.choice(templates).format(fields[index])
    line = ",".join(fields)
    if rng.random() < 0.1:
        truncated_lines = [",".join(fields[:3]), fields[0]]
        return rng.choice(
            [
                "",
                "   ",
                ",,,,",
                line + ",",
                line + ",x,y",
                ";".join(fields),
                *truncated_lines,
            ]
        )
    return line

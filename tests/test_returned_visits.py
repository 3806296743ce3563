"""Test the shuffle volume of returned_visits and compare its results with a Python reference implementation."""

from collections import defaultdict
from statistics import fmean

import pytest

from kithlens.analytics import contacts
from kithlens.analytics.contacts import returned_visits
from kithlens.functions.clock import DAY
from tests.networks import make_access_log_df
from tests.support import to_multiset, collect_multiset
from tests.test_growth import collect_exchange_metrics


def reference_returned_visits(accesses, within):
    visits = {visit for visit in accesses if None not in visit and visit[0] != visit[1]}
    delays_by_page = defaultdict(list)
    for visitor, page, time in visits:
        gaps = [
            return_time - time
            for *pair, return_time in visits
            if pair == [page, visitor] and 0 < return_time - time <= within
        ]
        delays_by_page[page].append(min(gaps, default=None))
    for page, delays in delays_by_page.items():
        return_delays = list(filter(None, delays))
        yield page, len(delays), len(return_delays), (
            fmean(return_delays) if return_delays else None
        )


def test_each_visit_is_shuffled_once(spark):
    log = spark.range(50_000).selectExpr(
        "id % 997 AS by_who", "id % 20 AS what_page", "id * 50 AS access_time"
    )
    assert (
        sum(
            exchange.rows for exchange in collect_exchange_metrics(returned_visits(log))
        )
        < 55_000
    )


def test_task_count_scales_with_visit_count(spark, monkeypatch):
    monkeypatch.setattr(contacts, "ROWS_PER_TASK", 500)
    log = spark.range(20_000).selectExpr(
        "id + 1 AS by_who", "0L AS what_page", "id AS access_time"
    )
    # There is only one page, so each task shuffles exactly one partial aggregate.
    assert (
        min(
            exchange.rows for exchange in collect_exchange_metrics(returned_visits(log))
        )
        >= 40
    )


def test_hot_pair_visits_are_deduplicated_before_shuffle(spark):
    log = spark.range(200_000).selectExpr(
        "id % 2 AS by_who", "1 - id % 2 AS what_page", "id % 10 AS access_time"
    )
    assert (
        sum(
            exchange.rows for exchange in collect_exchange_metrics(returned_visits(log))
        )
        < 2000
    )


@pytest.mark.parametrize("within", [5, DAY])
def test_handles_nulls_duplicates_ties_and_period_boundaries(
    spark, either_plan, within
):
    times = [
        -within,
        -1,
        0,
        0,
        1,
        within + 1,
        2 * within + 2,
        4 * within - 1,
        4 * within,
        5 * within - 1,
    ]
    times += [-(2**63), 2**63 - 2, 2**63 - 1, None]
    time_pairs = [
        (visit_time, return_time) for visit_time in times for return_time in times
    ]
    accesses = [
        visit
        for n, (visit_time, return_time) in enumerate(time_pairs, 3)
        for visit in [(n, -n, visit_time), (-n, n, return_time)] * 2
    ]
    accesses += [
        (visitor, page, time)
        for visitor, page in [(1, 2), (2, 1)] * 20
        for time in times
    ]
    accesses += [(None, 1, 0), (1, None, 1), (None, None, 2), (1, 1, 3), (0, 0, 4)]
    result_df = returned_visits(make_access_log_df(spark, accesses), within)
    assert collect_multiset(result_df) == to_multiset(
        reference_returned_visits(accesses, within)
    )

"""Test error bounds of approximate jobs at cardinalities too high for them to count exactly."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from stillroom.plans.densities import QUANTILES, approx_density_quantiles
from stillroom.plans.feed_statistics import (
    approx_vendor_distincts,
    frequent_flavor_names,
)
from tests.builders import (
    NOON,
    add_rows,
    flavor,
    with_page_positions,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def records() -> list[dict]:
    rng = Random(1)
    flavors = [
        flavor(
            f"f{rng.randrange(90_000)}",
            rng.choice(["large", f"v{rng.randrange(40)}"]),
            rng.choice([f" Fig {int(rng.paretovariate(0.8))}", f"rare {rng.random()}"]),
            landed_at=NOON + timedelta(days=rng.randrange(3)),
        )
        for _ in range(120_000)
    ]
    return with_page_positions(
        [*flavors, flavor(None, "blank", ""), flavor("f1", None, None)]
    )


@pytest.fixture(scope="module")
def data_dir(spark, records, tmp_path_factory) -> str:
    feed_dir = write_tables(tmp_path_factory.mktemp("feed"))
    for part in range(3):
        add_rows(feed_dir, "flavor_feed", records[part::3])
    return feed_dir


def test_estimates_distinct_counts_from_compact_daily_sketches(
    spark, data_dir, records, tmp_path
):
    by_vendor = defaultdict(list)
    for record in records[:-1]:
        by_vendor[record["vendor"]["mix_sid"]].append(record)

    estimates = approx_vendor_distincts(spark, data_dir, str(tmp_path)).collect()
    assert len(estimates) == len(by_vendor)
    for row in estimates:
        group = by_vendor[row.vendor_identifier]
        assert (row.records, row.days) == (
            len(group),
            len({r["landed_at"] for r in group}),
        )
        assert row.identifiers == pytest.approx(
            len({r["mix_sid"] for r in group} - {None}), rel=0.03
        )
        assert row.names == pytest.approx(len({r["name"] for r in group}), rel=0.03)
    assert (
        max(len(day["names"]) for day in read_rows(tmp_path, "daily_summaries"))
        < 17_000
    )


def test_finds_all_frequent_names_with_bounded_count_error(spark, data_dir, records):
    counts = Counter(
        record["name"].strip().lower() for record in records if record["name"]
    )
    total = counts.total()
    estimates = {
        row.name: row for row in frequent_flavor_names(spark, data_dir).collect()
    }

    assert {
        name for name, count in counts.items() if count >= total * 0.001
    } <= estimates.keys()
    for name, row in estimates.items():
        assert row.total == total
        assert counts[name] >= total * 0.0005
        assert abs(row.records - counts[name]) <= total * 0.00025


def test_density_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = Random(2)
    by_vendor = {
        size: sorted(
            Decimal(rng.randrange(-99_999, 99_999)).scaleb(-4) for _ in range(size)
        )
        for size in (1, 2, 19, 30_000)
    }
    pairs = [
        (size, density) for size in by_vendor for density in [*by_vendor[size], None]
    ]
    rng.shuffle(pairs)
    flavors = [
        (n, size, None, None, density) for n, (size, density) in enumerate(pairs)
    ]
    rows = approx_density_quantiles(
        spark, write_tables(tmp_path, flavor=flavors)
    ).collect()

    assert len(rows) == len(by_vendor)
    for row in rows:
        values = by_vendor[row.vendor_id]
        assert (row.densities, row.min_density, row.max_density) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, fraction in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = len(values) / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )

"""Test the boundary conditions of the performance optimizations used in reports."""

from random import Random

from cellmeter import schemas
from cellmeter.analytics.antennas import compute_outage_impact
from cellmeter.analytics.billing import find_false_positive_breaches
from cellmeter.analytics.dashboards import get_top_breaches
from cellmeter.analytics.devices import compute_rolling_hour_peaks
from cellmeter.analytics.topic_health import find_offset_gaps
from cellmeter.functions.times import HOUR
from tests.support import assert_rows_equal, at, make_df, make_message


def test_finds_offset_gaps_within_between_and_across_blocks(spark):
    gaps = [(-5, -5), (1023, 1023), (2048, 2049), (3000, 5200), (6144, 3_000_000)]
    offsets = [
        offset
        for offset in [*range(-9, 6144), 3_000_001]
        if not any(first <= offset <= last for first, last in gaps)
    ]
    records = make_df(
        spark, schemas.ARRIVAL, [(at(-offset), 7, offset) for offset in offsets]
    )
    expected = [
        (7, first, last, last - first + 1, at(1 - first), at(-1 - last))
        for first, last in gaps
    ]
    assert_rows_equal(find_offset_gaps(records), expected)


def test_rolling_peaks_match_brute_force_search(spark):
    rng, messages, expected = Random(1), [], []
    for device in map(str, range(200)):
        events = [(1200 * rng.randrange(-9, 15), rng.randrange(1, 4)) for _ in range(8)]
        window_sums = {
            end: sum(size for t, size in events if end - HOUR < t <= end)
            for end, _ in events
        }
        peak_at = min(window_sums, key=lambda end: (-window_sums[end], end))
        messages += [make_message(seconds, size, device) for seconds, size in events]
        expected.append((device, window_sums[peak_at], at(peak_at)))
    users = make_df(spark, schemas.USER, [])
    peaks = compute_rolling_hour_peaks(make_df(spark, schemas.MESSAGE, messages), users)
    assert_rows_equal(peaks.select("id", "peak_bytes", "peak_at"), expected)


def test_device_counts_as_moved_only_if_seen_strictly_within_outage(spark):
    start, end = 1800, 1800 + 3 * HOUR
    other_antenna_times = {
        "at once": [start, start + 1],
        "two active hours later": [start - 1, end - 1, end + 1],
        "only on the bounds": [start, end],
        "never": [],
    }
    messages = [
        make_message(start, id=None),
        make_message(end, id=None),
        make_message(start - HOUR, id="earlier"),
    ]
    for device, times in other_antenna_times.items():
        messages.append(make_message(-1, id=device))
        messages += [
            make_message(seconds, id=device, antenna=f"far{seconds}")
            for seconds in times
        ]
    impact = compute_outage_impact(make_df(spark, schemas.MESSAGE, messages))
    assert_rows_equal(impact, [("a1", at(start), at(end), 4, 2)])


def test_top_breaches_can_all_belong_to_one_email(spark):
    metrics = make_df(
        spark, schemas.METRIC, [(at(0), "fleet", 100, schemas.MAIL_TOTAL)]
    )
    quotas = [None, 2, *range(1, 50)]
    users = make_df(
        spark, schemas.USER, [("d", "N", "fleet", quota) for quota in quotas]
    )
    top_overages = get_top_breaches(metrics, users).select("overage")
    assert_rows_equal(top_overages, [(99,), (98,), (98,), (97,), (96,)])


def test_breach_caused_only_by_duplicates_is_false_positive(spark):
    device_ids = ["resent", "twice", "twice", "heavy"]
    users = make_df(
        spark,
        schemas.USER,
        [(device_id, "N", device_id, 10) for device_id in device_ids],
    )
    events = [
        (0, 6, "resent"),
        (0, 6, "resent"),
        (0, 10, "twice"),
        (0, 6, "heavy"),
        (1, 6, "heavy"),
    ]
    result = find_false_positive_breaches(
        make_df(spark, schemas.MESSAGE, [make_message(*event) for event in events]),
        users,
    )
    assert_rows_equal(
        result, [("resent", at(0), 12, 10, 6), ("twice", at(0), 20, 10, 10)]
    )

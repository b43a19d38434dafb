"""Ranges without overlaps against a lookup of every address; the ranges are made up."""

import random

from loglark.operators.range_rebuild import without_overlaps
from loglark.schemas import IP_RANGES

BASE = 3_000_000 * 256 // 65536 * 65536  # start of a block, above the signed 32-bit range when doubled


def _ranges(spark, bounds):
    rows = [(lo, hi, None, "", "", f"c{k}", None, None, None, 1.0, 2.0, None) for k, (lo, hi) in enumerate(bounds)]
    return spark.createDataFrame(rows, IP_RANGES)


def _owners(rows):
    found = {}
    for r in rows:
        for address in range(r.start_ip_int, r.end_ip_int + 1):
            assert address not in found
            assert address // 65536 == r.join_key
            found[address] = r.city
    return found


def test_each_address_goes_to_its_narrowest_range(spark):
    rng = random.Random(4)
    edge = BASE + 65536
    bounds = {}
    for _ in range(60):
        lo = edge + rng.randrange(-150, 150)
        bounds[lo] = lo + rng.randrange(-3, 60)
    bounds = list(bounds.items())
    rebuilt = without_overlaps(_ranges(spark, bounds))
    rows = rebuilt.collect()
    expected = {}
    for address in range(edge - 300, edge + 300):
        holding = [(hi - lo, -lo, k) for k, (lo, hi) in enumerate(bounds) if lo <= address <= hi]
        if holding:
            expected[address] = f"c{min(holding)[2]}"
    assert _owners(rows) == expected
    # Runs are as long as they can be.
    runs = sorted((r.start_ip_int, r.end_ip_int, r.city, r.join_key) for r in rows)
    assert not any(a[1] + 1 == b[0] and a[2:] == b[2:] for a, b in zip(runs, runs[1:]))
    again = without_overlaps(spark.createDataFrame(rows, IP_RANGES))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_dotted_bounds_and_empty_input(spark):
    (row,) = without_overlaps(_ranges(spark, [(4294967295, 4294967295)])).collect()
    assert (row.start_ip, row.end_ip, row.join_key) == ("255.255.255.255", "255.255.255.255", 65535)
    assert without_overlaps(_ranges(spark, [])).collect() == []
    assert without_overlaps(_ranges(spark, [(5, None), (9, 8)])).collect() == []

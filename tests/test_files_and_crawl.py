"""Pickup, pair and crawl jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from jobtables.plans import pairs, pickups

INT32 = (-(2**31), 2**31 - 1)


def _rows(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _int32(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text) and INT32[0] <= int(text) <= INT32[1]:
        return int(text)
    return None


def _timestamp(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_pickups(data_dir: str) -> list[tuple]:
    lines = _table(data_dir, "pickup_lines").sort_values(["file_name", "line_no"])
    out = []
    for _, group in lines.groupby("file_name"):
        for line in list(group["line"])[1:]:
            text = line.strip()
            if text == "":
                continue
            f = text.split(",")
            if len(f) != 4:
                continue
            out.append((f[0] or None, _timestamp(f[1]), f[2] or None, _int32(f[3])))
    return out


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_pickup_counts(spark, data_dir):
    rows = brute_pickups(data_dir)
    expected = (
        len(rows),
        sum(r[3] is not None for r in rows),
        len({r[0] for r in rows if r[0] is not None}),
        len({r[3] for r in rows if r[3] is not None}),
    )
    assert tuple(pickups.pickup_counts(spark, data_dir).first()) == expected


def test_pickup_counts_by_base(spark, data_dir):
    groups = defaultdict(list)
    for r in brute_pickups(data_dir):
        groups[r[0]].append(r)
    expected = Counter()
    for base, rs in groups.items():
        times = [r[1] for r in rs if r[1] is not None]
        expected[(
            base,
            len(rs),
            sum(r[3] is not None for r in rs),
            len({r[3] for r in rs if r[3] is not None}),
            min(times) if times else None,
            max(times) if times else None,
        )] += 1
    assert _rows(pickups.pickup_counts_by_base(spark, data_dir)) == expected


def test_approx_distinct_counts_within_five_percent(spark, data_dir):
    rows = brute_pickups(data_dir)
    exact = [len({r[i] for r in rows if r[i] is not None}) for i in (0, 2, 3, 1)]
    approx = pickups.approx_distinct_counts(spark, data_dir).first()
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.05 * e


def test_pair_file_sums(spark, data_dir):
    lines = _table(data_dir, "pair_lines")
    expected = Counter()
    for line in lines["line"]:
        if line.strip() == "":
            continue
        f = line.split("|")
        a = _int32(f[0]) if len(f) > 0 else None
        b = _int32(f[1]) if len(f) > 1 else None
        expected[(str((a or 0) + (b or 0)),)] += 1
    assert _rows(pairs.pair_file_sums(spark, data_dir)) == expected


def test_pair_sum_examples(spark):
    # Small made-up pair lines covering the documented edge cases.
    lines = spark.createDataFrame(
        [("a.txt", 1, "3|4"), ("a.txt", 2, "5|"), ("a.txt", 3, "x1|2"), ("a.txt", 4, "1|2|7"), ("a.txt", 5, "")],
        "file_name string, line_no long, line string",
    )
    from jobtables.session import fresh_dir
    from jobtables.sources.delimited import read_pair_folder

    folder = fresh_dir(spark, "pairs-test")
    pairs.append_lines(lines, folder)
    got = sorted(r[0] for r in pairs.pair_sums(read_pair_folder(spark, folder)).collect())
    assert got == sorted(["7", "5", "2", "3"])


def _json_object(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _found(body):
    v = _json_object(body)
    if v is None:
        return None
    f = v.get("found")
    return f if isinstance(f, int) and not isinstance(f, bool) else None


def brute_plan(data_dir: str) -> dict[tuple, int]:
    counts = _table(data_dir, "count_responses")
    best: dict[tuple, tuple] = {}
    keys = set()
    for r in counts.itertuples(index=False):
        key = (r.crawl_id, r.keyword, r.region_id, r.specialization_id)
        keys.add(key)
        found = _found(r.body) if r.status == 200 else None
        if found is not None and (key not in best or (r.fetched_at, found) > best[key]):
            best[key] = (r.fetched_at, found)
    return {k: best[k][1] if k in best else 0 for k in keys}


def _usable_page(status, body) -> bool:
    v = _json_object(body)
    return status == 200 and v is not None and isinstance(v.get("items"), list)


def test_pickup_format_copies(spark, data_dir):
    counts = tuple(pickups.pickup_counts(spark, data_dir).first())
    got = {r["format"]: r for r in pickups.pickup_format_copies(spark, data_dir).collect()}
    assert set(got) == {"text", "sequencefile", "parquet", "orc", "avro"}
    for r in got.values():
        assert (r["rows"], r["location_non_null"], r["distinct_bases"], r["distinct_locations"]) == counts
        assert r["same_rows"] is True


def test_parquet_compression(spark, sf001):
    got = pickups.parquet_compression(spark, sf001).collect()
    assert {r["codec"] for r in got} == {"uncompressed", "gzip", "snappy"}
    rows = pickups.pickup_counts(spark, sf001).first()["rows"]
    assert all(r["rows"] == rows and r["same_rows"] and r["bytes"] > 0 for r in got)


def test_same_multiset_counts_repeats(spark):
    from jobtables.sources.formats import same_multiset

    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert same_multiset(a, a)
    assert not same_multiset(a, b)

"""Quarantine report, readings in UTC, listed-name lookup and stream check against plain-Python rules over whole tables."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from skymetrics.plans import polling

FOLDERS = ["sf0.001", "odd"]


def _table(data_root, folder, name):
    return pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()


def _object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _plain(moment):
    return None if moment is None else moment.astimezone(timezone.utc).replace(tzinfo=None) if moment.tzinfo else moment


def _good_responses(data_root, folder):
    return {r["response_id"]: r for r in _table(data_root, folder, "api_responses") if r["status"] == 200}.values()


@pytest.mark.parametrize("folder", FOLDERS)
def test_sweeps_of_recorded_answers(spark, data_root, folder, out_dir):
    answers = defaultdict(list)
    for a in _table(data_root, folder, "api_service_answers"):
        answers[a["city"]].append((_plain(a["valid_from"]), a["answer_id"], a["status"], a["body"]))
    cities = sorted({r["city"] for r in _table(data_root, folder, "city_list")})
    start, want, sweep = datetime(2026, 3, 1), {}, 0
    while sweep * (len(cities) + 300) < 86400:
        for i, city in enumerate(cities):
            at = start + timedelta(seconds=sweep * (len(cities) + 300) + i)
            held = [a for a in answers[city] if a[0] <= at]
            want[sweep, city] = (*(max(held, key=lambda a: a[:2])[2:] if held else (None, None)), at)
        sweep += 1
    got = polling.poll_sweep_stream(spark, f"{data_root}/{folder}", out=out_dir)
    assert {(r["sweep"], r["city"]): tuple(r)[2:] for r in got.collect()} == want and got.count() == len(want)
    assert polling.poll_sweep_stream(spark, f"{data_root}/{folder}", out=out_dir).count() == len(want)  # a restart

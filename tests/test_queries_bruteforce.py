"""Queries without reference SQL, checked against plain-Python restatements of their rules."""

import json
import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from skymetrics.plans import history
from tests import bruteforce as B

FOLDERS = ["sf0.001", "odd"]


def _pd(data_root, folder, table):
    return pd.read_parquet(f"{data_root}/{folder}/{table}.parquet")


def _naive(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    return (ts.tz_convert(None) if ts.tzinfo else ts).to_pydatetime()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_median_rank_bound(spark, data_root, folder):
    obs = _pd(data_root, folder, "observation_history")
    obs = obs[obs.city.notna() & obs.timestamp.notna() & obs.temperature.notna()]
    groups = defaultdict(list)
    for r in obs.itertuples(index=False):
        groups[(r.city, _naive(r.timestamp).date())].append(r.temperature)
    got = history.approx_daily_temperature_median(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["city"], r["day"])])
        n = len(vals)
        assert r["readings"] == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if np.float32(v) == np.float32(r["median_temperature"])]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_metrics_history_reconcile(spark, data_root, folder):
    obs = _pd(data_root, folder, "observation_history")
    met = _pd(data_root, folder, "metrics_history")
    comfort = {r["id"]: r for r in history.comfort_metrics_batch(
        spark, f"{data_root}/{folder}").collect()}
    cands = defaultdict(list)
    for r in obs.itertuples(index=False):
        if r.city is not None and not pd.isna(r.timestamp):
            c = comfort[r.id]
            cands[(r.city, _naive(r.timestamp))].append(
                (c["heat_index"], c["dew_point"], c["wind_chill"]))
    got = {r["id"]: r for r in history.metrics_history_reconcile(
        spark, f"{data_root}/{folder}").collect()}
    assert len(got) == len(met)

    def f(v):
        return None if v is None or pd.isna(v) else float(v)
    for r in met.itertuples(index=False):
        cs = cands.get((r.city, _naive(r.timestamp)), [])
        stored = (f(r.heat_index), f(r.dew_point), f(r.wind_chill))
        if not cs:
            status = "no_observation"
        elif any(all(B.close(a, b, 1e-5) for a, b in zip(stored, c)) for c in cs):
            status = "match"
        else:
            status = "differs"
        assert (got[r.id]["candidates"], got[r.id]["status"]) == (len(cs), status), r.id


@pytest.mark.parametrize("folder", FOLDERS)
def test_comfort_metrics_stream(spark, data_root, folder, out_dir):
    from skymetrics.plans import streams
    msgs = _pd(data_root, folder, "topic_messages")
    msgs = msgs[msgs.topic == "weather.observations"]
    want = {}
    for m in msgs.itertuples(index=False):
        v = B.json_object(B.utf8(m.value))
        if v is not None:
            want[(m.partition, m.offset)] = (
                B.as_text(v.get("city")),
                B.comfort(B.as_float(v.get("temperature")), B.as_int(v.get("humidity")),
                          B.as_float(v.get("wind_speed"))))
    got = {(r["partition"], r["offset"]): r for r in
           streams.comfort_metrics_stream(spark, f"{data_root}/{folder}", out=out_dir).collect()}
    assert set(got) == set(want)
    for k, (city, metrics) in want.items():
        g = got[k]
        assert g["city"] == city
        for a, b in zip((g["heat_index"], g["dew_point"], g["wind_chill"]), metrics):
            assert B.close(a, b, 1e-6), (k, a, b)


def _zulu(text):
    """Wall-clock digits of yyyy-MM-ddTHH:mm:ss.SSSZ, as written; None for other text."""
    import re
    from datetime import datetime
    if not isinstance(text, str) or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", text):
        return None
    try:
        return datetime.strptime(text[:-1], "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def _as_double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _text(v, kind):
    """Display text of a stored value; numbers in shortest plain decimal form."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if kind == "ts":
        return _naive(v).strftime("%Y-%m-%d %H:%M:%S")
    if kind in ("float", "double"):
        x = np.float32(v) if kind == "float" else np.float64(v)
        text = np.format_float_positional(x, unique=True, trim="-")
        assert "e" not in text and type(x)(text) == x
        return text
    if kind == "int":
        return str(int(v))
    return v


@pytest.mark.parametrize("folder", FOLDERS)
def test_city_dashboard_long_form(spark, data_root, folder):
    from skymetrics.plans import serving
    tables = {"hourly": ("hourly_history", "window_end", [
                  ("window_start", "ts"), ("window_end", "ts"), ("avg_temperature", "double"),
                  ("min_temperature", "float"), ("max_temperature", "float"),
                  ("avg_humidity", "double"), ("min_humidity", "int"), ("max_humidity", "int")]),
              "metrics": ("metrics_history", "timestamp", [
                  ("timestamp", "ts"), ("heat_index", "float"), ("dew_point", "float"),
                  ("wind_chill", "float")]),
              "observation": ("observation_history", "timestamp", [
                  ("country", "str"), ("temperature", "float"), ("feels_like", "float"),
                  ("temp_min", "float"), ("temp_max", "float"), ("pressure", "int"),
                  ("humidity", "int"), ("visibility", "str"), ("wind_speed", "float"),
                  ("wind_deg", "int"), ("rain_1h", "float"), ("cloud_coverage", "int"),
                  ("description", "str"), ("timestamp", "ts")])}
    latest = {}
    for section, (table, time_col, _) in tables.items():
        df = _pd(data_root, folder, table)
        df = df[df.city.notna()]
        best = {}
        for r in df.to_dict("records"):
            t = r[time_col]
            rank = (not pd.isna(t), _naive(t) if not pd.isna(t) else None, r["id"])
            key = (rank[0], rank[1] or datetime.min, rank[2])
            if r["city"] not in best or key > best[r["city"]][0]:
                best[r["city"]] = (key, r)
        latest[section] = {c: row for c, (_, row) in best.items()}
    cities = set(latest["hourly"]) & set(latest["metrics"]) & set(latest["observation"])
    want = {}
    for city in cities:
        for section, (_, _, fields) in tables.items():
            for name, kind in fields:
                label = name.replace("_", " ")
                label = label[:1].upper() + label[1:].lower()
                want[(city, section, label)] = _text(latest[section][city][name], kind)
    got = {(r["city"], r["section"], r["label"]): r["value"] for r in
           serving.city_dashboard_long_form(spark, f"{data_root}/{folder}").collect()}
    assert got == want

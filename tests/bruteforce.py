"""Plain-Python restatements of query rules, used to check the Spark jobs on small tables."""

import json
import math
import unicodedata
from datetime import timedelta

import numpy as np
import pandas as pd

INT32 = (-(2 ** 31), 2 ** 31 - 1)


def as_float(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(np.float32(v))


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int) or not INT32[0] <= v <= INT32[1]:
        return None
    return v


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def json_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def utf8(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


REQUIRED = [(None, "name"), (None, "timezone"), ("sys", "country"), ("main", "temp"),
            ("main", "feels_like"), ("main", "temp_min"), ("main", "temp_max"),
            ("main", "pressure"), ("main", "humidity"), ("wind", "speed"), ("wind", "deg"),
            ("clouds", "all")]


def ingest(responses: pd.DataFrame) -> dict:
    out = {}
    for r in responses.itertuples(index=False):
        if r.status != 200 or r.response_id in out:
            continue
        p = json_object(r.body)
        if p is None:
            continue
        ok = True
        for obj, key in REQUIRED:
            holder = p if obj is None else p.get(obj)
            if not isinstance(holder, dict) or key not in holder:
                ok = False
        w = p.get("weather")
        if not ok or not isinstance(w, list) or not w:
            continue
        main, wind = p["main"], p["wind"]
        tz = as_int(p["timezone"])
        ts = None
        if tz is not None:
            ts = (r.fetched_at.to_pydatetime().replace(tzinfo=None)
                  + timedelta(seconds=tz)).replace(microsecond=0)
        rain = p.get("rain")
        first = w[0] if isinstance(w[0], dict) else {}
        vis = p.get("visibility")
        out[r.response_id] = {
            "city": as_text(p["name"]), "country": as_text(p["sys"]["country"]),
            "temperature": as_float(main["temp"]), "feels_like": as_float(main["feels_like"]),
            "temp_min": as_float(main["temp_min"]), "temp_max": as_float(main["temp_max"]),
            "pressure": as_int(main["pressure"]), "humidity": as_int(main["humidity"]),
            "visibility": "N/A" if vis is None else as_text(vis),
            "wind_speed": as_float(wind["speed"]), "wind_deg": as_int(wind["deg"]),
            "rain_1h": (as_float(rain["1h"]) if isinstance(rain, dict) and "1h" in rain else 0.0),
            "cloud_coverage": as_int(p["clouds"]["all"]),
            "description": as_text(first.get("description")), "icon": as_text(first.get("icon")),
            "timestamp": ts,
        }
    return out


def strip_accents(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))


def fold_spaces(s):
    return " ".join(s.split())


def name_kind(a, b):
    if fold_spaces(a) == fold_spaces(b):
        return "space"
    if a.lower() == b.lower():
        return "case"
    if strip_accents(a.lower()) == strip_accents(b.lower()):
        return "accent"
    return "other"


def close(a, b, rel):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    return abs(a - b) <= rel * max(abs(a), abs(b))


def comfort(t, h, v):
    """Heat index, dew point and wind chill of one reading, each rounded once to float."""
    def f32(x):
        return None if x is None else float(np.float32(x))
    heat = 0.5 * ((t or 0.0) + 61.0 + ((t or 0.0) - 68.0) * 1.2 + (h or 0.0) * 0.094)
    dew = None
    if t is not None and h is not None and h > 0:
        g = 17.27 * t / (243.12 + t) + math.log(h / 100.0)
        dew = 243.12 * g / (17.27 - g)
    if t is None:
        chill = None
    elif t <= 10.0 and v is None:
        chill = None
    elif t <= 10.0 and not math.isnan(v) and v > 4.8:
        chill = 13.12 + 0.6215 * t - 11.37 * v ** 0.16 + 0.3965 * t * v ** 0.16
    else:
        chill = t
    return f32(heat), f32(dew), f32(chill)

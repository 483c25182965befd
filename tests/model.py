"""A literal, sequential model of the trip rules, used as the brute-force check.

It walks each vehicle's packets one by one in seq order, exactly as the live
job handles a stream, with plain Python state. It is slow and only meant for
the small test tables.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd

DECIMAL = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
NUMERIC = {"mileage": "V015", "oil": "T055", "power": "E010", "urea": "V112", "speed": "V019"}
TEXT = {"lng": "GPS002", "lat": "GPS003"}


def _reject_constant(name):
    raise ValueError(name)


def decode_payload(data):
    """(status, signals dict) for one payload."""
    empty = {k: None for k in list(NUMERIC) + list(TEXT)}
    if data is None:
        return "null_data", empty
    if data in ("", "{}"):
        return "empty", empty
    try:
        obj = json.loads(data, parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", empty
    if not isinstance(obj, dict):
        return "bad_json", empty
    out = {}
    for name, key in NUMERIC.items():
        v = obj.get(key)
        if v is None:
            out[name] = None
        elif isinstance(v, bool):
            return "bad_signal", empty
        elif isinstance(v, (int, float)):
            out[name] = float(v)
        elif isinstance(v, str):
            m = DECIMAL.match(v)
            if m:
                out[name] = float(m.group(1))
            elif v.strip() == "NaN":
                out[name] = None
            else:
                return "bad_signal", empty
        else:
            return "bad_signal", empty
    for name, key in TEXT.items():
        v = obj.get(key)
        if isinstance(v, str):
            out[name] = v
        elif isinstance(v, bool) or v is None:
            out[name] = None
        elif isinstance(v, int):
            out[name] = str(v)
        elif isinstance(v, float):
            out[name] = repr(v)
        else:
            out[name] = None
    return "ok", out


def load(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def decoded(base: str, as_of_ms: int | None = None) -> tuple[pd.DataFrame, int]:
    p = load(base, "telemetry_packets").drop_duplicates("seq")
    p["arrival_ms"] = p["system_time"].map(lambda t: t.value // 10**6)
    if as_of_ms is None:
        as_of_ms = int(p["arrival_ms"].max())
    p = p[(p["arrival_ms"] <= as_of_ms) & (p["event_code"] == "DRIVETIMER")]
    p = p[p["pkg_ts"].notna()]
    p = p[p["pkg_ts"] <= as_of_ms]
    rows = []
    for r in p.itertuples(index=False):
        status, sig = decode_payload(r.data)
        if r.vin is None:
            reason = "null_vin"
        elif r.veh_series is None:
            reason = "null_series"
        elif status not in ("ok", "empty"):
            reason = status
        else:
            reason = None
        rows.append(
            dict(seq=int(r.seq), vin=r.vin, obd_time=int(r.pkg_ts), series=r.veh_series,
                 arrival_ms=int(r.arrival_ms), status=status, reason=reason, **sig)
        )
    return pd.DataFrame(rows), as_of_ms


def fleet(base: str) -> dict:
    t = load(base, "trucks")
    t = t[(~t["deleted"].astype(bool)) & (t["team_id"].fillna(0) != 0)]
    out = {}
    for r in t.sort_values("id").itertuples(index=False):
        out[r.vin] = (int(r.id), int(r.company_id) if not pd.isna(r.company_id) else 0, int(r.team_id))
    return out


def caps(base: str) -> dict:
    s = load(base, "series_standards")
    out = {}
    for r in s.sort_values("id").itertuples(index=False):
        out[r.vehicle_series] = (
            0.0 if pd.isna(r.fuel_tank_volume) else float(r.fuel_tank_volume),
            0.0 if pd.isna(r.urea_tank_volume) else float(r.urea_tank_volume),
        )
    return out


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def replay(base: str, as_of_ms: int | None = None, gap=900_000, idle=900_000):
    """Sequential replay. Returns (marked rows, per-packet states, emissions)."""
    dec, as_of = decoded(base, as_of_ms)
    fl = fleet(base)
    cp = caps(base)
    ok = dec[dec["reason"].isna()]
    ok = ok[ok["vin"].isin(list(fl))].sort_values("seq")
    marked, states, emissions = [], [], []
    for vin, g in ok.groupby("vin", sort=False):
        g = g.sort_values("seq")
        newest = None
        trip = None
        recs = g.to_dict("records")
        acc = []
        for r in recs:
            late = newest is not None and r["obd_time"] < newest
            marked.append(dict(seq=r["seq"], vin=vin, obd_time=r["obd_time"], late=late,
                               lateness=(newest - r["obd_time"]) if late else None))
            if late:
                continue
            if trip is None or r["obd_time"] > newest + gap:
                if trip is not None:
                    trip["closed_by"] = r
                trip = dict(start=r["obd_time"], start_lng=r["lng"], start_lat=r["lat"], mileage=0.0,
                            max_speed=0.0, delay=0, oil=0.0, urea=0.0, power=0.0, pos=0,
                            pm=None, ps=None, po=None, pu=None, pp=None, series=r["series"])
            newest = r["obd_time"]
            t = trip
            t["pos"] += 1
            sp = _none(r["speed"])
            if sp is not None:
                if t["ps"] is not None and sp == 0 and t["ps"][0] == 0:
                    t["delay"] += r["obd_time"] - t["ps"][1]
                t["ps"] = (sp, r["obd_time"])
                t["max_speed"] = max(t["max_speed"], sp)
            m = _none(r["mileage"])
            if m is not None and m != 0 and m <= 1_000_000:
                if t["pm"] is not None:
                    d = m - t["pm"]
                    if 0 < d < 30:
                        t["mileage"] += d
                t["pm"] = m
            cap = cp.get(r["series"])
            for key, prevkey, capv in (("oil", "po", cap[0] if cap else None), ("urea", "pu", cap[1] if cap else None), ("power", "pp", None)):
                v = _none(r[key])
                if v is not None and v != 0 and (capv is None or v <= capv):
                    if t[prevkey] is not None:
                        t[key] += max(t[prevkey] - v, 0.0)
                    t[prevkey] = v
            state = dict(seq=r["seq"], vin=vin, trip_start=t["start"], pos=t["pos"], obd_time=r["obd_time"],
                         arrival_ms=r["arrival_ms"], lng=r["lng"], lat=r["lat"], mileage=t["mileage"],
                         max_speed=t["max_speed"], delay=t["delay"], oil=t["oil"], urea=t["urea"],
                         power=t["power"], start_lng=t["start_lng"], start_lat=t["start_lat"], series=t["series"])
            states.append(state)
            acc.append(state)
        # emissions: after each accepted packet, ticks until the next one or as_of; gap close
        for i, s in enumerate(acc):
            nxt = acc[i + 1] if i + 1 < len(acc) else None
            upto = nxt["arrival_ms"] if nxt else as_of
            k = 1
            while s["arrival_ms"] + k * idle <= upto:
                emissions.append(dict(s, kind="idle", emitted_ms=s["arrival_ms"] + k * idle,
                                      stop=s["arrival_ms"] + k * idle, eseq=s["seq"]))
                k += 1
            if nxt is not None and nxt["trip_start"] != s["trip_start"]:
                emissions.append(dict(s, kind="gap", emitted_ms=nxt["arrival_ms"], stop=nxt["obd_time"],
                                      eseq=nxt["seq"]))
    return pd.DataFrame(marked), pd.DataFrame(states), pd.DataFrame(emissions), as_of

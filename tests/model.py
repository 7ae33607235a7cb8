"""Sequential model of the jobs, for testing.

A plain-Python implementation that walks the records one by one in arrival order,
the way a single-threaded keyed-stream processor would. It is slow and keeps
everything in memory, which is fine for the small test tables; the Spark jobs must
give the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$")
INT_TEXT = re.compile(r"^-?[0-9]+$")
DEC_TEXT = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$")
MS = dt.timedelta(milliseconds=1)


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda r: (r["rec_ts"], r["seq"]))


def _reject_constant(_):
    raise ValueError("not JSON")


def parse_object(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


BAD = object()


def field(obj: dict, name: str, kind: str, quoted: bool = True):
    """Typed field value: None when missing/null, BAD when of the wrong type."""
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if kind == "long":
        if isinstance(v, bool):
            return BAD
        if isinstance(v, int):
            return v if -(1 << 63) <= v < (1 << 63) else BAD
        if quoted and isinstance(v, str) and INT_TEXT.match(v):
            n = int(v)
            return n if -(1 << 63) <= n < (1 << 63) else BAD
        return BAD
    if kind == "double":
        if isinstance(v, bool):
            return BAD
        if isinstance(v, (int, float)):
            return float(v)
        if quoted and isinstance(v, str) and DEC_TEXT.match(v):
            return float(v)
        return BAD
    if kind == "string":
        return v if isinstance(v, str) else BAD
    if kind == "bool":
        return v if isinstance(v, bool) else BAD
    raise ValueError(kind)


def clean(v):
    return None if v is BAD else v


def parse_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    date, time = text[:-1].split("T")
    frac = ""
    if "." in time:
        time, frac = time.split(".")
    try:
        base = dt.datetime.fromisoformat(f"{date}T{time}").replace(tzinfo=UTC)
    except ValueError:
        return None
    micros = int((frac + "000000")[:6]) if frac else 0
    ts = base + dt.timedelta(microseconds=micros)
    return ts - dt.timedelta(microseconds=ts.microsecond % 1000)


def epoch_ms(ts: dt.datetime) -> int:
    return (ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) // MS


# ----------------------------------------------------------------------------- tweets

def tweets(d: str) -> list[dict]:
    out = []
    for r in distinct(load(d, "tweet_records")):
        obj = parse_object(r["payload"])
        row = {"seq": r["seq"], "rec_ts": r["rec_ts"], "CreatedAt": None, "Id": None, "Text": None,
               "Lang": None, "Retweet": None, "reject_reason": None, "user": None}
        if obj is None:
            row["reject_reason"] = "malformed"
        else:
            vals = {"CreatedAt": field(obj, "CreatedAt", "long"), "Id": field(obj, "Id", "long"),
                    "Text": field(obj, "Text", "string"), "Lang": field(obj, "Lang", "string"),
                    "Retweet": field(obj, "Retweet", "bool")}
            if any(v is BAD for v in vals.values()):
                row["reject_reason"] = "bad_type"
            else:
                row.update(vals)
            user = obj.get("User")
            if isinstance(user, dict) and user.get("Id") is not None:
                u = user["Id"]
                row["user"] = u if isinstance(u, str) else json.dumps(u)
        out.append(row)
    return out


def translate(text, lang):
    return f"TRANSLATED[from '{lang}' to 'en'] -> " + ("null" if text is None else text)


def sentiment(d: str, entities=("bitcoin", "ethereum")) -> list[dict]:
    out = []
    for t in tweets(d):
        if t["reject_reason"] or t["Retweet"] is not False:
            continue
        if t["Id"] is None or t["Lang"] is None or (t["Lang"] == "en" and t["Text"] is None):
            continue
        text = t["Text"] if t["Lang"] == "en" else translate(t["Text"], t["Lang"])
        low = text.lower()
        for e in entities:
            if e in low:
                out.append({"seq": t["seq"], "key": str(t["Id"]), "id": t["Id"], "createdAt": t["CreatedAt"],
                            "text": text, "entity": e, "user": t["user"]})
    return out


# ----------------------------------------------------------------------------- leaderboard

def scores(d: str) -> list[dict]:
    out = []
    for r in distinct(load(d, "score_records")):
        obj = parse_object(r["payload"])
        row = {"seq": r["seq"], "rec_ts": r["rec_ts"], "score": None, "product_id": None,
               "player_id": None, "reject_reason": None}
        if obj is None:
            row["reject_reason"] = "malformed"
        else:
            row["score"] = clean(field(obj, "score", "double"))
            row["product_id"] = clean(field(obj, "product_id", "long"))
            row["player_id"] = clean(field(obj, "player_id", "long"))
            if None in (row["score"], row["product_id"], row["player_id"]):
                row["reject_reason"] = "missing_field"
        out.append(row)
    return out


def player_records(d: str) -> list[dict]:
    out = []
    for r in distinct(load(d, "player_records")):
        if r["rec_key"] is None:
            continue
        if r["payload"] is None:
            out.append({**r, "tombstone": True, "id": None, "name": None})
            continue
        obj = parse_object(r["payload"])
        if obj is None:
            continue
        out.append({**r, "tombstone": False, "id": clean(field(obj, "id", "long")),
                    "name": clean(field(obj, "name", "string"))})
    return arrival(out)


def player_table(d: str) -> dict:
    last = {}
    for r in player_records(d):
        last[r["rec_key"]] = r
    return {k: (r["id"], r["name"]) for k, r in last.items() if not r["tombstone"]}


def player_history(d: str) -> list[dict]:
    by_key = defaultdict(list)
    for r in player_records(d):
        by_key[r["rec_key"]].append(r)
    out = []
    for k, recs in by_key.items():
        for i, r in enumerate(recs):
            if r["tombstone"]:
                continue
            nxt = recs[i + 1]["rec_ts"] if i + 1 < len(recs) else None
            out.append({"key": k, "version_seq": r["seq"], "id": r["id"], "name": r["name"],
                        "valid_from": r["rec_ts"], "valid_to": nxt})
    return out


def catalog(d: str) -> dict:
    best = {}
    for r in load(d, "product_lines"):
        line = r["line"]
        if "|" not in line:
            continue
        key, value = line.split("|", 1)
        obj = parse_object(value)
        if obj is None:
            continue
        if key not in best or r["seq"] > best[key][0]:
            best[key] = (r["seq"], clean(field(obj, "id", "long")), clean(field(obj, "name", "string")))
    return {k: (v[1], v[2]) for k, v in best.items()}


def enrich(d: str):
    """(enriched rows, orphan rows)."""
    games = catalog(d)
    events = [(r["rec_ts"], 0, r["seq"], "p", r) for r in player_records(d)]
    sc = scores(d)
    events += [(r["rec_ts"], 1, r["seq"], "s", r) for r in sc if r["reject_reason"] is None]
    events.sort(key=lambda e: e[:3])
    current = {}
    enriched, orphans = [], []
    for _, _, _, kind, r in events:
        if kind == "p":
            current[r["rec_key"]] = r
            continue
        p = current.get(str(r["player_id"]))
        g = games.get(str(r["product_id"]))
        if p is None or p["tombstone"]:
            orphans.append({"seq": r["seq"], "reason": "no_player"})
        elif g is None:
            orphans.append({"seq": r["seq"], "reason": "no_game"})
        else:
            enriched.append({"score_seq": r["seq"], "rec_ts": r["rec_ts"], "player_id": p["id"],
                             "product_id": g[0], "player_name": p["name"], "game_name": g[1],
                             "score": r["score"]})
    orphans += [{"seq": r["seq"], "reason": r["reject_reason"]} for r in sc if r["reject_reason"]]
    return enriched, orphans


def _ident(v):
    return ("nan",) if math.isnan(v) else (v, math.copysign(1.0, v) > 0)


def _rank(v):
    return (1, 0.0, True) if math.isnan(v) else (0, v, math.copysign(1.0, v) > 0)


ENTRY = ("player_id", "product_id", "player_name", "game_name", "score")


def leaderboard(d: str, by: str = "player_id", updates: bool = False):
    enriched, _ = enrich(d)
    enriched.sort(key=lambda r: (r["rec_ts"], r["score_seq"]))
    held = {}
    changes = []
    for r in enriched:
        if r[by] is None:
            continue
        key = str(r[by])
        state = held.get(key, [])
        entry = {c: r[c] for c in ENTRY}
        if not any(_ident(e["score"]) == _ident(entry["score"]) for e in state):
            state = sorted([*state, entry], key=lambda e: _rank(e["score"]), reverse=True)[:3]
        held[key] = state
        changes.append({"score_seq": r["score_seq"], "key": key, "high_scores": list(state)})
    return changes if updates else held


# ----------------------------------------------------------------------------- vitals

def _event_times(rows: list[dict], ts_of):
    """Per record: (own parsed time or None, fallback flag, event time or None)."""
    out = {}
    by_part = defaultdict(list)
    for r in rows:
        by_part[r["topic_part"]].append(r)
    for part in by_part.values():
        high = None
        for r in arrival(part):
            obj = parse_object(r["payload"])
            if obj is None:
                out[r["seq"]] = (None, False, None)
                continue
            present = "timestamp" in obj and obj["timestamp"] is not None
            own = parse_instant(obj["timestamp"]) if present else None
            if present:
                out[r["seq"]] = (own, False, own)
            else:
                out[r["seq"]] = (None, high is not None, high)
            if own is not None and (high is None or own > high):
                high = own
    return out


def pulses(d: str) -> list[dict]:
    rows = distinct(load(d, "pulse_records"))
    times = _event_times(rows, None)
    return [{"seq": r["seq"], "topic_part": r["topic_part"], "rec_ts": r["rec_ts"], "key": r["rec_key"],
             "event_ts": times[r["seq"]][2], "fallback": times[r["seq"]][1],
             "rejected": times[r["seq"]][2] is None} for r in rows]


def body_temps(d: str) -> list[dict]:
    rows = distinct(load(d, "body_temp_records"))
    times = _event_times(rows, None)
    out = []
    for r in rows:
        obj = parse_object(r["payload"]) or {}
        temp = clean(field(obj, "temperature", "double")) if obj else None
        ts_text = clean(field(obj, "timestamp", "string")) if obj else None
        unit = clean(field(obj, "unit", "string")) if obj else None
        ev = times[r["seq"]][2]
        rejected = ev is None or r["rec_key"] is None or temp is None
        out.append({"seq": r["seq"], "key": r["rec_key"], "timestamp": ts_text,
                    "event_ts": None if rejected else ev, "temperature": temp, "unit": unit,
                    "rejected": rejected})
    return out


def windows(d: str):
    """(window rows, late rows)."""
    ps = [p for p in pulses(d) if not p["rejected"] and p["key"] is not None]
    by_part = defaultdict(list)
    for p in ps:
        by_part[p["topic_part"]].append(p)
    counts = {}
    late = []
    part_max = {}
    grace = dt.timedelta(seconds=5)
    for part, rows in by_part.items():
        stream = None
        for p in arrival(rows):
            start = p["event_ts"].replace(second=0, microsecond=0)
            end = start + dt.timedelta(minutes=1)
            if stream is not None and stream >= end + grace:
                late.append({"seq": p["seq"], "key": p["key"], "event_ts": p["event_ts"], "window_start": start,
                             "stream_ts": stream, "lateness_ms": epoch_ms(stream) - epoch_ms(end + grace)})
            else:
                c = counts.setdefault((p["key"], start), {"pulses": 0, "last_ts": None, "parts": set()})
                c["pulses"] += 1
                c["parts"].add(part)
                c["last_ts"] = p["event_ts"] if c["last_ts"] is None else max(c["last_ts"], p["event_ts"])
            stream = p["event_ts"] if stream is None else max(stream, p["event_ts"])
        part_max[part] = stream
    out = []
    for (key, start), c in counts.items():
        end = start + dt.timedelta(minutes=1)
        closed = any(part_max[pt] >= end + grace for pt in c["parts"])
        out.append({"key": key, "window_start": start, "window_end": end, "pulses": c["pulses"],
                    "last_ts": c["last_ts"], "closed": closed})
    return out, late


def alerts(d: str):
    ws, _ = windows(d)
    high = [w for w in ws if w["closed"] and w["pulses"] >= 100]
    fevers = [t for t in body_temps(d) if not t["rejected"] and t["temperature"] > 100.4]
    out = []
    for w in high:
        for t in fevers:
            if t["key"] == w["key"] and abs(epoch_ms(t["event_ts"]) - epoch_ms(w["last_ts"])) <= 60_000:
                out.append({"key": w["key"], "window_start": w["window_start"], "temp_seq": t["seq"],
                            "heart_rate": w["pulses"],
                            "body_temp": {"timestamp": t["timestamp"], "temperature": t["temperature"],
                                          "unit": t["unit"]}})
    return out


# ----------------------------------------------------------------------------- twins

def turbine_states(d: str, source: str) -> list[dict]:
    name = "turbine_reported" if source == "reported" else "turbine_desired"
    out = []
    for r in distinct(load(d, name)):
        obj = parse_object(r["payload"])
        row = {"source": source, "seq": r["seq"], "rec_ts": r["rec_ts"], "key": r["rec_key"],
               "timestamp": None, "wind_speed_mph": None, "power": None, "type": None, "rejected": False}
        if obj is None:
            row["rejected"] = True
        else:
            ts = obj.get("timestamp")
            row["timestamp"] = None if ts is None else (ts if isinstance(ts, str) else json.dumps(ts))
            row["wind_speed_mph"] = clean(field(obj, "wind_speed_mph", "double"))
            p = obj.get("power")
            row["power"] = p if p in ("ON", "OFF") else None
            t = obj.get("type")
            row["type"] = t if t in ("DESIRED", "REPORTED") else None
            row["raw_type"] = t if isinstance(t, str) else (None if t is None else json.dumps(t))
            if source == "reported" and row["wind_speed_mph"] is None:
                row["rejected"] = True
        out.append(row)
    return out


STATE = ("timestamp", "wind_speed_mph", "power", "type")


def twin_events(d: str) -> list[dict]:
    events = []
    for r in turbine_states(d, "reported"):
        if r["rejected"]:
            continue
        events.append({**r, "sub_seq": 0, "rank": 0})
        if r["wind_speed_mph"] > 65 and r["power"] == "ON":
            events.append({**r, "sub_seq": 1, "rank": 0, "power": "OFF", "type": "DESIRED"})
    for r in turbine_states(d, "desired"):
        if not r["rejected"]:
            events.append({**r, "sub_seq": 0, "rank": 1})
    events.sort(key=lambda e: (e["rec_ts"], e["rank"], e["seq"], e["sub_seq"]))
    return events


def twin_updates(d: str) -> list[dict]:
    twins = {}
    out = []
    for e in twin_events(d):
        if e["type"] is None or e["key"] is None:
            continue
        twin = twins.setdefault(e["key"], {"desired": None, "reported": None})
        prev = twin["reported"]
        state = {c: e[c] for c in STATE}
        twin["desired" if e["type"] == "DESIRED" else "reported"] = state
        out.append({"source": e["source"], "seq": e["seq"], "sub_seq": e["sub_seq"], "key": e["key"],
                    "desired": twin["desired"], "reported": twin["reported"], "type": e["type"],
                    "prev_reported": prev})
    return out


def twin_current(d: str, as_of: dt.datetime):
    last = {}
    for u in twin_updates(d):
        last[u["key"]] = u
    kept, removed = [], []
    for k, u in last.items():
        age = None
        if u["reported"] is not None:
            t = parse_instant(u["reported"]["timestamp"])
            if t is not None:
                age = (epoch_ms(as_of) - epoch_ms(t)) // 86_400_000
        if age is not None and age >= 7:
            removed.append({"key": k, "reported_timestamp": u["reported"]["timestamp"], "age_days": age})
        else:
            kept.append({"key": k, "desired": u["desired"], "reported": u["reported"]})
    return kept, removed

"""The audits and the keyed processor against record-by-record walks over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

import model
from compare import assert_same

from topicflow.operators.keyed import process_keyed
from topicflow.plans import audits, twin

MINUTE, GRACE = dt.timedelta(minutes=1), dt.timedelta(seconds=5)


def _fevers(tables, above=100.4):
    return [t for t in model.body_temps(tables) if not t["rejected"] and t["temperature"] > above]


def _pairs(rates, fevers, within_ms=60_000):
    """(key, window, reading) of high rates {(key, window): (count, last pulse)}."""
    by_key = defaultdict(list)
    for t in fevers:
        by_key[t["key"]].append(t)
    return {(k, w, t["seq"]) for (k, w), (_, last) in rates.items() for t in by_key[k]
            if abs(model.epoch_ms(t["event_ts"]) - model.epoch_ms(last)) <= within_ms}


def test_alert_audit(spark, tables):
    full = {}
    for p in model.pulses(tables):
        if not p["rejected"] and p["key"] is not None:
            window = p["key"], p["event_ts"].replace(second=0, microsecond=0)
            n, last = full.get(window, (0, p["event_ts"]))
            full[window] = n + 1, max(last, p["event_ts"])
    sent = {(a["key"], a["window_start"], a["temp_seq"]): a["heart_rate"] for a in model.alerts(tables)}
    due = _pairs({w: v for w, v in full.items() if v[0] >= 100}, _fevers(tables))
    want = [{"key": a[0], "window_start": a[1], "temp_seq": a[2], "sent_rate": sent.get(a), "full_rate": full[a[:2]][0],
             "status": "missed" if a not in sent else "sent" if a in due else "withdrawn"} for a in due | sent.keys()]
    assert_same(audits.alert_audit(spark, tables), want,
                ["key", "window_start", "temp_seq", "status", "sent_rate", "full_rate"])


def test_alert_settings_report(spark, tables):
    windows = [w for w in model.windows(tables)[0] if w["closed"]]
    want = []
    for pulses, fever, seconds in product((60, 100), (99.5, 100.4), (30, 60)):
        rates = {(w["key"], w["window_start"]): (w["pulses"], w["last_ts"]) for w in windows if w["pulses"] >= pulses}
        found = _pairs(rates, _fevers(tables, fever), 1000 * seconds)
        want.append({"pulse_limit": pulses, "fever_limit": fever, "range_s": seconds, "alerts": len(found),
                     "patients": len({a[0] for a in found})})
    report = audits.alert_settings_report(spark, tables, (60, 100, 100), (99.5, 100.4), (30, 60))
    assert_same(report, want, ["pulse_limit", "fever_limit", "range_s", "alerts", "patients"])


def test_late_body_temps(spark, tables):
    arrivals, part_of = defaultdict(list), {}
    for p in model.arrival([p for p in model.pulses(tables) if not p["rejected"] and p["key"] is not None]):
        arrivals[p["topic_part"]].append(p)
        part_of[p["key"]] = max(p["topic_part"], part_of.get(p["key"], 0))
    moves = defaultdict(list)
    for w in model.windows(tables)[0]:
        if w["closed"] and w["pulses"] >= 100:
            part = part_of[w["key"]]
            released = next(p["rec_ts"] for p in arrivals[part] if p["event_ts"] >= w["window_end"] + GRACE)
            moves[part].append((released, 0, 0, w["last_ts"], None))
    records = {r["seq"]: r for r in model.load(tables, "body_temp_records")}
    for t in model.body_temps(tables):
        if not t["rejected"]:
            r = records[t["seq"]]
            moves[r["topic_part"]].append((r["rec_ts"], 1, t["seq"], t["event_ts"] if t["temperature"] > 100.4 else None, t))
    want = []
    for part in moves.values():
        now = None
        for _, _, seq, time, t in sorted(part, key=lambda m: m[:3]):
            late = t and now and model.epoch_ms(now) - model.epoch_ms(t["event_ts"]) - 65_000
            if late and late > 0:
                want.append({**t, "join_ts": now, "lateness_ms": late, "fever": t["temperature"] > 100.4})
            now = max(filter(None, (now, time)), default=None)
    assert_same(audits.late_body_temps(spark, tables), want, ["seq", "key", "event_ts", "join_ts", "lateness_ms", "fever"])


def test_command_outcomes(spark, tables):
    by_key = defaultdict(list)
    for e in model.twin_events(tables):
        if e["type"] is not None and e["key"] is not None:
            by_key[e["key"]].append(e)
    want = []
    for events in by_key.values():
        last = None
        for e in events:
            if e["type"] == "DESIRED":
                if last and last["outcome"] == "open":
                    last["outcome"] = "replaced"
                last = {**e, "sent_ts": e["rec_ts"], "outcome": "open", "done_ts": None}
                if e["power"] is not None:
                    want.append(last)
            elif last and last["outcome"] == "open" and e["power"] is not None and e["power"] == last["power"]:
                last.update(outcome="done", done_ts=e["rec_ts"])
    assert_same(audits.command_outcomes(spark, tables), want,
                ["source", "seq", "sub_seq", "key", "power", "sent_ts", "outcome", "done_ts"])


def test_twin_state_at(spark, tables):
    at = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    arrived = {(e["source"], e["seq"], e["sub_seq"]): e["rec_ts"] for e in model.twin_events(tables)}
    last, held = {}, {}
    for u in model.twin_updates(tables):
        changed = arrived[u["source"], u["seq"], u["sub_seq"]]
        slots = held.setdefault(u["key"], {"desired": None, "reported": None})
        if changed.replace(tzinfo=dt.timezone.utc) <= at:
            slot = "desired" if u["type"] == "DESIRED" else "reported"
            slots[slot] = u[slot]
            last[u["key"]] = {**u, **slots, "changed_ts": changed}
    cols = ["key", "source", "seq", "sub_seq", "changed_ts"]
    assert_same(audits.twin_state_at(spark, tables), last.values(), cols)
    assert_same(audits.twin_state_at(spark, tables).select("key", "reported.timestamp"),
                [{"key": k, "timestamp": (u["reported"] or {}).get("timestamp")} for k, u in last.items()], ["key", "timestamp"])
    some = [*sorted(last)[:2], sorted(last)[0], "no such device"]
    assert_same(audits.twin_state_at(spark, tables, some), [last[k] for k in sorted(last)[:2]], cols)


def test_turbine_runs(spark, tables):
    runs, want = {}, []
    for r in model.arrival(model.turbine_states(tables, "reported")):
        if r["rejected"] or r["key"] is None:
            continue
        if r["power"] == "ON":
            runs.setdefault(r["key"], []).append(r)
        elif r["power"] == "OFF" and r["key"] in runs:
            run = runs.pop(r["key"])
            want.append({"key": r["key"], "start_seq": run[0]["seq"], "end_seq": r["seq"], "reports": len(run),
                         "max_wind": max(x["wind_speed_mph"] for x in run)})
    assert_same(twin.turbine_runs(spark, tables), want, ["key", "start_seq", "end_seq", "reports", "max_wind"])


def test_own_function_per_key(spark):
    records = spark.createDataFrame([("a", 2, 5), ("b", 1, None), ("a", 1, 7), (None, 1, 1), ("a", 3, 1)], "k string, n int, v int")

    def running_total(total, record):
        total = (total or 0) + (record["v"] or 0)
        return total, [{"k": record["k"], "n": record["n"], "total": total}]

    got = process_keyed(records, "k", ["n"], running_total, "k string, n int, total long")
    assert {tuple(r) for r in got.collect()} == {("a", 1, 7), ("a", 2, 12), ("a", 3, 13), ("b", 1, 0), (None, 1, 1)}
    assert process_keyed(records.limit(0), "k", ["n"], running_total, "k string, n int, total long").count() == 0

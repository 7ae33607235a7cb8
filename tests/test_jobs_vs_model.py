"""Every batch job against the sequential model, on the odd-rows tables and sf0.01."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import model
from compare import assert_same, norm

from topicflow.plans import decode, twin, vitals


def test_tweet_decode(spark, tables):
    cols = ["seq", "CreatedAt", "Id", "Text", "Lang", "Retweet", "reject_reason"]
    assert_same(decode.tweet_decode(spark, tables), model.tweets(tables), cols)


def test_score_decode(spark, tables):
    cols = ["seq", "score", "product_id", "player_id", "reject_reason"]
    assert_same(decode.score_decode(spark, tables), model.scores(tables), cols)


def test_player_table(spark, tables):
    want = [{"key": k, "id": v[0], "name": v[1]} for k, v in model.player_table(tables).items()]
    assert_same(decode.player_table(spark, tables), want, ["key", "id", "name"])


def test_player_history(spark, tables):
    cols = ["key", "version_seq", "id", "name", "valid_from", "valid_to"]
    assert_same(decode.player_history(spark, tables), model.player_history(tables), cols)


def test_product_catalog(spark, tables):
    want = [{"key": k, "id": v[0], "name": v[1]} for k, v in model.catalog(tables).items()]
    assert_same(decode.product_catalog(spark, tables), want, ["key", "id", "name"])


def test_pulse_decode(spark, tables):
    cols = ["seq", "topic_part", "key", "event_ts", "fallback", "rejected"]
    assert_same(decode.pulse_decode(spark, tables), model.pulses(tables), cols)


def test_body_temp_decode(spark, tables):
    cols = ["seq", "key", "timestamp", "event_ts", "temperature", "unit", "rejected"]
    assert_same(decode.body_temp_decode(spark, tables), model.body_temps(tables), cols)


def test_turbine_state_decode(spark, tables):
    cols = ["source", "seq", "key", "timestamp", "wind_speed_mph", "power", "type", "rejected"]
    want = model.turbine_states(tables, "reported") + model.turbine_states(tables, "desired")
    for w in want:
        if w["rejected"]:
            w.update(timestamp=None, wind_speed_mph=None, power=None, type=None)
    assert_same(decode.turbine_state_decode(spark, tables), want, cols)


def test_topic_dedup_law(spark, tables):
    df = decode.topic_dedup(spark, tables)
    rows = model.load(tables, "pulse_records")
    assert df.count() == len({r["seq"] for r in rows})
    assert df.select("seq").distinct().count() == df.count()


def test_decode_reject_counts(spark, tables):
    got = {r["table_name"]: r.asDict() for r in decode.decode_reject_counts(spark, tables).collect()}
    tweets_rows = model.load(tables, "tweet_records")
    assert got["tweet_records"]["rows"] == len(tweets_rows)
    assert got["tweet_records"]["records"] == len({r["seq"] for r in tweets_rows})
    assert got["tweet_records"]["rejected"] == sum(1 for t in model.tweets(tables) if t["reject_reason"])
    assert got["pulse_records"]["rejected"] == sum(1 for p in model.pulses(tables) if p["rejected"])
    assert got["score_records"]["rejected"] == sum(1 for s in model.scores(tables) if s["reject_reason"])
    for name, row in got.items():
        assert row["copies"] == row["rows"] - row["records"]


# ----------------------------------------------------------------------------- sentiment


# ----------------------------------------------------------------------------- leaderboard


def _boards(held):
    return [{"key": k, "high_scores": v} for k, v in held.items()]


# ----------------------------------------------------------------------------- vitals

def test_pulse_windows(spark, tables):
    ws, late = model.windows(tables)
    cols = ["key", "window_start", "window_end", "pulses", "last_ts", "closed"]
    assert_same(vitals.pulse_windows(spark, tables), ws, cols)
    assert_same(vitals.late_pulses(spark, tables), late,
                ["seq", "key", "event_ts", "window_start", "stream_ts", "lateness_ms"])


def test_pulse_bpm_and_alerts(spark, tables):
    ws, _ = model.windows(tables)
    bpm = [{**w, "value": str(w["pulses"])} for w in ws if w["closed"]]
    assert_same(vitals.pulse_bpm(spark, tables), bpm, ["key", "window_start", "window_end", "value"])
    alerts = model.alerts(tables)
    assert_same(vitals.sirs_alerts(spark, tables), alerts,
                ["key", "window_start", "temp_seq", "heart_rate", "body_temp"])


def test_daily_alert_summary(spark, tables):
    groups = defaultdict(list)
    for a in model.alerts(tables):
        groups[(a["key"], a["window_start"].date())].append(a)
    want = [{"key": k, "day": d, "alerts": len(v), "windows": len({a["window_start"] for a in v}),
             "max_heart_rate": max(a["heart_rate"] for a in v),
             "max_temperature": max(a["body_temp"]["temperature"] for a in v)} for (k, d), v in groups.items()]
    assert_same(vitals.daily_alert_summary(spark, tables), want,
                ["key", "day", "alerts", "windows", "max_heart_rate", "max_temperature"])


# ----------------------------------------------------------------------------- twins

def test_twin_updates(spark, tables):
    cols = ["source", "seq", "sub_seq", "key", "desired", "reported"]
    assert_same(twin.turbine_twin_updates(spark, tables), model.twin_updates(tables), cols)


def test_twin_current_and_expiry(spark, tables):
    as_of = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    kept, removed = model.twin_current(tables, as_of)
    assert_same(twin.turbine_twin_current(spark, tables), kept, ["key", "desired", "reported"])
    assert_same(twin.twin_expiry(spark, tables), removed, ["key", "reported_timestamp", "age_days"])


def test_out_of_order_reports(spark, tables):
    want = []
    for u in model.twin_updates(tables):
        if u["type"] != "REPORTED" or u["prev_reported"] is None:
            continue
        new = model.parse_instant(u["reported"]["timestamp"])
        old = model.parse_instant(u["prev_reported"]["timestamp"])
        if new is not None and old is not None and new < old:
            want.append({**u, "new_timestamp": u["reported"]["timestamp"],
                         "replaced_timestamp": u["prev_reported"]["timestamp"]})
    assert_same(twin.out_of_order_reports(spark, tables), want,
                ["source", "seq", "sub_seq", "key", "new_timestamp", "replaced_timestamp"])


def test_untyped_states(spark, tables):
    want = [{**e, "raw_type": e.get("raw_type") if e["sub_seq"] == 0 else "DESIRED"}
            for e in model.twin_events(tables) if e["type"] is None or e["key"] is None]
    assert_same(twin.untyped_states(spark, tables), want, ["source", "seq", "sub_seq", "key", "raw_type"])


def test_wind_quantiles_rank_bounds(spark, tables):
    groups = defaultdict(list)
    for r in model.turbine_states(tables, "reported"):
        t = model.parse_instant(r["timestamp"])
        if not r["rejected"] and r["key"] is not None and t is not None:
            groups[(r["key"], t.date())].append(r["wind_speed_mph"])
    got = {(r["key"], r["day"]): r for r in twin.wind_speed_quantiles_approx(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row["reports"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (k, q, row[col])


def test_json_exports_round_trip(spark, tables):
    import json
    rows = twin.twin_json_export(spark, tables).collect()
    updates = {(u["source"], u["seq"], u["sub_seq"]): u for u in model.twin_updates(tables)}
    for r in rows:
        u = updates[(r["source"], r["seq"], r["sub_seq"])]
        value = json.loads(r["value"])
        for slot in ("desired", "reported"):
            want = {k: v for k, v in (u[slot] or {}).items() if v is not None}
            assert norm(value.get(slot, {})) == norm(want)
    assert Counter(k[0] for k in updates) == Counter(r["source"] for r in rows)

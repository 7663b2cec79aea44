"""Plain-Python statements of the ingest rules, used to check the Spark operators.

They read the landed tables with pandas and loop over rows; slow, but each
rule is written the obvious way.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd

NUMERIC = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def table(tables_dir, name):
    df = pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return [tuple(None if _isna(v) else v for v in row) for row in df.itertuples(index=False)], list(df.columns)


def _isna(v):
    try:
        return v is None or v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v))
    except (TypeError, ValueError):
        return False


def utc(ts):
    if ts is None:
        return None
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def sortable(v):
    return (0,) if v is None else (1, v)


def json_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(v):
    if isinstance(v, bool) or v is None:
        return False
    if isinstance(v, (int, float)):
        return not (isinstance(v, float) and (math.isnan(v) or math.isinf(v)))
    return isinstance(v, str) and NUMERIC.fullmatch(v) is not None


def number(v):
    return float(v) if is_number(v) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def iso(ts):
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


# ---------------------------------------------------------------- responses


def counted_answers(tables_dir):
    rows, cols = table(tables_dir, "landed_responses")
    rows = [dict(zip(cols, r)) for r in set(rows)]
    for r in rows:
        r["fetched_at"] = utc(r["fetched_at"])
        if r["provider"] not in ("frankfurter", "twelvedata"):
            raise ValueError(r["provider"])
    polls = {}
    for r in rows:
        polls.setdefault(r["poll_id"], []).append(r)
    out = {}
    for poll_id, rs in polls.items():
        newest = max(rs, key=lambda r: (r["fetched_at"], r["provider"], r["base"]))
        provider, base, poll_time = newest["provider"], newest["base"], newest["fetched_at"]
        by_key = {}
        for r in rs:
            if (r["provider"], r["base"]) != (provider, base):
                continue
            key = r["currency"] if provider == "twelvedata" else None
            order = (r["fetched_at"], sortable(r["status"]), sortable(r["body"]), sortable(r["currency"]))
            if key not in by_key or order > by_key[key][0]:
                by_key[key] = (order, r)
        out[poll_id] = (provider, base, poll_time, [v[1] for v in by_key.values()])
    return out


def _fail_rank(provider, r):
    if r["status"] is None:
        return 0
    if r["status"] != 200:
        return 1
    body = json_object(r["body"])
    if body is None:
        return 2
    if provider == "twelvedata" and "rate" in body and not is_number(body["rate"]):
        return 3
    return None


def envelopes(tables_dir):
    result = []
    for poll_id, (provider, base, poll_time, answers) in counted_answers(tables_dir).items():
        ranks = [_fail_rank(provider, r) for r in answers]
        if any(k is not None for k in ranks):
            continue
        if provider == "frankfurter":
            r = answers[0]
            body = json_object(r["body"])
            b = as_text(body.get("base"))
            raw = body.get("rates") or {}
            result.append(
                (poll_id, provider, b if b is not None else r["base"], as_text(body.get("date")),
                 {k: number(v) for k, v in raw.items()}, iso(poll_time))
            )
        else:
            rates = {}
            for r in answers:
                body = json_object(r["body"])
                if "rate" in body and r["currency"] is not None:
                    rates[r["currency"]] = number(body["rate"])
            result.append((poll_id, provider, base, iso(poll_time), rates, iso(poll_time)))
    return result


def failed_polls(tables_dir):
    names = ["no_answer", "http_error", "invalid_json", "bad_rate"]
    result = []
    for poll_id, (provider, _base, _t, answers) in counted_answers(tables_dir).items():
        ranks = [k for k in (_fail_rank(provider, r) for r in answers) if k is not None]
        if ranks:
            requests = 1 if provider == "frankfurter" else len({r["currency"] for r in answers if r["currency"] is not None})
            result.append((poll_id, provider, names[min(ranks)], requests))
    return result


def pair_rejects(tables_dir):
    rows, cols = table(tables_dir, "landed_responses")
    result = []
    for row in set(rows):
        r = dict(zip(cols, row))
        if r["provider"] != "twelvedata" or r["status"] != 200:
            continue
        body = json_object(r["body"])
        if body is None or "rate" in body:
            continue
        code = body.get("code")
        code = code if isinstance(code, int) and not isinstance(code, bool) else None
        message = body.get("message")
        message = message if isinstance(message, str) else None
        result.append((r["poll_id"], r["base"], r["currency"], utc(r["fetched_at"]), code, message))
    return result


# ---------------------------------------------------------------- envelope files


def parse_time(text):
    if not isinstance(text, str):
        return None
    try:
        ts = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if ts.tzinfo is None:
        return ts
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def envelope_rows(tables_dir):
    rows, cols = table(tables_dir, "quote_files")
    result = []
    for row in rows:
        r = dict(zip(cols, row))
        env = json_object(r["content"].strip() if r["content"] else r["content"])
        if env is None:
            continue
        rates = env.get("rates") or {}
        for currency, value in rates.items():
            result.append(
                (r["file_name"], as_text(env.get("base")), currency, number(value), as_text(env.get("date")),
                 parse_time(env.get("ingestion_timestamp")))
            )
    return result


def file_audit(tables_dir):
    rows, cols = table(tables_dir, "quote_files")
    result = []
    for row in rows:
        r = dict(zip(cols, row))
        modified = utc(r["modified_at"])
        env = json_object(r["content"].strip() if r["content"] else r["content"])
        t = parse_time(env.get("ingestion_timestamp")) if env is not None else None
        rates = env.get("rates") if env is not None else None
        if env is None:
            status = "corrupt"
        elif not rates:
            status = "no_rates"
        elif t is None:
            status = "bad_time"
        else:
            status = "ok"
        n = len(rates) if (env is not None and rates) else 0
        nulls = sum(1 for v in rates.values() if number(v) is None) if n else 0
        lag = None
        if t is not None:
            micros = (modified - t) // dt.timedelta(microseconds=1)
            lag = int(micros / 1_000_000)
        result.append((r["file_name"], modified, status, n, nulls, t, lag))
    return result


# ---------------------------------------------------------------- backfill and refresh


def _noon(day):
    if not isinstance(day, str) or not DAY.fullmatch(day):
        return None
    try:
        d = dt.date.fromisoformat(day)
    except ValueError:
        return None
    return dt.datetime(d.year, d.month, d.day, 12, 0, 0)


def range_rows(tables_dir):
    rows, cols = table(tables_dir, "range_responses")
    out = []
    for row in rows:
        r = dict(zip(cols, row))
        if r["status"] != 200:
            continue
        body = json_object(r["body"])
        if body is None:
            continue
        rates = body.get("rates") or {}
        if not all(isinstance(day, dict) and all(is_number(v) for v in day.values()) for day in rates.values()):
            continue
        base = as_text(body.get("base"))
        base = base if base is not None else r["base"]
        for day, quotes in rates.items():
            for currency, v in quotes.items():
                out.append((r["request_id"], base, currency, number(v), day, _noon(day)))
    return out


def backfill_runs(tables_dir):
    rows, cols = table(tables_dir, "range_responses")
    requests = {r[0]: dict(zip(cols, r)) for r in rows}
    per_run = {k: [] for k in requests}
    for request_id, base, currency, rate, day, t in range_rows(tables_dir):
        q = requests[request_id]
        if base != q["base"] or currency not in q["targets"].split(","):
            continue
        try:
            d = dt.date.fromisoformat(day)
        except ValueError:
            continue
        if dt.date.fromisoformat(q["start_date"]) <= d <= dt.date.fromisoformat(q["end_date"]):
            per_run[request_id].append((base, currency, rate, day, t))
    return requests, per_run


def backfill_summary(tables_dir):
    requests, per_run = backfill_runs(tables_dir)
    out = []
    for request_id, q in requests.items():
        rows = per_run[request_id]
        days = (dt.date.fromisoformat(q["end_date"]) - dt.date.fromisoformat(q["start_date"])).days
        out.append((request_id, q["base"], len(rows), len({r[3] for r in rows}), days, days < 3 or days > 90, len(rows) > 0))
    return out


def backfill_result(tables_dir):
    requests, per_run = backfill_runs(tables_dir)
    order = sorted(requests, key=lambda k: (utc(requests[k]["fetched_at"]), k))
    final = []
    for request_id in order:
        if per_run[request_id]:
            final = per_run[request_id]
    return final


def refresh_runs(tables_dir):
    rows, cols = table(tables_dir, "landed_responses")
    runs = []
    for row in set(rows):
        r = dict(zip(cols, row))
        if r["provider"] != "frankfurter" or r["base"] != "USD":
            continue
        t = utc(r["fetched_at"])
        body = json_object(r["body"]) if r["status"] == 200 else None
        out = []
        if body is not None:
            rates = body.get("rates") or {}
            if all(is_number(v) for v in rates.values()):
                base = as_text(body.get("base"))
                for currency, v in rates.items():
                    if currency in ("EUR", "JPY", "IDR"):
                        out.append((base if base is not None else "USD", currency, number(v), as_text(body.get("date")), t))
        key = (t, sortable(r["poll_id"]), sortable(r["status"]), sortable(r["body"]))
        runs.append((t.strftime("%Y%m%d_%H%M%S"), key, out))
    return runs


def refresh_rows(tables_dir):
    winners = {}
    for load_id, key, out in refresh_runs(tables_dir):
        if out and (load_id not in winners or key > winners[load_id][0]):
            winners[load_id] = (key, out)
    return [(load_id, *row) for load_id, (_k, out) in winners.items() for row in out]


def refresh_snapshot(tables_dir):
    yielding = [(key, out) for _l, key, out in refresh_runs(tables_dir) if out]
    if not yielding:
        return []
    _key, out = max(yielding, key=lambda x: x[0])
    return [(*row, row[4]) for row in out]

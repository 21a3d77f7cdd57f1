"""Brute-force reference of the sales ingest, record by record in plain Python.

Slow and single-threaded on purpose: it restates the rules directly (json,
re, datetime) so the Spark plans can be checked against it on small tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

FEEDS = ("old", "package", "cloudphone")
PRODUCT = {"old": "Farmbox", "package": "Package", "cloudphone": "Cloudphone"}
RENAMES = {"Số tiền": "Tổng tiền bán", "Tuần": "Tuần ttrong tháng", "Ngày thanh toán": "Ngày mua"}
KEYWORDS = [
    ("channel", ("nguồn khách", "nguon khach", "channel")),
    ("amount", ("tổng tiền bán", "revenue", "số tiền")),
    ("boxes", ("số box", "so box")),
    ("routers", ("số router", "so router")),
    ("sale_date", ("ngày mua", "log_date", "ngày thanh toán")),
    ("week", ("tuần",)),
    ("month", ("tháng", "month")),
    ("order_code", ("mã đơn hàng", "bill id")),
]
TT = r"tik[\s\-_.]?tok|tt|douyin"
IG = r"instagram|insta|ig|reels|reel"
NUM = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
DAY_FIRST = re.compile(r"([0-9]{1,2})[/.\-]([0-9]{1,2})[/.\-]([0-9]{4})(?:\s+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?")
ZONE = ZoneInfo("Asia/Ho_Chi_Minh")
MAX_INSTANT = datetime(2262, 4, 11, 23, 47, 16, 854775, tzinfo=timezone.utc)


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def items(path):
    t = pq.read_table(path).to_pylist()
    out = []
    for p in t:
        if p["status"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        src = body.get("sources")
        if isinstance(src, dict):
            regions = [(k, rank, v) for rank, (k, v) in enumerate(src.items())]
        elif isinstance(src, list):
            regions = [(None, 0, src)]
        else:
            regions = []
        for region, rank, lst in regions:
            if not isinstance(lst, list):
                continue
            for idx, it in enumerate(lst):
                if isinstance(it, dict):
                    out.append((p["feed"], p["payload_no"], region, rank, idx, it))
    return out


def unwrap(item):
    rid = None
    for k in ("record_id", "id"):
        v = item.get(k)
        if v is not None and v != "":
            rid = text(v)
            break
    if "fields" in item:
        f = item["fields"] if isinstance(item["fields"], dict) else {}
    else:
        f = item
    return rid, {k: text(v) for k, v in f.items()}


def records(path):
    recs = []
    for feed, pno, region, rank, idx, it in items(path):
        rid, fields = unwrap(it)
        recs.append({"feed": feed, "payload_no": pno, "region_rank": rank, "item_index": idx,
                     "record_id": rid, "fields": fields})
    return recs


def feed_rank(feed):
    return FEEDS.index(feed) if feed in FEEDS else len(FEEDS)


def pos(r):
    return (feed_rank(r["feed"]), r["payload_no"], r["region_rank"], r["item_index"])


def dedup_feed(recs):
    best = {}
    out = []
    for r in recs:
        if r["record_id"] is None:
            out.append(r)
            continue
        key = (r["feed"], r["record_id"])
        if key not in best or pos(r) < pos(best[key]):
            best[key] = r
    return out + list(best.values())


def aligned(r):
    if r["feed"] != "package":
        return list(r["fields"].items())
    return [(RENAMES.get(k, k), v) for k, v in r["fields"].items()]


def extract(recs):
    first = {}
    for r in sorted(recs, key=pos):
        for i, (k, _) in enumerate(aligned(r)):
            first.setdefault(k, (pos(r), i))
    headers = sorted(first, key=lambda h: first[h])
    out = []
    for r in recs:
        cells = {}
        for k, v in aligned(r):
            cells.setdefault(k, v)
        row = {"feed": r["feed"], "payload_no": r["payload_no"], "region_rank": r["region_rank"],
               "item_index": r["item_index"], "record_id": r["record_id"],
               "product_type": PRODUCT.get(r["feed"], "Unknown")}
        for name, kws in KEYWORDS:
            value = None
            for h in headers:
                if any(k in h.lower() for k in kws):
                    v = cells.get(h)
                    if v is not None and v != "":
                        value = v
                        break
            row[name] = value
        out.append(row)
    return out


def label(raw):
    s = (raw or "").strip()
    if re.match(f"(?:{TT})", s, re.I):
        platform = "tiktok"
    elif re.match(f"(?:{IG})", s, re.I):
        platform = "instagram"
    else:
        m1 = re.search(rf"(?<![^\W])(?:{TT})(?![^\W])", s, re.I)
        m2 = re.search(rf"(?<![^\W])(?:{IG})(?![^\W])", s, re.I)
        if m1 and (not m2 or m1.start() <= m2.start()):
            platform = "tiktok"
        elif m2:
            platform = "instagram"
        else:
            platform = "unknown"
    rest = re.sub(rf"^(?:{TT}|{IG})[\s\-_.:|]*", "", s, count=1, flags=re.I).strip()
    name = rest if rest else s
    name = {"rik": "Quân Võ", "mai": "Mai", "instgaram mai": "Mai"}.get(name.lower(), name)
    if platform == "unknown" and name.lower() == "mai":
        platform = "instagram"
    return raw or "", platform, name


def number(v):
    if v is None:
        return None
    s = v.strip()
    if not NUM.fullmatch(s):
        return None
    x = float(s)
    return x if math.isfinite(x) else None


def sale_date(v):
    if v is None:
        return None
    s = v.strip()
    instant = None
    if NUM.fullmatch(s):
        x = float(s)
        secs = x / 1000 if x > 1e12 else (x if x > 1e9 else None)
        if secs is not None:
            micros = int(secs * 1_000_000) if x <= 1e12 else int(x * 1000)
            epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
            if micros <= 9223372036854775:
                instant = epoch + timedelta(microseconds=micros)
    elif re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        try:
            t = datetime.fromisoformat(s)
            instant = t if t.tzinfo else t.replace(tzinfo=timezone.utc)
        except ValueError:
            instant = None
    else:
        m = DAY_FIRST.fullmatch(s)
        if m:
            d, mo, y, hh, mm, ss = m.groups()
            try:
                instant = datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0), tzinfo=timezone.utc)
            except ValueError:
                instant = None
    if instant is None or instant > MAX_INSTANT:
        return None
    return instant.astimezone(ZONE).date()


def orders(path, run_ts):
    recs = dedup_feed(records(path))
    fields = extract(recs)
    rows = []
    for f in fields:
        raw, platform, name = label(f["channel"])
        a, b, r = number(f["amount"]), number(f["boxes"]), number(f["routers"])
        total = (b or 0.0) + (r or 0.0)
        rows.append(((feed_rank(f["feed"]), f["payload_no"], f["region_rank"], f["item_index"]), (
            f["product_type"], f["record_id"], raw, name, platform, f["week"] or "",
            (f["month"] or "").replace("Tháng ", "T"), sale_date(f["sale_date"]), a or 0.0,
            int(total), 1, run_ts,
        ), (f["order_code"] or "").strip()))
    best = {}
    seen = set()
    out = []
    for p, row, code in sorted(rows):
        if row[1] is not None:
            if row[1] not in best:
                best[row[1]] = row
        elif (row, code) not in seen:
            seen.add((row, code))
            out.append(row)
    return out + list(best.values())


def targets(path):
    """Distinct target records: headers in first-seen order, all cells as text."""
    recs = []
    for _, pno, _, rank, idx, it in items(path):
        if "fields" in it:
            f = it["fields"] if isinstance(it["fields"], dict) else {}
        else:
            f = it
        recs.append(((pno, rank, idx), {k: text(v) for k, v in f.items()}))
    first = {}
    for p, f in sorted(recs, key=lambda r: r[0]):
        for i, k in enumerate(f):
            first.setdefault(k, (p, i))
    headers = sorted(first, key=lambda h: first[h])
    for required in ("month_label", "channel_name", "target_revenue", "target_leads"):
        if required not in headers:
            headers.append(required)
    seen = {}
    for p, f in sorted(recs, key=lambda r: r[0]):
        row = tuple(f.get(h) for h in headers)
        seen.setdefault(row, p)
    return headers, sorted(seen, key=lambda r: seen[r])

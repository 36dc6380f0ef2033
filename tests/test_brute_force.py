"""Jobs compared with plain-Python implementations of the same rules over the real tables."""

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tablero.plans import feeds, state

NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
LOCALE = re.compile(r"^[+-]?\d+(\.\d+)?$")


def rows(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def iso(text):
    if not isinstance(text, str) or not re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def dmy(text):
    m = re.match(r"^(\d{1,2})-(\d{1,2})-(\d{4})$", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return float(v) if isinstance(v, str) and NUM.match(v) else None


def locale(v):
    if v is None:
        return None
    s = v.strip().replace(".", "").replace(",", ".")
    return float(s) if LOCALE.match(s) else None


def load(body, want):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, want) else None


def healthy(d):
    if d["status"] != 200:
        return False
    doc = load(d["body"], (list, dict))
    if d["feed"] == "policy_rate":
        return isinstance(doc, dict) and isinstance(doc.get("refRates"), list) and len(doc["refRates"]) > 0
    if d["source"] == "fallback":
        name = "Valor" if d["feed"] == "country_risk" else "Venta"
        return (
            isinstance(doc, list)
            and len(doc) >= 2
            and all(isinstance(r, list) for r in doc)
            and "Fecha" in doc[0]
            and name in doc[0]
        )
    return isinstance(doc, list) and len(doc) > 0 and all(isinstance(r, dict) for r in doc)


def expected_daily(payloads, feed_names):
    by_feed = defaultdict(list)
    for d in payloads:
        if d["feed"] in feed_names and healthy(d):
            by_feed[(d["panel_id"], d["feed"])].append(d)
    best = {}
    for key, ds in by_feed.items():
        prio = min(d["priority"] for d in ds)
        for d in ds:
            if d["priority"] != prio:
                continue
            doc = json.loads(d["body"])
            recs = []
            if d["source"] == "fallback":
                name = "Valor" if d["feed"] == "country_risk" else "Venta"
                i, j = doc[0].index("Fecha"), doc[0].index(name)
                for r in doc[1:]:
                    f = dmy(r[i] if i < len(r) else None)
                    v = locale(r[j] if j < len(r) else None)
                    if f is not None and v is not None:
                        recs.append((f, v))
            else:
                field = "valor" if d["feed"] == "country_risk" else "venta"
                for r in doc:
                    f = iso(r.get("fecha"))
                    if f is not None:
                        recs.append((f, number(r.get(field))))
            per_date = defaultdict(list)
            for f, v in recs:
                per_date[f].append(v)
            for f, vs in per_date.items():
                nonnull = [v for v in vs if v is not None]
                val = nonnull[-1] if nonnull else None
                rank = (d["fetched_at"], d["payload_id"])
                k = (key[0], key[1], f)
                if k not in best or rank > best[k][0]:
                    best[k] = (rank, val)
    return {k: v for k, (_, v) in best.items()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_market_fx_daily(spark, data_dir, sf):
    path = os.path.join(data_dir, sf)
    exp = expected_daily(rows(path, "feed_payloads"), {"quote_mep", "quote_blue", "quote_ccl"})
    cols = {"quote_mep": "dolar_mep", "quote_blue": "dolar_blue", "quote_ccl": "dolar_ccl"}
    got = feeds.market_fx_daily(spark, path).collect()
    dates = {(p, f) for (p, _, f) in exp}
    assert {(r["panel_id"], r["fecha"]) for r in got} == dates
    for r in got:
        for feed, c in cols.items():
            assert close(r[c], exp.get((r["panel_id"], feed, r["fecha"]))), (r, feed)


def test_country_risk_daily(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    exp = expected_daily(rows(path, "feed_payloads"), {"country_risk"})
    got = {(r["panel_id"], r["fecha"]): r["riesgo_pais"] for r in feeds.country_risk_daily(spark, path).collect()}
    assert set(got) == {(p, f) for (p, _, f) in exp}
    assert all(close(v, exp[(p, "country_risk", f)]) for (p, f), v in got.items())


def test_snapshot_rows(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    snaps = rows(path, "snapshots")
    newest = {}
    for s in snaps:
        doc = load(s["body"], dict)
        if doc is None:
            continue
        k = (s["written_at"], s["snapshot_id"])
        if s["panel_id"] not in newest or k > newest[s["panel_id"]][0]:
            newest[s["panel_id"]] = (k, doc)
    exp = {}
    for panel, (_, doc) in newest.items():
        for src, grain in (("mensual", "month"), ("diario", "day")):
            g = doc.get(src) or {}
            fechas = g.get("fecha")
            if fechas is None:
                continue
            for m, vals in g.items():
                if m == "fecha":
                    continue
                for i, v in enumerate(vals):
                    t = fechas[i] if i < len(fechas) else None
                    if grain == "month":
                        d = iso(t + "-01") if isinstance(t, str) and re.match(r"^\d{4}-\d{2}$", t) else iso(t)
                        key = d.strftime("%Y-%m") if d else None
                    else:
                        d = iso(t)
                        key = d.isoformat() if d else None
                    if key is None:
                        continue
                    val = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
                    exp[(panel, grain, key, m)] = val
    got = {(r["panel_id"], r["grain"], r["period"], r["measure"]): r["value"] for r in state.snapshot_rows(spark, path).collect()}
    assert set(got) == set(exp)
    assert all(close(v, exp[k]) for k, v in got.items())


def choose(files, feed):
    best = {}
    for f in files:
        if f["feed"] != feed:
            continue
        low = f["name"].lower()
        if feed == "price_level" and not (low.startswith("seriesreport") and low.endswith(".xlsx")):
            continue
        k = (f["priority"], -f["modified"].timestamp(), f["name"], f["file_id"])
        if f["panel_id"] not in best or k < best[f["panel_id"]][0]:
            best[f["panel_id"]] = (k, f)
    return {p: f for p, (_, f) in best.items()}


def sheet(content):
    from tablero.sources.workbooks import WorkbookError, read_first_sheet

    try:
        return list(read_first_sheet(content))
    except WorkbookError:
        return None


def mapped(cells, header_row, rules, feed):
    heads = {}
    for r, c, t, n in cells:
        if r == header_row:
            text = t if t is not None else (str(int(n)) if n == int(n) else str(n))
            label = text.strip().lower()
            for rule in sorted((x for x in rules if x["feed"] == feed), key=lambda x: x["rule_no"]):
                if (rule["match"] == "equals" and label == rule["pattern"]) or (
                    rule["match"] == "contains" and rule["pattern"] in label
                ):
                    heads[c] = rule["target"]
                    break
    kept = {}
    for c in sorted(heads):
        if heads[c] not in kept.values():
            kept[c] = heads[c]
    return kept


def cell_date(t, n):
    if n is not None:
        return dt.date(1899, 12, 30) + dt.timedelta(days=int(math.floor(n)))
    return iso(t.strip()) if t else None


def cell_num(t, n):
    if n is not None:
        return n
    return number(t.strip()) if t else None


def test_fx_bands_and_real_fx_daily(spark, data_dir):
    from tablero.plans import workbooks

    path = os.path.join(data_dir, "sf0.1")
    files = rows(path, "workbooks")
    rules = rows(path, "header_rules")
    for feed, header_row, job in (("fx_bands", 7, workbooks.fx_bands_daily), ("real_fx", 2, workbooks.real_fx_daily)):
        exp = {}
        for panel, f in choose(files, feed).items():
            cells = sheet(f["content"])
            if cells is None:
                continue
            cols = mapped(cells, header_row, rules, feed)
            if feed == "fx_bands" and not {"fecha", "banda_inferior", "banda_superior"} <= set(cols.values()):
                continue
            by_row = defaultdict(dict)
            for r, c, t, n in cells:
                if r > header_row and c in cols:
                    by_row[r][cols[c]] = (t, n)
            for r in sorted(by_row):
                vals = by_row[r]
                d = cell_date(*vals["fecha"]) if "fecha" in vals else None
                if d is None:
                    continue
                measures = {k: cell_num(*v) for k, v in vals.items() if k != "fecha"}
                key = (panel, d)
                if feed == "fx_bands":
                    exp.setdefault(key, measures)
                else:
                    cur = exp.setdefault(key, {})
                    cur.update({k: v for k, v in measures.items() if v is not None})
        got = {(r["panel_id"], r["fecha"]): r.asDict() for r in job(spark, path).collect()}
        assert set(got) == set(exp), feed
        for key, row in got.items():
            for k, v in exp[key].items():
                assert close(row[k], v), (feed, key, k)


def test_page_assembly_status(spark, data_dir):
    from tablero.plans import series

    path = os.path.join(data_dir, "sf0.1")
    pages = rows(path, "series_pages")
    by_series = defaultdict(list)
    for p in pages:
        by_series[(p["panel_id"], p["series_id"])].append(p)
    exp = {}
    for key, ps in by_series.items():
        failed = sum(1 for p in ps if p["status"] != 200)
        used_pages = used_records = 0
        stop, offset = None, 0
        while stop is None:
            here = [p for p in ps if p["offset"] == offset]
            usable = []
            for p in here:
                doc = load(p["body"], dict) if p["status"] == 200 else None
                if doc is not None and isinstance(doc.get("results"), list):
                    usable.append((p["fetched_at"], p))
            if not here:
                stop = "missing"
            elif not usable:
                stop = "failed"
            else:
                doc = json.loads(max(usable, key=lambda x: x[0])[1]["body"])
                first = doc["results"][0] if doc["results"] else {}
                n = len(first.get("detalle") or [])
                if n == 0:
                    stop = "empty"
                else:
                    take = min(n, 15000 - used_records)
                    used_pages += 1
                    used_records += take
                    if n < 3000:
                        stop = "short"
                    elif used_records >= 15000:
                        stop = "cap"
                    offset += 3000
        exp[key] = (used_pages, used_records, stop, failed)
    got = {
        (r["panel_id"], r["series_id"]): (r["pages_used"], r["records_used"], r["stop"], r["failed_rows"])
        for r in series.page_assembly_status(spark, path).collect()
    }
    assert got == exp


def test_policy_rate_monthly(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    daily = {}
    for d in rows(path, "feed_payloads"):
        if d["feed"] != "policy_rate" or not healthy(d):
            continue
        per_date = defaultdict(list)
        for i, r in enumerate(json.loads(d["body"])["refRates"]):
            f = iso(r.get("effectiveDate")) if isinstance(r, dict) else None
            if f is not None:
                per_date[f].append(number(r.get("percentRate")))
        for f, vs in per_date.items():
            nonnull = [v for v in vs if v is not None]
            rank = (d["fetched_at"], d["payload_id"])
            k = (d["panel_id"], f)
            if k not in daily or rank > daily[k][0]:
                daily[k] = (rank, nonnull[-1] if nonnull else None)
    months = defaultdict(list)
    for (p, f), (_, v) in daily.items():
        months[(p, f.strftime("%Y-%m"))].append((f, v))
    exp = {}
    for k, vals in months.items():
        nonnull = sorted((f, v) for f, v in vals if v is not None)
        exp[k] = nonnull[-1][1] if nonnull else None
    got = {(r["panel_id"], r["month"]): r["tasa_fed"] for r in feeds.policy_rate_monthly(spark, path).collect()}
    assert set(got) == set(exp)
    assert all(close(v, exp[k]) for k, v in got.items())


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def test_price_level_monthly(spark, data_dir):
    from tablero.plans import prices

    path = os.path.join(data_dir, "sf0.1")
    stored = {}
    newest = {}
    for s in rows(path, "snapshots"):
        doc = load(s["body"], dict)
        if doc is None:
            continue
        k = (s["written_at"], s["snapshot_id"])
        if s["panel_id"] not in newest or k > newest[s["panel_id"]][0]:
            newest[s["panel_id"]] = (k, doc)
    for panel, (_, doc) in newest.items():
        g = doc.get("mensual") or {}
        fechas, vals = g.get("fecha") or [], g.get("us_cpi") or []
        for t, v in zip(fechas, vals):
            d = iso(t + "-01") if isinstance(t, str) and re.match(r"^\d{4}-\d{2}$", t) else iso(t)
            if d is not None and v is not None and not (isinstance(v, float) and math.isnan(v)):
                stored[(panel, d.strftime("%Y-%m"))] = float(v)
    workbook = {}
    for panel, f in choose(rows(path, "workbooks"), "price_level").items():
        cells = sheet(f["content"])
        if cells is None:
            continue
        header = {c: t for r, c, t, n in cells if r == 12 and t is not None}
        if "Year" not in header.values() or "Jan" not in header.values():
            continue
        year_col = min(c for c, t in header.items() if t == "Year")
        grid = defaultdict(dict)
        for r, c, t, n in cells:
            if r > 12:
                grid[r][c] = (t, n)
        for r in sorted(grid):
            y = cell_num(*grid[r][year_col]) if year_col in grid[r] else None
            if y is None:
                continue
            for c, name in header.items():
                if name in MONTHS and c in grid[r] and grid[r][c][1] is not None:
                    workbook[(panel, f"{int(y):04d}-{MONTHS.index(name) + 1:02d}")] = grid[r][c][1]
    exp = {**stored, **workbook}
    got = {(r["panel_id"], r["month"]): r["us_cpi"] for r in prices.price_level_monthly(spark, path).collect()}
    assert set(got) == set(exp)
    assert all(close(v, exp[k]) for k, v in got.items())


def test_snapshot_history_fold(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    versions = []
    for s in rows(path, "snapshots"):
        doc = load(s["body"], dict)
        if doc is not None:
            versions.append(((s["written_at"], s["snapshot_id"]), s["panel_id"], doc))
    folded = {}
    for (when, sid), panel, doc in sorted(versions, key=lambda v: v[0]):
        cells = {}
        for src, grain in (("mensual", "month"), ("diario", "day")):
            g = doc.get(src) or {}
            fechas = g.get("fecha")
            if fechas is None:
                continue
            for m, vals in g.items():
                if m == "fecha":
                    continue
                for i, v in enumerate(vals):
                    t = fechas[i] if i < len(fechas) else None
                    if grain == "month":
                        d = iso(t + "-01") if isinstance(t, str) and re.match(r"^\d{4}-\d{2}$", t) else iso(t)
                        key = d.strftime("%Y-%m") if d else None
                    else:
                        d = iso(t)
                        key = d.isoformat() if d else None
                    if key is not None:
                        cells[(panel, grain, key, m)] = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
        for k, v in cells.items():
            if v is not None or k not in folded or folded[k][0] is None:
                if v is not None or k not in folded:
                    folded[k] = (v, sid)
                elif folded[k][0] is None:
                    folded[k] = (None, sid)
    got = {
        (r["panel_id"], r["grain"], r["period"], r["measure"]): (r["value"], r["version"])
        for r in state.snapshot_history_fold(spark, path).collect()
    }
    assert set(got) == set(folded)
    assert all(close(v[0], folded[k][0]) and v[1] == folded[k][1] for k, v in got.items())


def assembled(pages):
    """Plain-Python page assembly: ``{(panel, series): [(ord, fecha, value), ...]}``."""
    by_series = defaultdict(list)
    for p in pages:
        by_series[(p["panel_id"], p["series_id"])].append(p)
    out = {}
    for key, ps in by_series.items():
        recs, offset = [], 0
        while True:
            usable = [
                p for p in ps
                if p["offset"] == offset and p["status"] == 200
                and isinstance((load(p["body"], dict) or {}).get("results"), list)
            ]
            if not usable:
                break
            doc = json.loads(max(usable, key=lambda p: p["fetched_at"])["body"])
            detalle = (doc["results"][0] if doc["results"] else {}).get("detalle") or []
            if not detalle:
                break
            for i, r in enumerate(detalle[: 15000 - len(recs)]):
                recs.append((offset + i, iso(r.get("fecha")), number(r.get("valor"))))
            if len(detalle) < 3000 or len(recs) >= 15000:
                break
            offset += 3000
        if recs:
            out[key] = recs
    return out


def test_record_defects_and_wholesale_close(spark, data_dir):
    from tablero.plans import series

    path = os.path.join(data_dir, "sf0.1")
    recs = assembled(rows(path, "series_pages"))
    exp = {}
    for key, rs in recs.items():
        dates = defaultdict(int)
        for _, f, _ in rs:
            if f is not None:
                dates[f] += 1
        valid = [f for _, f, _ in rs if f is not None]
        exp[key] = (
            len(rs),
            sum(1 for _, f, _ in rs if f is None),
            sum(1 for _, _, v in rs if v is None),
            sum(1 for n in dates.values() if n > 1),
            min(valid) if valid else None,
            max(valid) if valid else None,
        )
    got = {
        (r["panel_id"], r["series_id"]): (r["records"], r["bad_dates"], r["null_values"], r["repeated_dates"], r["first_date"], r["last_date"])
        for r in series.series_record_defects(spark, path).collect()
    }
    assert got == exp

    close_exp = {}
    for (panel, sid), rs in recs.items():
        if sid != 7005:
            continue
        per_day = defaultdict(list)
        for o, f, v in rs:
            if f is not None:
                per_day[f].append((o, v))
        for f, vs in per_day.items():
            nonnull = sorted((o, v) for o, v in vs if v is not None)
            close_exp[(panel, f)] = (nonnull[-1][1] if nonnull else None, len(vs))
    got = {(r["panel_id"], r["fecha"]): (r["value"], r["records"]) for r in series.wholesale_fx_daily(spark, path).collect()}
    assert got.keys() == close_exp.keys()
    assert all(close(v[0], close_exp[k][0]) and v[1] == close_exp[k][1] for k, v in got.items())


def test_catalog_daily_and_coverage(spark, data_dir):
    from tablero.plans import series

    path = os.path.join(data_dir, "sf0.1")
    recs = assembled(rows(path, "series_pages"))
    catalog = rows(path, "series_catalog")
    day_names = {c["series_id"]: c["series"] for c in catalog if c["grain"] == "day"}
    month_names = {c["series_id"]: c["series"] for c in catalog if c["grain"] == "month"}
    exp = {}
    for (panel, sid), rs in recs.items():
        if sid not in day_names:
            continue
        per_day = defaultdict(list)
        for o, f, v in rs:
            if f is not None:
                per_day[f].append((o, v))
        for f, vs in per_day.items():
            nonnull = sorted((o, v) for o, v in vs if v is not None)
            exp[(panel, day_names[sid], f)] = nonnull[-1][1] if nonnull else None
    got = {(r["panel_id"], r["series"], r["fecha"]): r["value"] for r in series.catalog_series_daily(spark, path).collect()}
    assert got.keys() == exp.keys()
    assert all(close(v, exp[k]) for k, v in got.items())

    months = defaultdict(dict)
    for (panel, sid), rs in recs.items():
        if sid not in month_names:
            continue
        per_month = defaultdict(list)
        for o, f, v in rs:
            if f is not None:
                per_month[f.strftime("%Y-%m")].append((f, o, v))
        for m, vs in per_month.items():
            nonnull = sorted((f, o, v) for f, o, v in vs if v is not None)
            months[(panel, month_names[sid])][m] = nonnull[-1][2] if nonnull else None
    panels = {p["panel_id"] for p in rows(path, "series_pages")}
    cov = {}
    for panel in panels:
        for name in set(month_names.values()):
            have = sorted(m for m, v in months.get((panel, name), {}).items() if v is not None)
            cov[(panel, name)] = (have[0] if have else None, have[-1] if have else None, len(have))
    got = {(r["panel_id"], r["series"]): (r["first_month"], r["last_month"], r["months"]) for r in series.catalog_coverage(spark, path).collect()}
    assert got == cov


def test_conflicts_and_fallback_texts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    payloads = rows(path, "feed_payloads")
    conflicts = {}
    texts = defaultdict(int)
    for d in payloads:
        if d["status"] != 200 or d["feed"] == "policy_rate":
            continue
        doc = load(d["body"], list)
        if doc is None:
            continue
        if d["source"] == "primary" and all(isinstance(r, dict) for r in doc):
            field = "valor" if d["feed"] == "country_risk" else "venta"
            per_date = defaultdict(list)
            for r in doc:
                f = iso(r.get("fecha"))
                if f is not None:
                    per_date[f].append(number(r.get(field)))
            for f, vs in per_date.items():
                nonnull = [v for v in vs if v is not None]
                if len(vs) >= 2 and len(set(nonnull)) >= 2:
                    conflicts[(d["payload_id"], f)] = (len(vs), len(set(nonnull)), nonnull[-1])
        if d["source"] == "fallback" and doc and all(isinstance(r, list) for r in doc):
            name = "Valor" if d["feed"] == "country_risk" else "Venta"
            if "Fecha" in doc[0] and name in doc[0]:
                j = doc[0].index(name)
                for r in doc[1:]:
                    if j < len(r) and r[j] is not None:
                        texts[r[j]] += 1
    got = {(r["payload_id"], r["fecha"]): (r["records"], r["values"], r["kept"]) for r in feeds.conflicting_quote_dates(spark, path).collect()}
    assert got.keys() == conflicts.keys()
    assert all(v[:2] == conflicts[k][:2] and close(v[2], conflicts[k][2]) for k, v in got.items())
    got = {r["text"]: (r["value"], r["uses"]) for r in feeds.fallback_value_texts(spark, path).collect()}
    assert got.keys() == texts.keys()
    assert all(close(v[0], locale(k)) and v[1] == texts[k] for k, v in got.items())

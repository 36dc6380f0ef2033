import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F

from tablero.plans.feeds import daily_feed_values, source_choice
from tablero.plans.workbooks import BAND_COLUMNS, mapped_sheet
from tablero.sources.pages import assemble_pages, page_status
from tablero.sources.snapshots import parsed_snapshots, snapshot_cells, state_rows
from tablero.sources.workbooks import cells_of, decode_workbooks, status_of

T0 = dt.datetime(2027, 1, 4, 8, 0, 0)
PAGE_SCHEMA = "panel_id string, series_id int, offset bigint, status int, fetched_at timestamp, body string"


def page_body(n, start=0):
    # Made-up series page: n records with consecutive dates.
    recs = [{"fecha": f"2024-01-{(start + i) % 28 + 1:02d}", "valor": float(start + i)} for i in range(n)]
    return json.dumps({"status": 200, "results": [{"idVariable": 1, "detalle": recs}]})


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_assembly_stops_after_short_page(spark):
    rows = [("p", 1, 0, 200, T0, page_body(2)), ("p", 1, 2, 200, T0, page_body(1, 2)), ("p", 1, 4, 200, T0, page_body(2, 3))]
    out = assemble_pages(pages_df(spark, rows), page_size=2, max_records=6)
    assert sorted(r["ord"] for r in out.collect()) == [0, 1, 2]


def test_assembly_stops_before_failed_page_and_retry_wins(spark):
    rows = [
        ("p", 1, 0, 200, T0, page_body(2)),
        ("p", 1, 2, 503, T0, "<html>upstream error</html>"),
        ("p", 1, 4, 200, T0, page_body(2, 4)),
        # A second series whose failed page was retried later with success.
        ("q", 1, 0, 200, T0, page_body(2)),
        ("q", 1, 2, 500, T0, None),
        ("q", 1, 2, 200, T0 + dt.timedelta(hours=1), page_body(2, 2)),
        ("q", 1, 2, 200, T0 + dt.timedelta(hours=1), page_body(2, 2)),
    ]
    out = assemble_pages(pages_df(spark, rows), page_size=2, max_records=6)
    got = {k: sorted(r["ord"] for r in out.collect() if r["panel_id"] == k) for k in ("p", "q")}
    assert got == {"p": [0, 1], "q": [0, 1, 2, 3]}


def test_assembly_caps_records(spark):
    rows = [("p", 1, o, 200, T0, page_body(2, o)) for o in (0, 2, 4, 6)]
    out = assemble_pages(pages_df(spark, rows), page_size=2, max_records=6)
    assert out.count() == 6
    status = page_status(pages_df(spark, rows), page_size=2, max_records=6).first()
    assert (status["pages_used"], status["records_used"], status["stop"]) == (3, 6, "cap")


def test_page_status_reasons(spark):
    rows = [
        ("a", 1, 0, 200, T0, page_body(2)),
        ("b", 1, 0, 200, T0, page_body(2)),
        ("b", 1, 2, 429, T0, "<html>"),
        ("c", 1, 0, 200, T0, page_body(2)),
        ("c", 1, 2, 200, T0, json.dumps({"results": []})),
        ("d", 1, 0, 200, T0, page_body(1)),
    ]
    got = {r["panel_id"]: (r["stop"], r["failed_rows"]) for r in page_status(pages_df(spark, rows), page_size=2).collect()}
    assert got == {"a": ("missing", 0), "b": ("failed", 1), "c": ("empty", 0), "d": ("short", 0)}


PAYLOAD_SCHEMA = "payload_id bigint, panel_id string, feed string, source string, priority int, status int, fetched_at timestamp, body string"


def test_failover_never_mixes_sources(spark):
    # Made-up quote deliveries: a broken primary, a fallback, and a panel whose primary is fine.
    primary = json.dumps([{"fecha": "2024-01-31", "venta": 1200.5}, {"fecha": "2024-02-01", "venta": None}])
    fallback = json.dumps([["Fecha", "Compra", "Venta"], ["31-01-2024", "1.195,00", "1.300,50"], ["01-02-2024", "x", "s/d"]])
    rows = [
        (1, "a", "quote_mep", "primary", 1, 200, T0, "[]"),
        (2, "a", "quote_mep", "fallback", 2, 200, T0, fallback),
        (3, "b", "quote_mep", "primary", 1, 200, T0, primary),
        (4, "b", "quote_mep", "fallback", 2, 200, T0, fallback),
        (5, "c", "quote_mep", "primary", 1, None, T0, None),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    choice = {r["panel_id"]: (r["used"], r["deliveries"]) for r in source_choice(payloads).collect()}
    assert choice == {"a": ("fallback", 1), "b": ("primary", 1), "c": ("none", 0)}
    daily = {(r["panel_id"], r["fecha"]): r["dolar_mep"] for r in daily_feed_values(payloads, ("quote_mep",)).collect()}
    assert daily == {
        ("a", dt.date(2024, 1, 31)): 1300.5,
        ("b", dt.date(2024, 1, 31)): 1200.5,
        ("b", dt.date(2024, 2, 1)): None,
    }


def test_latest_delivery_wins_per_date(spark):
    first = json.dumps([{"fecha": "2024-01-31", "venta": 10.0}, {"fecha": "2024-01-31", "venta": 11.0}])
    later = json.dumps([{"fecha": "2024-01-31", "venta": None}])
    rows = [
        (1, "a", "quote_blue", "primary", 1, 200, T0, first),
        (2, "a", "quote_blue", "primary", 1, 200, T0 + dt.timedelta(hours=2), later),
        (3, "z", "quote_blue", "primary", 1, 200, T0, first),
    ]
    out = {r["panel_id"]: r["dolar_blue"] for r in daily_feed_values(spark.createDataFrame(rows, PAYLOAD_SCHEMA), ("quote_blue",)).collect()}
    assert out == {"a": None, "z": 11.0}


def make_xlsx(rows, shared=False):
    """A minimal workbook: ``rows`` maps sheet row numbers to lists of cell values."""
    strings = []

    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{r}">' + "".join(cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(vals) if v is not None) + "</row>"
        for r, vals in rows.items()
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_workbook_round_trip_and_unreadable(spark):
    good = make_xlsx({1: ["Title"], 2: ["Fecha ", "ITCRM", None, "ITCRB Japón"], 3: [45292, 101.5, None, "#N/A"]}, shared=True)
    files = spark.createDataFrame(
        [(1, "p", "real_fx", bytearray(good)), (2, "p", "real_fx", bytearray(b"<html>not a workbook</html>")), (3, "p", "real_fx", bytearray(good[:50]))],
        "file_id bigint, panel_id string, feed string, content binary",
    )
    decoded = decode_workbooks(files)
    cells = {(r["row"], r["col"]): (r["text"], r["number"]) for r in cells_of(decoded).where("file_id = 1").collect()}
    assert cells == {
        (1, 1): ("Title", None),
        (2, 1): ("Fecha ", None),
        (2, 2): ("ITCRM", None),
        (2, 4): ("ITCRB Japón", None),
        (3, 1): (None, 45292.0),
        (3, 2): (None, 101.5),
        (3, 4): ("#N/A", None),
    }
    readable = {r["file_id"]: r["readable"] for r in status_of(decoded).collect()}
    assert readable == {1: True, 2: False, 3: False}


def test_sheets_are_mapped_by_row_with_one_window(spark):
    # Made-up band files; the second lacks the upper band.
    whole = make_xlsx({7: ["Fecha", "Inferior", "Superior", "Superior 2"], 8: [45292, 1.5, "2.5", 9], 9: [None, 3]})
    files = spark.createDataFrame(
        [(1, "p", bytearray(whole)), (2, "q", bytearray(make_xlsx({7: ["Fecha", "Inferior"], 8: [45292, 1.5]}))), (3, "r", bytearray(b"damaged"))],
        "file_id bigint, panel_id string, content binary",
    )
    rules = [(i, "fx_bands", "contains", p, t) for i, (p, t) in enumerate([("fecha", "fecha"), ("inf", BAND_COLUMNS[0]), ("sup", BAND_COLUMNS[1])])]
    rules = spark.createDataFrame(rules, "rule_no int, feed string, match string, pattern string, target string")
    sheet = mapped_sheet(files, rules, "fx_bands", BAND_COLUMNS)
    got = {(r["file_id"], r["row"]): (r["fecha"], r["banda_inferior"], r["banda_superior"]) for r in sheet.collect()}
    assert got == {(1, 8): (dt.date(2024, 1, 1), 1.5, 2.5), (1, 9): (None, 3.0, None)}
    assert sheet._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


SNAP_SCHEMA = "snapshot_id bigint, panel_id string, written_at timestamp, body string"


def test_snapshot_state_skips_corrupt_newest_and_reads_nan(spark):
    # Made-up stored states; the newest is truncated and must be ignored.
    old = '{"mensual": {"fecha": ["2024-01", "2019-13", "2024-02", "2024-02"], "m2": [1.5, 9.9, NaN, 4.0]}, "diario": {}}'
    rows = [(1, "p", T0, old), (2, "p", T0 + dt.timedelta(days=1), '{"mensual": {"fecha": ["20')]
    snaps = spark.createDataFrame(rows, SNAP_SCHEMA)
    state = {(r["period"], r["measure"]): r["value"] for r in state_rows(snaps).collect()}
    assert state == {("2024-01", "m2"): 1.5, ("2024-02", "m2"): 4.0}
    cells = snapshot_cells(parsed_snapshots(snaps)).where("snapshot_id = 1")
    assert sorted(r["period"] for r in cells.collect()) == ["2024-01", "2024-02", "2024-02"]
    assert cells.where(F.col("value").isNull()).count() == 1

import os

import pytest

from tablero.plans import workbooks
from tablero.plans.folders import listed_workbooks, workbooks_in
from tablero.sources import workbooks as reader
from tablero.tables import Landing


def save(root, panel_id, feed, name, content, modified):
    path = os.path.join(root, panel_id, feed, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(content)
    os.utime(path, (modified, modified))
    return path


def test_folder_gives_what_the_table_gives(spark, sf001, scratch):
    roots = {1: f"{scratch}/downloads", 2: f"{scratch}/repository"}
    for f in spark.read.parquet(f"{sf001}/workbooks.parquet").where("panel_id is not null and name is not null").collect():
        save(roots[min(f["priority"], 2)], f["panel_id"], f["feed"], f["name"], f["content"], f["modified"].timestamp())
    files = workbooks_in(spark, [roots[1], f"{scratch}/missing", roots[2]])
    table = Landing(spark, sf001).workbooks
    assert files.columns == [c for c in table.columns if c in files.columns]
    landing = Landing(spark, sf001, tables={"workbooks": files})
    found = 0
    for job in (workbooks.real_fx_daily, workbooks.fx_bands_daily, workbooks.cpi_matrix_rows):
        expected = sorted(map(tuple, job(spark, sf001).collect()), key=str)
        assert sorted(map(tuple, job(spark, landing).collect()), key=str) == expected
        found += len(expected)
    assert found > 0


def test_choice_by_folder_name_and_time_opens_no_other_file(spark, scratch):
    first, second = f"{scratch}/a [1]", f"{scratch}/b"
    save(first, "p", "price_level", "other.xlsx", b"no report", 900)
    save(first, "p", "price_level", "SeriesReport-1.xlsx", b"old", 100)
    lost = save(first, "p", "price_level", "SeriesReport-2.xlsx", b"older", 50)
    save(first, "p", "price_level", "seriesreport [ñ] (3) 50%.XLSX", b"new", 200)
    save(second, "p", "price_level", "SeriesReport-9.xlsx", b"newest, but in the second folder", 999)
    save(second, "q", "real_fx", "x.xlsx", b"only one", 1)
    save(second, "q", "real_fx/deeper", "y.xlsx", b"misplaced", 2)
    save(second, "q", "real_fx", "notes.txt", b"no workbook", 3)
    assert listed_workbooks(spark, [first, second]).count() == 6
    plan = listed_workbooks(spark, [first, second])._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan
    files = workbooks_in(spark, [first, second])
    os.remove(lost)
    assert {(r["panel_id"], r["priority"], bytes(r["content"])) for r in files.collect()} == {("p", 1, b"new"), ("q", 2, b"only one")}
    assert workbooks_in(spark, [f"{scratch}/missing"]).count() == 0


@pytest.mark.parametrize("held", [1, 7, 10**6])
def test_large_sheets_are_read_in_parts(sf001, spark, monkeypatch, held):
    content = spark.read.parquet(f"{sf001}/workbooks.parquet").where("feed = 'real_fx'").sort("file_id").first()["content"]
    expected = list(reader._read_cells(content))
    monkeypatch.setattr(reader, "HELD_CELLS", held)
    assert len(expected) > 7 and list(reader.read_first_sheet(content)) == expected
    with pytest.raises(reader.WorkbookError):
        reader.read_first_sheet(content[: len(content) // 2])

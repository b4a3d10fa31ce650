"""Column contracts, the intake of extracts and the master's history, against plain Python.

All file contents are made up for the tests.
"""

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pytest
from feedwatch.operators.master_history import instrument_master_history
from feedwatch.plans import extract_intake
from feedwatch.plans.versions import current_version
from feedwatch.sources.contracts import scan_with_contract
from feedwatch.sources.tables import read_table

MASTER = "instrument_id,instrument_type,instrument_name,currency"
FILES = {
    "a/instrument_master_2025-01-01-00-00-00.csv": f'{MASTER}\n1,2,Alpha,EUR\n2,3," two\nlines ",USD\n3,7,,n/a\n,2,no id,EUR\n',
    "b/instrument_master_2025-01-02-00-00-00.csv": f"{MASTER},more\r\n1,2,alpha,EUR,x\r\n1,2,Alpha,EUR,y\r\n3,7,NA,,z\r\n",
    "a/instrument_master_2025-01-02-00-00-00.csv": f"{MASTER}\n1,9,other,EUR\n",
    "a/instrument_master_2025-01-03-00-00-00.csv": f"{MASTER}\n1,9,late,EUR\n2, 3 ,\" two\nlines \",USD\n",
    "a/instrument_master_2025-01-04-00-00-00.csv": "instrument_type,instrument_id,instrument_name,currency\n1,2,swapped,EUR\n",
    "a/instrument_master_2025-01-05-00-00-00.csv": "instrument_id,instrument_type,instrument_name\n1,2,short\n",
    "a/instrument_master_2025-01-06-00-00-00.csv": f"{MASTER}\n1,two,wrong,EUR\n",
    "a/instrument_master_2025-01-07-00-00-00.csv": "",
    "a/instrument_master_2025-01-08-00-00-00.csv": MASTER,
    "a/instrument_master_2025-13-08-00-00-00.csv": f"{MASTER}\n1,1,no such month,EUR\n",
    "a/instrument_master_latest.csv": f"{MASTER}\n1,1,no stamp,EUR\n",
    "a/instrument_master_2025-01-01-00-00-00.txt": f"{MASTER}\n1,1,text,EUR\n",
    "a/ops_metrics_x.csv": "A,B,C,D,E\n1,2.5,x,TRUE,2025-01-01 10:00:00\n,NaN,,false,n/a\n",
    "a/ops_metrics_y.csv": "A,B,C,D,E\n1,2.5,x,yes,2025-01-01 10:00:00\n",
    "a/ops_metrics_z.csv": "A,B,C,D,E\n1,2.5,x,true, 2025-01-01 10:00:00\n",
    "a/country_ref_1.csv": "country_id,country\n1\n2,Two\n",
    "a/other_1.csv": "country_id,country\n1,One\n",
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame([(f"/x/{p}", c) for p, c in FILES.items()], "file_path string, content string")


def test_rejected_files_have_a_reason(files):
    rows, rejected = scan_with_contract(files)
    assert {r.file_path[-23:-13]: r.reason for r in rejected.collect()} == {
        "2025-01-04": "wrong order", "2025-01-05": "missing column", "2025-01-06": "wrong type", "2025-01-07": "no header"
    }
    found = {(r.file_path[3:4], r.record_no, *r[2:]) for r in rows.where("file_path like '%2025-01-02%' or file_path like '%2025-01-01%'").collect()}
    assert ("a", 2, 2, 3, " two\nlines ", "USD") in found and ("a", 3, 3, 7, None, None) in found and ("b", 3, 3, 7, None, None) in found


def test_master_history_of_small_extracts(files):
    at = lambda day: datetime(2025, 1, day)
    found = instrument_master_history(files).orderBy("instrument_id", "valid_from").collect()
    assert [tuple(r) for r in found] == [
        (1, at(1), at(3), 2, "Alpha", "EUR"),
        (1, at(3), None, 9, "late", "EUR"),
        (2, at(1), None, 3, " two\nlines ", "USD"),
        (3, at(1), None, 7, None, None),
    ]


@pytest.mark.parametrize("source", ["sf001", "odd_dir"])
def test_master_history_equals_brute_force(spark, request, source):
    extracts = read_table(spark, request.getfixturevalue(source), "extract_files")
    states = {}
    for path, content in sorted((r.file_path, r.content) for r in extracts.select("file_path", "content").collect()):
        stamp = re.search(r"(?:^|/)instrument_master_(\d{4}(?:-\d\d){5})\.csv$", path)
        records = [r or [""] for r in csv.reader(io.StringIO(content, newline=""))]
        if not stamp or not records or records[0][:4] != MASTER.split(","):
            continue
        rows = [[None if v in ("", "NA", "n/a") else v for v in (r + [""] * 4)[:4]] for r in records[1:]]
        if any(v is not None and not re.fullmatch(r"\s*[-+]?\d+\s*", v) for r in rows for v in r[:2]):
            continue
        for i, kind, *text in rows:
            if i is not None:
                states.setdefault(int(i), {})[datetime.strptime(stamp[1], "%Y-%m-%d-%H-%M-%S")] = (kind and int(kind), *text)
    want = Counter()
    for i, by_stamp in states.items():
        starts = []
        for stamp in sorted(by_stamp):
            if not starts or by_stamp[starts[-1]] != by_stamp[stamp]:
                starts.append(stamp)
        want.update((i, a, b, *by_stamp[a]) for a, b in zip(starts, [*starts[1:], None]))
    assert want and Counter(map(tuple, instrument_master_history(extracts).collect())) == want


def test_extracts_are_taken_in_once(spark, files, tmp_dir, monkeypatch):
    path = f"{tmp_dir}/intake"
    some = files.where("file_path like '%2025-01-0%' or file_path like '%ops%'")
    with monkeypatch.context() as stopped:  # a run that stops before its commit leaves no trace
        stopped.setattr(extract_intake, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            extract_intake.take_in(some, path)
    assert extract_intake.read_ledger(spark, path).count() == 0
    first = extract_intake.take_in(some, path)
    assert extract_intake.take_in(some, path) == first == current_version(spark, path)[0]
    extract_intake.take_in(files, path)
    found = {r.file_path[3:]: (r.table_name, r.reason, r.n_records) for r in extract_intake.read_ledger(spark, path).collect()}
    assert len(found) == extract_intake.read_ledger(spark, path).count() == len(FILES) - 2
    assert found["a/ops_metrics_x.csv"] == ("ops_metrics_", None, 2) and found["a/country_ref_1.csv"] == ("country_ref_", None, 2)
    assert found["a/ops_metrics_y.csv"] == found["a/ops_metrics_z.csv"] == ("ops_metrics_", "wrong_type", 0)
    reasons = [found[f"a/instrument_master_2025-01-0{d}-00-00-00.csv"][1] for d in range(3, 9)]
    assert reasons == [None, "wrong_order", "missing_column", "wrong_type", "no_header", None]
    metrics = extract_intake.read_loaded(spark, path, "ops_metrics_").orderBy("record_no").collect()
    assert [tuple(r)[1:6] for r in metrics][0] == (1, 1, 2.5, "x", True) and metrics[0].E == datetime(2025, 1, 1, 10) and metrics[1].C is None
    loaded = {t: extract_intake.read_loaded(spark, path, t).count() for t in extract_intake.CONTRACTS}
    assert loaded == {t: sum(n for name, _, n in found.values() if name == t) for t in loaded}

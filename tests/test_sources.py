"""Raw CSV reading and object listings on files written here."""

from __future__ import annotations

import os

from cardwash.operators.quality import cast_to_schema
from cardwash.sources.raw import read_raw_csv

HEADER = "tranaction_id,tx_datetime,customer_id,terminal_id,tx_amount,tx_time_seconds,tx_time_days,tx_fraud,tx_fraud_scenario\n"


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(lines))


def test_raw_csv_reads_text_with_keys(spark, tmp_path):
    # Made-up raw files for the test, with a stray header line and dirty cells.
    root = str(tmp_path / "bucket")
    _write(os.path.join(root, "raw", "2023-06-01_b000.csv"), [
        "1,2023-06-01 10:00:00,007,17,12.5,0,0,0,0\n",
        HEADER,
        '2,"2023-06-01 24:00:00", 1000042,Err,"1,5",5,0,1,3\n',
    ])
    _write(os.path.join(root, "raw", "2023-6-30_resend_b000.csv"), ["3,2023-06-30 10:00:00,5,0,NaN,,,0,0\n"])
    df = read_raw_csv(spark, os.path.join(root, "raw"), root=root)
    rows = sorted(df.collect(), key=lambda r: (r.source_file, str(r.transaction_id)))
    assert {r.source_file for r in rows} == {"raw/2023-06-01_b000.csv", "raw/2023-6-30_resend_b000.csv"}
    assert len(rows) == 4
    assert all(isinstance(v, (str, type(None))) for r in rows for v in r)
    header_rows = [r for r in rows if r.tx_datetime == "tx_datetime"]
    assert len(header_rows) == 1
    typed = {r.transaction_id: r for r in cast_to_schema(df).collect() if r.transaction_id is not None}
    assert typed[1].customer_id == 7 and typed[2].customer_id == 1000042 and typed[2].terminal_id is None
    assert typed[2].tx_amount is None and typed[3].tx_amount is None and typed[3].tx_time_seconds is None


def test_empty_file_list_reads_nothing(spark):
    assert read_raw_csv(spark, []).count() == 0

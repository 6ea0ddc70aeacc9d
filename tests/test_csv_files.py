"""Reading headed trip CSV files: layout check, refused files, union-all semantics and empty fields.

The files are made up for the test.
"""

from __future__ import annotations

from tests.tables import SWAPPED_HEADER
from tripscope.config import STANDARD_HEADER
from tripscope.sources.csv_files import read_trip_csv

GOOD_LINE = '1,2016-01-04 08:10:00,2016-01-04 08:30:00, 1,2.50,-73.99,40.73,1,N,-74.013961,40.714672,1,9.50,0,0.5,0,0,0.3,"x,""y"""'
EMPTY_FIELDS = '2,2016-01-05 09:00:00,2016-01-05 09:10:00,,1.00,-73.99,40.73,1,N,-74.013961,"",1,9.50,0,0.5,0,0,0.3,10.3'


def test_reads_valid_files_and_names_refused_ones(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text(f"{STANDARD_HEADER}\n{GOOD_LINE}\n{GOOD_LINE}\n{EMPTY_FIELDS}\n")
    again = tmp_path / "again.csv"
    again.write_text(f"{STANDARD_HEADER}\r\n{GOOD_LINE}\n")
    swapped = tmp_path / "swapped.csv"
    swapped.write_text(f"{SWAPPED_HEADER}\n{GOOD_LINE}\n")
    header_only = tmp_path / "empty.csv"
    header_only.write_text(f"{STANDARD_HEADER}\n")
    lines, refused = read_trip_csv(spark, [str(good), str(again), str(swapped), str(header_only)])
    rows = lines.collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r["total_amount"] == 'x,"y"') == 3
    odd = [r for r in rows if r["VendorID"] == "2"][0]
    assert odd["passenger_count"] is None
    assert odd["dropoff_latitude"] == ""
    assert [r for r in rows if r["VendorID"] == "1"][0]["passenger_count"] == " 1"
    named = [(r["path"].rsplit("/", 1)[-1], r["header"]) for r in refused.collect()]
    assert named == [("swapped.csv", SWAPPED_HEADER)]

"""CSV files of uploaded series, as spreadsheets and scripts write them."""

import os
import tempfile

import pytest

from tidecast.plans.data_jobs import load_series_files
from tidecast.sources import uploads

HEADER = "upload_id,series_name,DATE,Value\n"


def _folder(*files):
    folder = tempfile.mkdtemp(prefix="tidecast-uploads-")
    for k, text in enumerate(files):
        with open(os.path.join(folder, f"{k}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_fields_survive_as_typed(spark):
    # made-up fields with everything that a comma-separated file can hold
    folder = _folder(HEADER + '1,"a, ""b""\nc",2020-01-04, 5 \n2,"",2020-01-04,\n3,,01/11/2020,""\n4, é\\,2020-01-04,"\\"\n',
                     HEADER + '5,"upload_id,series_name,DATE,Value",2020-01-04,1\n6,"x\r\ny",,2\n', HEADER)
    rows = {r["upload_id"]: tuple(r)[1:] for r in uploads.file_uploads(spark, folder).collect()}
    assert rows == {1: ('a, "b"\nc', "2020-01-04", " 5 "), 2: ("", "2020-01-04", None), 3: ("", "01/11/2020", ""),
                    4: (" é\\", "2020-01-04", "\\"), 5: ("upload_id,series_name,DATE,Value", "2020-01-04", "1"),
                    6: ("x\r\ny", None, "2")}


def test_the_latest_upload_of_a_time_wins(spark):
    folder = _folder(HEADER + "7,s,2020-01-04,2.5\n3,s,01/04/2020,9\n", HEADER + "1,s,2020-01-05,-\n9,s,2020-02-30,1\n")
    rows = sorted((str(r["ts"]), r["y"], r["upload_id"]) for r in load_series_files(spark, folder).collect())
    assert rows == [("2020-01-04 00:00:00", 2.5, 7), ("2020-01-05 00:00:00", None, 1)]


def test_another_header_is_refused(spark):
    with pytest.raises(Exception, match="(?i)header"):
        uploads.file_uploads(spark, _folder("id,name,DATE,Value\n1,a,2020-01-04,1\n")).collect()

"""Archive cleaning, splitting and the all-or-nothing load, on small made-up rows."""

import datetime as dt
import os

import pytest
from vitrine.sources.files import ARCHIVE_SCHEMAS, read_archive


def frame(spark, name, rows):
    return spark.createDataFrame(rows, ARCHIVE_SCHEMAS[name])


def test_csv_with_a_non_numeric_id_fails(spark, tmp_path):
    # A made-up export with a corrupted id.
    path = os.path.join(tmp_path, "users.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("user_id,birth_date,gender\n1,1/1/90,male\nx7,1/1/90,male\n")
    with pytest.raises(Exception):
        read_archive(spark, path, "user_archive").collect()

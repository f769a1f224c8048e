"""Delivered files: made-up CSV fields with quotes, commas and line breaks survive a round trip."""

from __future__ import annotations

import pandas as pd

from marketlens.plans import ingest
from marketlens.session import new_work_dir
from marketlens.sources import files

FIELDS = ['Ann "Bo" Lee, Jr', "two\nlines", "a\\b", "plain", '"', None]
SCHEMA = "id long, name string"


def test_written_csv_reads_back(spark):
    path = files.write_csv(spark.createDataFrame(list(enumerate(FIELDS)), SCHEMA), new_work_dir(spark, "csv"))
    got = files.read_csv(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert sorted((r.id, r.name) for r in got.collect()) == list(enumerate(FIELDS))


def test_csv_of_another_writer_loads(spark, tmp_path):
    pd.DataFrame({"id": range(len(FIELDS)), "name": FIELDS}).to_csv(tmp_path / "a.csv", index=False)
    got = files.read_csv(spark, str(tmp_path), spark.createDataFrame([], SCHEMA).schema)
    assert sorted((r.id, r.name) for r in got.collect()) == list(enumerate(FIELDS))


def test_files_of_a_folder_keep_every_character(spark, tmp_path):
    texts = {"1.txt": "\ufeffmark", "2.txt": "a\r\nb\r\n\r\n", "3.txt": "", "a b%20.txt": "  né 漢字 🙂 \n", "4.txt": "x\n" * 200_000, "5.txt": "", "6": "no end"}
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    out = ingest.document_folder_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted((r.file_name, r.text, r.bytes) for r in out.collect()) == sorted((n, t, len(t.encode())) for n, t in texts.items())


def test_csv_is_written_in_files_of_bounded_length(spark, tmp_path):
    folder = files.write_csv(spark.range(10).coalesce(1), str(tmp_path / "ids"), rows_per_file=4)
    assert len(list((tmp_path / "ids").glob("*.csv"))) == 3
    assert sorted(r.id for r in files.read_csv(spark, folder, spark.range(1).schema).collect()) == list(range(10))

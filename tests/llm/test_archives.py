"""Web archives: pages come back whole, packages are read as other tools write them."""

from __future__ import annotations

import hashlib
import zipfile

import pytest
from pyarrow import fs

from readmitkit.llm import archives


def test_pages_round_trip(spark, tmp_path):
    same = "<p>" + "x" * 200
    rows = [(5, None, same), (3, "http://a.example/ü?q=1 2", same), (9, "http://b.example", same), (1, "u", None),
            (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "a\r\nb", "é\r\n\r\n" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    packages = archives.write_archives(pages, str(tmp_path / "out"), package_bytes=300)
    got = {r["page_id"]: r for r in archives.read_archives(packages).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        again = html == same and page != 3
        assert (got[page]["record_type"], got[page]["refers_to"]) == (("revisit", 3) if again else ("response", None))
    assert archives.read_archives(archives.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_pages_without_an_id_are_archived(spark, tmp_path):
    same = "<p>" + "x" * 200
    pages = spark.createDataFrame([(None, None, same), (None, "u", same), (3, "u", same), (4, "u", same), (None, "u", None)],
                                  "page_id long, url string, html string")
    got = archives.read_archives(archives.write_archives(pages, str(tmp_path / "out"))).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in got) == [
        (0, 0, "response", 0), (0, 203, "response", 0), (0, 203, "response", 0), (3, 203, "response", 0),
        (4, 203, "revisit", 3)]


def test_directory_of_many_members_needs_zip64(tmp_path):
    path = str(tmp_path / "many.zip")
    with zipfile.ZipFile(path, "w") as package:
        for i in range(66_000):
            package.writestr(f"m{i}", str(i))
    with fs.LocalFileSystem().open_input_file(path) as file:
        package = archives.Package(file)
        assert len(package.members) == 66_000
        assert package.read(*package.stored("m65999")) == b"65999"


def test_other_files_are_refused(tmp_path):
    (tmp_path / "x").write_bytes(b"no archive")
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "x")) as file, pytest.raises(ValueError, match="ZIP"):
        archives.Package(file)

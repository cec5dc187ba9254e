"""WARC archives: a round trip, and recovery of records from deliberately damaged archives."""

from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path

import pytest

from tripdq.llm import warc
from tripdq.llm.warc import gzip_member, read_warc, record, salvage, write_warc

DATE = "2024-05-01T00:00:00Z"


def pages():
    long = lambda word: word * 60
    rows = [(i, f"https://a.example/{i}", f"<p>{i}</p>" + long("é")) for i in range(30)]
    rows += [(100 + i, "https://b.example/", long("same")) for i in range(40)] + [(90, None, long("same"))]
    rows += [(200, "u", "short"), (201, "u", "short"), (202, "u", None), (203, "new\r\nline ü", ""), (204, "u", "x" * 99), (205, "u", "x" * 99), (206, "u", "y" * 100), (207, "u", "y" * 100)]
    return rows + [(300, "u", long("twice")), (300, "u", long("twice")), (None, "u", long("twice")), (None, "u", long("none")), (None, "u", long("none"))]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000)
    rows, path = pages(), str(tmp_path / "archives")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    first = {}
    for key, _, html in rows:
        if key is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, key), key)
    want = []
    for key, _, html in rows:
        data, refers_to = (html or "").encode(), first.get(html)
        refers_to = None if refers_to == key else refers_to
        want.append((key, len(data), sha256(data).hexdigest(), "response" if refers_to is None else "revisit", refers_to, None if refers_to is not None else data))
    number = lambda urn: int(urn[13:-1]) if urn and urn[13:-1] else None
    got = [(number(r["record_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], number(r["refers_to"]), r["payload"] if r["payload"] is None else bytes(r["payload"]))
           for r in read_warc(spark, path).collect() if r["problem"] is None]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert read_warc(spark, path).filter("problem IS NOT NULL").count() == 0
    files = list(Path(path).glob("part-*"))
    assert len(files) > 3 and sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files) == len(rows)


def made(n, packed=True):
    """Records made up for the tests below."""
    bodies = [f"payload {i} ".encode() * 40 for i in range(n)]
    records = [record(i, None, "u", b, sha256(b).hexdigest(), DATE) for i, b in enumerate(bodies)]
    return [gzip_member(r) for r in records] if packed else records


def read(data):
    """Ids of the records found, and (start, length) of the gaps."""
    rows = list(salvage(data))
    return [int(r["record_id"][13:-1]) for r in rows if not r.get("problem")], [(r["start"], r["length"]) for r in rows if r.get("problem")]


@pytest.mark.parametrize("packed", [True, False])
def test_later_records_are_recovered(packed):
    records = made(6, packed)
    ends = [sum(map(len, records[:i])) for i in range(7)]
    data = b"".join(records)
    assert read(data) == ([0, 1, 2, 3, 4, 5], [])
    # A byte of the third record's payload changes.
    spot = ends[2] + len(records[2]) - 30
    changed = data[:spot] + bytes([data[spot] ^ 1]) + data[spot + 1 :]
    assert read(changed) == ([0, 1, 3, 4, 5], [(ends[2], len(records[2]))])
    # The end of the second record and most of the third are missing, then the archive's end.
    assert read(data[: ends[2] - 30] + data[ends[3] - 40 :]) == ([0, 3, 4, 5], [(ends[1], len(records[1]) + 10)])
    assert read(data[: ends[5] + 40]) == ([0, 1, 2, 3, 4], [(ends[5], 40)])
    assert read(b"junk" + data) == ([0, 1, 2, 3, 4, 5], [(0, 4)])
    assert read(b"only junk") == ([], [(0, 9)]) and read(b"") == ([], [])


def test_mixed_archives_and_members_with_many_records():
    plain, packed = made(3, packed=False), made(3)
    assert read(packed[0] + plain[1] + gzip_member(b"") + packed[2]) == ([0, 1, 2], [])
    assert read(gzip_member(b"".join(plain))) == ([0, 1, 2], [])
    found, gaps = read(gzip_member(plain[0] + plain[1][:-9] + plain[2]) + packed[1])
    assert found == [0, 2, 1] and len(gaps) == 1


def test_gaps_are_reported_with_their_archive(spark, tmp_path):
    records = made(4)
    (tmp_path / "a.warc.gz").write_bytes(records[0] + records[1][:-20] + records[2])
    (tmp_path / "b.warc.gz").write_bytes(records[3])
    rows = read_warc(spark, str(tmp_path), payloads=False).collect()
    assert sorted((r["archive"][-9:], r["problem"], r["payload_bytes"]) for r in rows if not r["problem"]) == [("a.warc.gz", None, 400)] * 2 + [("b.warc.gz", None, 400)]
    gap = next(r for r in rows if r["problem"])
    assert (gap["archive"][-9:], gap["start"], gap["length"]) == ("a.warc.gz", len(records[0]), len(records[1]) - 20)


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert read_warc(spark, str(tmp_path / "w")).count() == 0

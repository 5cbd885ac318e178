import hashlib
import io

import pytest

from sigfuse.llm.warc import archive_round_trip, read_archives, read_records, write_record

SCHEMA = "page_id long, url string, html string, digest string, size int"


def round_trip(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x", 1) for i, u, h in rows], SCHEMA)
    return {r.page_id: r for r in archive_round_trip(pages).collect()}


def test_pages_come_back_with_revisits(spark):
    big, bigger = "<p>é\r\n\r\n" * 200, "x" * 1000
    rows = [(1, "http://a.example/1", big), (2, "http://a.example/\r\nX: y", big), (3, None, big), (4, "u", "small"),
            (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u", bigger), (9, "u", bigger[1:]), (10, "u", bigger[1:]),
            (11, "u", bigger), (12, "u", "long " * 500_000)]
    got = round_trip(spark, rows)
    assert sorted(got) == [i for i, _, _ in rows]
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 3, 2: 3, 8: 11}
    assert all(r.verified for r in got.values() if r.record_type == "response")


def test_empty_table_and_missing_ids(spark):
    assert round_trip(spark, []) == {}
    assert round_trip(spark, [(None, "u", "x")]) == {}


def test_damaged_archives_are_noticed():
    out = io.BytesIO()
    for i in range(3):
        write_record(out, i, "u", b"payload %d" % i, 9, "0", None)
    data = out.getvalue()
    assert [r.payload()[1] for r in read_records(io.BytesIO(data))] == [b"payload 0", b"payload 1", b"payload 2"]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(data[:-20])))


def test_every_cut_inside_a_record_is_noticed():
    out = io.BytesIO()
    ends = [0]
    for i in range(3):
        ends.append(ends[-1] + write_record(out, i, "u", b"payload", 7, "0", None))
    data = out.getvalue()
    for cut in range(len(data) + 1):
        if cut in ends:
            assert len(list(read_records(io.BytesIO(data[:cut])))) == ends.index(cut)
        else:
            with pytest.raises(ValueError):
                list(read_records(io.BytesIO(data[:cut])))


def test_a_wrong_payload_fails_the_job(spark, tmp_path):
    with open(tmp_path / "x.warc.gz", "wb") as out:
        write_record(out, 1, "u", b"payload", 7, hashlib.sha1(b"another").hexdigest(), None)
    with pytest.raises(Exception, match="does not have the digest"):
        read_archives(spark.createDataFrame([(str(tmp_path / "x.warc.gz"),)], "archive string")).collect()

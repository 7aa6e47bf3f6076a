"""ARC archives of both versions converted and read back."""

import gzip

import pytest
from pyspark.sql import functions as F

from sunlit.llm.warc import archives, arc_records, convert_archives, iso_date, read_warc, sha1


def arc(version, records, packed):
    """An archive made up for the test; ``records`` are (url, date, kind, block)."""
    middle = "" if version == 1 else " 200 - - 0 x.arc"
    head = f"{version} 0 test\nfields\n"
    parts = [f"filedesc://x.arc 0.0.0.0 20100101000000 text/plain{middle} {len(head)}\n{head}\n".encode()]
    parts += [f"{url} 10.0.0.1 {date} {kind}{middle} {len(block)}\n".encode() + block + b"\n" for url, date, kind, block in records]
    return b"".join(gzip.compress(p) if packed else p for p in parts)


def http(body):
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + body


def test_conversion_round_trip(spark, tmp_path):
    one = [("http://a/1", "20100102030405", "text/html", http(b"same")), ("http://a/two words", "2010", "text/html", http("é\r\n\r\nx".encode())), ("dns:a", "20100102030406", "text/dns", b"a 1 IN")]
    two = [("http://b/1", "20120102030405", "text/html", http(b"same")), ("http://b/2", "20120102030406", "text/html", http(b""))]
    (tmp_path / "arcs").mkdir()
    (tmp_path / "arcs" / "one.arc").write_bytes(arc(1, one, False))
    (tmp_path / "arcs" / "two.arc.gz").write_bytes(arc(2, two, True))
    written = convert_archives(archives(spark, str(tmp_path / "arcs")), str(tmp_path / "warcs")).agg(F.sum("records")).first()[0]
    got = {r.url: r for r in read_warc(spark, str(tmp_path / "warcs")).collect()}
    assert written == 7 and len(got) == 5
    assert got["http://a/1"].record_type == "revisit" and got["http://a/1"].refers_to == got["http://b/1"].record_id
    assert got["http://a/1"].payload is None and got["http://a/1"].payload_digest == got["http://b/1"].payload_digest == sha1(b"same")
    assert bytes(got["http://a/two words"].payload).decode() == "é\r\n\r\nx" and got["http://a/two words"].date == "2010-01-01T00:00:00Z"
    assert got["dns:a"].record_type == "resource" and bytes(got["dns:a"].payload) == b"a 1 IN"
    assert bytes(got["http://b/2"].payload) == b"" and got["http://b/2"].record_type == "response"


def test_no_archives(spark, tmp_path):
    (tmp_path / "arcs").mkdir()
    assert convert_archives(archives(spark, str(tmp_path / "arcs")), str(tmp_path / "warcs")).count() == 0
    assert read_warc(spark, str(tmp_path / "warcs")).count() == 0


def test_broken_archives_are_refused():
    whole = arc(1, [("http://a/", "20100102030405", "text/html", b"0123456789")], False)
    for data in (whole[:-5], b"no archive\n", whole.replace(b"filedesc", b"filedes")):
        with pytest.raises(ValueError):
            list(arc_records(data))
    assert list(arc_records(b"")) == [] and iso_date("20100203040506") == "2010-02-03T04:05:06Z"

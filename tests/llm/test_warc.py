import gzip
import hashlib

import pyarrow.fs as fs

from tokenloom.llm import warc
from tokenloom.session import work_dir


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_KEYS", 7)
    long = "<p>é</p>\r\n\r\nWARC/1.1" * 20
    rows = [(i, "http://h%d.org/p?%d" % (i % 5, i), "page %d " % i * (i % 30)) for i in range(200)]
    rows += [(500, "http://b.org/", long), (300, "http://z.org/x\ny", long), (400, None, long), (401, "", "short"), (402, "no", "short"),
             (403, "http://h1.org/p?1", None), (404, "http://H1.org/p?1", "")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    folder = work_dir(spark, "test-archives")
    archives = warc.write_archives(pages.repartition(4), folder)
    got = {r.page_id: r for r in warc.read_pages(pages, folder, archives).collect()}
    first = {}
    for i, _, html in sorted(rows):
        if html and len(html.encode()) >= 100:
            first.setdefault(html, i)
    assert len(got) == len(rows)
    for i, _, html in rows:
        refers = first.get(html, i) if first.get(html, i) != i else None
        payload = (html or "").encode()
        assert (got[i].html, got[i].payload_bytes, got[i].payload_digest) == (html or "", len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == ("revisit" if refers else "response", refers)


def test_files_are_plain_warc(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", "x" * 100), (2, "http://a.org/2", "x" * 100)], "page_id long, url string, html string")
    folder = work_dir(spark, "test-archives")
    archives = warc.write_archives(pages.coalesce(1), folder)
    store, path = warc.store_of(folder)
    files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".warc.gz")]
    data = b"".join(gzip.decompress(store.open_input_stream(f, compression=None).read()) for f in files)
    count = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and rest[int(fields[b"Content-Length"]):][:4] == b"\r\n\r\n"
        data = rest[int(fields[b"Content-Length"]) + 4:]
        count += 1
    assert count == 2
    nowhere = spark.createDataFrame([(9, "http://a.org/"), (1, "http://0.org/")], "page_id long, url string")
    assert warc.read_pages(nowhere, folder, archives).collect() == []
    assert warc.write_archives(pages.limit(0), folder) == []
    assert warc.read_pages(pages, folder, []).collect() == []

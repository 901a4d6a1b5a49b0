import datetime as dt
import random

from pyspark.sql import functions as F

from wordmill.plans.wiki import latest_pages, parse_pages
from wordmill.sources.xml_records import page_records, read_xml_records


def brute_force(lines):
    files = {}
    for f, n, l in sorted(lines):
        files.setdefault(f, []).append((n, l))
    out = []
    for f, ls in files.items():
        text = "\n".join(l for _, l in ls)
        starts, o = [], 0
        for n, l in ls:
            starts.append((o, n))
            o += len(l) + 1
        pos, ordinal = 0, 0
        while True:
            s = text.find("<page>", pos)
            if s < 0:
                break
            e = text.find("</page>", s)
            if e < 0:
                break
            ordinal += 1
            line = max(n for off, n in starts if off <= s)
            out.append((f, ordinal, line, text[s : e + 7]))
            pos = e + 7
    return sorted(out)


# A small made-up export: attributes on a start tag, two records on one line, a nested
# start marker, entities, and a file that ends inside a record.
LINES = [
    ("a.xml", 1, "<mediawiki>"),
    ("a.xml", 2, "  <page>"),
    ("a.xml", 3, "    <title>A &amp; B</title><id>1</id>"),
    ("a.xml", 4, "    <revision><timestamp>2024-01-02T03:04:05Z</timestamp><text>x y</text></revision>"),
    ("a.xml", 5, "  </page>"),
    ("a.xml", 6, '  <page id="9"><title>skip</title></page>'),
    ("a.xml", 7, "<page><title>P</title><id>2</id></page><page><title>Q</title><id>3</id></page>"),
    ("a.xml", 8, "<page><title>R</title> <page> <id>4</id>"),
    ("a.xml", 9, "</page> tail"),
    ("b.xml", 1, "<page><title>Late</title><id>1</id><revision><timestamp>2024-06-01T00:00:00Z</timestamp>"),
    ("b.xml", 2, "<text>a  b</text></revision></page>"),
    ("b.xml", 3, "<page><title>cut"),
]


def test_page_records_match_brute_force(spark):
    df = spark.createDataFrame(LINES, "dump_file string, line_no long, line string")
    got = sorted(tuple(r) for r in page_records(df).collect())
    assert got == brute_force(LINES)
    assert len(got) == 5


def test_records_that_cross_chunks_match_brute_force(spark):
    # made-up files of random markers: nested, missing and repeated ones, records over many lines, open ends
    rnd = random.Random(4)
    parts = ["<page>", "</page>", "x", " ", "", "yy"]
    lines = [
        (f"f{file}", number, "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 4))))
        for file in range(6)
        for number in range(1, 60)
    ]
    df = spark.createDataFrame(lines, "dump_file string, line_no long, line string")
    for chunk_lines in (1, 7, 8192):
        assert sorted(tuple(r) for r in page_records(df, chunk_lines=chunk_lines).collect()) == brute_force(lines)


def test_page_records_on_odd_table(spark, data_root):
    import duckdb

    path = f"{data_root}/odd/wiki_dump_lines.parquet"
    lines = duckdb.sql(f"SELECT dump_file, line_no, line FROM '{path}'").fetchall()
    df = spark.read.parquet(path)
    assert sorted(tuple(r) for r in page_records(df).collect()) == brute_force(lines)


def test_fields_latest_and_malformed(spark):
    df = spark.createDataFrame(LINES, "dump_file string, line_no long, line string")
    records = page_records(df)
    fields = {(r["dump_file"], r["ordinal"]): r for r in parse_pages(records).valid.collect()}
    first = fields[("a.xml", 1)]
    assert first["title"] == "A & B" and first["page_id"] == 1 and first["text"] == "x y"
    assert first["revised_at"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    bad = {(r["dump_file"], r["ordinal"]) for r in parse_pages(records).rejected.collect()}
    assert ("a.xml", 4) in bad
    latest = {r["page_id"]: r for r in latest_pages(parse_pages(records).valid).collect()}
    assert latest[1]["dump_file"] == "b.xml" and latest[1]["title"] == "Late"


def test_read_xml_records_from_files(spark, scratch_dir):
    path = f"{scratch_dir}/dump.xml"
    with open(path, "w") as fh:
        fh.write("<mediawiki>\n<page>\n<title>A</title>\n</page>\n<page><title>B</title></page>\n</mediawiki>\n")
    got = [r["record"] for r in read_xml_records(spark, path).collect()]
    assert sorted(got) == ["<page>\n<title>A</title>\n</page>", "<page><title>B</title></page>"]


def test_page_table_upsert_is_idempotent_and_keeps_newest(spark, scratch_dir):
    from wordmill.plans.wiki import upsert_page_table

    table = f"{scratch_dir}/pages"
    old = spark.createDataFrame(LINES[:5], "dump_file string, line_no long, line string")
    table_df, changed = upsert_page_table(spark, parse_pages(page_records(old)).valid, table)
    assert changed and {r["page_id"] for r in table_df.collect()} == {1}
    again, changed = upsert_page_table(spark, parse_pages(page_records(old)).valid, table)
    assert not changed
    everything = spark.createDataFrame(LINES, "dump_file string, line_no long, line string")
    table_df, changed = upsert_page_table(spark, parse_pages(page_records(everything)).valid, table)
    rows = {r["page_id"]: r for r in table_df.collect()}
    assert changed and rows[1]["title"] == "Late" and set(rows) == {1, 2, 3}
    stale = spark.createDataFrame(LINES[:5], "dump_file string, line_no long, line string")
    table_df, changed = upsert_page_table(spark, parse_pages(page_records(stale)).valid, table)
    assert not changed and {r["page_id"]: r["title"] for r in table_df.collect()}[1] == "Late"


def _python_fields(record):
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(record)
    except ET.ParseError:
        return None
    rev = root.find("revision")
    ts = rev.findtext("timestamp") if rev is not None else None
    text = rev.findtext("text") if rev is not None else None
    page_id = root.findtext("id")
    stamp = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ") if ts else None
    return (int(page_id) if page_id is not None else None, root.findtext("title"), stamp, len(text or ""))


def test_page_fields_match_python_xml_parser(spark, data_root):
    from wordmill.plans.wiki import wiki_page_fields, wiki_page_records

    for scale in ("sf0.01", "odd"):
        records = {(r["dump_file"], r["ordinal"]): r["record"] for r in wiki_page_records(spark, f"{data_root}/{scale}").collect()}
        fields = {(r["dump_file"], r["ordinal"]): (r["page_id"], r["title"], r["revised_at"], r["text_chars"])
                  for r in wiki_page_fields(spark, f"{data_root}/{scale}").collect()}
        want = {k: _python_fields(v) for k, v in records.items()}
        assert {k for k, v in want.items() if v is not None} == set(fields), scale
        for k, got in fields.items():
            assert got == want[k], (scale, k)


def test_wiki_word_frequencies_match_python(spark, data_root):
    import xml.etree.ElementTree as ET
    from collections import Counter

    from tests.brute_force import space_tokens
    from wordmill.plans.wiki import wiki_page_records, wiki_word_frequencies

    data = f"{data_root}/odd"
    want = Counter()
    for r in wiki_page_records(spark, data).collect():
        try:
            root = ET.fromstring(r["record"])
        except ET.ParseError:
            continue
        rev = root.find("revision")
        text = (rev.findtext("text") if rev is not None else None) or ""
        for line in text.split("\n"):
            want.update(space_tokens(line))
    got = {r["word"]: r["count"] for r in wiki_word_frequencies(spark, data).collect()}
    assert got == dict(want)


def test_file_readers_on_a_truncated_dump(spark, scratch_dir):
    from wordmill.sources.files import read_page_records

    path = f"{scratch_dir}/cut.xml"
    # A made-up dump whose last record is cut off.
    with open(path, "w") as fh:
        fh.write("<mediawiki>\n<page>\n<title>A</title>\n</page>\n<page><title>B</title>\n<text>no end")
    exact = [(r["ordinal"], r["start_line"], r["record"]) for r in read_page_records(spark, path).collect()]
    assert exact == [(1, 2, "<page>\n<title>A</title>\n</page>")]
    fast = sorted(r["record"] for r in read_xml_records(spark, path).collect())
    assert len(fast) == 2

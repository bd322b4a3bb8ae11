import base64
import hashlib
import time

import pytest

from basketmine.llm import secrets, warc
from basketmine.llm.html_text import extract_text, visible_text
from tests.llm.texts import documents, key, sentence


def test_layout_follows_the_page():
    page = """<title>no</title><h1>Top</h1><p>a &amp; b<p>c<br>d<ul><li>x<li>y<ol><li>in</ol></ul>
    <table><tr><th>k<th>value<tr><td>longer<td>1</table><div style="display: none">no<p>no</div>
    <span hidden>no</span><pre>a\n  b</pre><script>if (a < b) "</p>"</script>end<!-- no"""
    assert visible_text(page) == "Top\n\na & b\n\nc\nd\n\n- x\n- y\n  1. in\n\nk       value\nlonger  1\n\na\n  b\n\nend"
    assert visible_text(None) == visible_text("") == visible_text("<p>") == ""
    assert visible_text("<div>" * 5000 + "deep") == "deep"


def test_a_head_ends_where_its_content_ends():
    assert visible_text("<head><title>x</title><p>text") == "text"
    assert visible_text("<html><head>\n<meta charset=utf-8><style>p {}</style>\n text <b>more</b>") == "text more"
    assert visible_text("<head><noscript>no<p>no</noscript><template><p>no</template><title>no</title></head><body>yes") == "yes"


def test_only_attributes_and_styles_hide():
    shown = ['title="Some hidden costs"', 'class="flex hidden md:block"', 'title="display: none"', "style='backface-visibility: hidden'", 'style="display:none; display:block"', "data-hidden=1"]
    hidden = ["hidden", 'HIDDEN=""', "class=a hidden", 'class="a"hidden', "style=display:none", 'style="color: red; DISPLAY : none !important; display: block"', "style='visibility:hidden'"]
    assert [visible_text(f"<div {a}>text</div>") for a in shown] == ["text"] * len(shown)
    assert [visible_text(f"<div {a}>text</div>") for a in hidden] == [""] * len(hidden)


def test_text_between_cells_and_broken_tags():
    assert visible_text("<table><tr><td>a</td></tr>late text</table>after") == "late text\na\n\nafter"
    assert visible_text('<a title="x>link</a> and more') == "link and more"
    assert visible_text("a <b") == "a <b" and visible_text("x<!-- never > closed") == "x"


@pytest.mark.parametrize("page", ["<a " * 300_000, "<div>" * 200_000, "<div><b>" * 100_000 + "x</i>", '<a "' * 200_001 + ">"])
def test_long_broken_pages_take_seconds(page):
    start = time.process_time()
    visible_text(page)
    assert time.process_time() - start < 10


def test_headers_of_other_writers():
    block = b"HTTP/1.1 200 OK\r\nServer:nginx\r\nbroken\r\n\r\nhello"
    head = f"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length:{len(block)}\r\n\r\n".encode()
    record = warc._parse(head + block + b"\r\n\r\n")
    assert (record["record_id"], record["payload"], record["payload_bytes"]) == ("urn:x:1", b"hello", 5)


def test_every_split_is_a_task(spark, scratch):
    archives = spark.createDataFrame([("a", 1000)], "file string, bytes long")
    assert warc.read_archives(archives, scratch, split_bytes=10).rdd.getNumPartitions() == 100


def test_short_passwords_in_settings_and_addresses_are_candidates(spark):
    # Made-up credentials.
    texts = ["pwd=abc12345", "api-key: k3yk3yk3y", "see postgres://bob:Passw0rd1@db/x", "plain prose: nothing here, at all"]
    docs = documents(spark, [(i, t, "en", "a", 0) for i, t in enumerate(texts)])
    found = secrets.label_by_form(secrets.candidates(docs)).collect()
    assert sorted((r.doc_id, r.value, r.is_secret) for r in found) == [(0, "abc12345", 1), (1, "k3yk3yk3y", 1), (2, "Passw0rd1", 1)]


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<b>x</b>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "<b>x</b>", "x"), (2, None, "")]


def test_archives_are_read_back_from_any_split(spark, scratch):
    same = "<p>" + sentence(1, 300)
    rows = [(i, f"http://a.example/{i}", same if i % 3 == 0 else f"<p>{i} " + sentence(i, 400)) for i in range(60)]
    rows += [(100, None, None), (101, "x\r\ny", ""), (101, "x\r\ny", ""), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    archives = warc.write_archives(pages, f"{scratch}/warc")
    for split in (997, 1 << 20):
        got = warc.read_archives(archives, f"{scratch}/warc", split_bytes=split).collect()
        assert all(r.intact for r in got) and len(got) == len(rows)
        assert {r.record_id: r.payload for r in got if r.record_type == "response"}["urn:page:1"] == rows[1][2].encode()
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    want = []
    for page_id, _, html in rows:
        payload, best = (html or "").encode(), largest[html or ""]
        revisit = page_id is not None and page_id < best
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page_id, len(payload), digest, "revisit" if revisit else "response", best if revisit else None))
    assert sorted(map(key, warc.archive_round_trip(pages).collect())) == sorted(map(key, want))


def made_up(seed, form):
    """Invented strings that only look like credentials or addresses."""
    digest = hashlib.sha256(str(seed).encode()).hexdigest()
    return {"secret": f'token = "{digest[:40]}"', "mail": f"someone.{seed}@mail{seed % 9}.example.com"}[form]


def test_secrets_are_told_from_addresses_and_masked(spark):
    rows = [(i, f"{sentence(i, 12)} {made_up(i, 'secret' if i % 2 else 'mail')} {sentence(-i, 5)}", "en", "a", 0) for i in range(80)]
    rows += [(900, None, "en", None, 0), (901, "", "en", "a", 0), (901, "", "en", "a", 0)]
    docs = documents(spark, rows)
    found = secrets.candidates(docs)
    reviewed = secrets.label_by_form(found.where("doc_id < 60"))
    findings = secrets.scan(docs, reviewed)
    held = findings.where("doc_id >= 60").collect()
    assert len(held) == 20 and all(r.is_secret == (r.doc_id % 2 == 1) for r in held)
    by_id = {r[0]: r[1] for r in rows}
    assert all(by_id[r.doc_id][r.start :].startswith(r.value) for r in held)
    masked = secrets.mask(docs, findings)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[61] == rows[61][1].replace(held[[h.doc_id for h in held].index(61)].value, secrets.MASK)
    assert texts[60] == rows[60][1] and texts[900] is None
    assert secrets.scan(documents(spark, [])).count() == 0


def test_short_and_digitless_secrets_are_found_and_masked(spark):
    # All credentials here are made up for the test.
    values = {
        "password = {} and": "hunter2pass",
        "my_long_setting_name_password={}": "p%s&w0!",
        '{{"token": "{}", "user": "bob"}}': 'two words \\" 1',
        "passwd: '{}'": "x1",
        "api_key={}": "swordfish",
        "key {} end": "QwErTyUiOpAsDfGhJk",
    }
    rows = [(i, form.format(value), "en", "a", 0) for i, (form, value) in enumerate(values.items())]
    rows += [(100 + i, f"{sentence(i, 12)} {made_up(i, 'secret' if i % 2 else 'mail')} internationalization", "en", "a", 0) for i in range(60)]
    rows += [(200, 'password="" user="bob"', "en", "a", 0)]
    docs = documents(spark, rows)
    findings = secrets.scan(docs)
    found = {(r.doc_id, r.value): r.is_secret for r in findings.collect()}
    assert {(i, value) for i, value in enumerate(values.values())} <= set(found)
    assert not any(doc_id == 200 for doc_id, _ in found)
    assert all(found[i, value] for i, value in enumerate(values.values()) if any(c.isdigit() for c in value))
    assert not any(secret for (_, value), secret in found.items() if value == "internationalization")
    masked = {r.doc_id: r.text for r in secrets.mask(docs, findings).collect()}
    assert masked[0] == "password = [secret] and" and masked[2] == '{"token": "[secret]", "user": "bob"}'

"""Tokens, page texts, personal data, archives and classifiers on small texts made up for the tests."""

import os
import random
import re
import time

import pytest

from seqlab.llm import main_text, personal_data, piece_bpe, quality, toxicity, warc

ODD = [None, "", " ", "  a   b  ", "a\nb\t", "x" * 3000, "ab" * 900 + " c", "日本語 ①😀", "a▁b", "<s>", "\x00", "The the THE"]


def test_tokens_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("the and of  ,.\né") for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert piece_bpe.mismatches(docs, model).count() == 0
    got = {r.doc_id: r.decoded for r in piece_bpe.encode_and_decode(docs, model).collect()}
    assert got == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}


def test_main_text_leaves_out_the_rest():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><a href=1>Home</a></nav>
      <div class="cookie notice">We use cookies on this site, please accept them all.</div><aside>More of this</aside>
      <article><h1>A &amp; B</h1><p>First   long paragraph of the article with <b>many</b> words.<p>No.</p><ul><li>one</li><li>two</li></ul>
      <form><input><button>Send</button></form><p>Last paragraph, also of some length.</p><div id="comments"><p>A reader says something here.</p></div></article>
      <footer><p>Copyright of the owner, all rights reserved.</p></footer><script>var x = "<p>no</p>";</script></body></html>"""
    assert main_text.extract(page) == "A & B\nFirst long paragraph of the article with many words.\nNo.\none\ntwo\nLast paragraph, also of some length."
    assert main_text.extract("") == main_text.extract("<nav>x</nav>") == ""
    assert main_text.extract("plain words") == "plain words"
    assert main_text.extract("<div class='content no-sidebar'><p>Main words.</div><div class='right-sidebar'>Other</div>") == "Main words."
    assert main_text.extract("<p>Main words.<script><!-- x</script>") == main_text.extract("<p>Main words.<!-- left open <p>x") == main_text.extract("<p>Main words.<a href='x") == "Main words."


def test_main_text_keeps_short_sections():
    long, short = "Words of the long section. " * 80, "A short section."
    lines = [long.strip(), short]
    for page in ("<div>{}</div><div>{}</div>", "<div id=page><section><p>{}</section><section><div><p>{}</div></section></div>",
                 "<table><tr><td>{}<td>{}</table>", "<div><p>{}</p><div>{}</div></div>", "<article>{}</article><article>{}</article>"):
        assert main_text.extract(f"<body><nav>Menu</nav>{page.format(long, short)}<footer>Owner</footer>").split("\n") == lines
        assert main_text.extract(f"<body>{page.format(short, long)}").split("\n") == lines[::-1]
    assert main_text.extract(f"<body><div>{short}</div><article>{long}</article>") == lines[0]


LONG = "Words of the long section, one after another. " * 20


@pytest.mark.parametrize("page,lines", [
    (f"<div class='elementor-widget'><h1>T</h1><p>{LONG}</div>", ["T", LONG]),
    (f"<div class='long-form'><p>{LONG}</div>", [LONG]),
    (f"<div class='post comments-open'><h1>T</h1><p>{LONG}</div><div id='comments'><p>A reader: {LONG * 3}</div>", ["T", LONG]),
    (f"<article><header class='entry-header'><h1>T</h1></header><p>{LONG}</p><section id='related-work'><h2>W</h2><p>{LONG}</section></article>", ["T", LONG, "W", LONG]),
    (f"<div><h1>T</h1><div>{LONG}</div></div><div>A short end.</div>", ["T", LONG, "A short end."]),
    (f"<div>{LONG}</div><div><a href=1>One more page</a> <a href=2>Another page</a></div>", [LONG]),
    (f"<article><p>{LONG}</p><div class='related widget'><a href=1>Read this too</a></div><div class='ad'>Buy now.</div></article>", [LONG]),
    (f"<div class='site-header'>The Paper</div><article><p>{LONG}</article>", [LONG])])
def test_names_decide_only_where_the_text_agrees(page, lines):
    assert main_text.extract(f"<body><nav>Menu</nav>{page}<footer>Owner</footer>").split("\n") == [x.strip() for x in lines]


@pytest.mark.parametrize("piece", ["<div>x ", "</section><div>", "<ul><li>x", "<!--", "<", "<a b='"])
def test_broken_pages_take_time_in_proportion(piece):
    started = time.process_time()
    main_text.extract(piece * 50_000)
    assert time.process_time() - started < 20


def test_seeds_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("0123456789.@+- ()ab%..@-1é") for _ in range(rng.randrange(45)))
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if k == "email" or 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
        assert [s for s in personal_data.base_spans(text) if s[0] in plain] == expected


def test_contexts_find_unseen_identifiers(spark):
    rows = [(i, f"Some words and then passport holder 10.0.{i}.7 and more") for i in range(30)] + [(99, "my passport holder ZX99887-1 here"), (100, None), (101, "the 2024-0001")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert "passport holder" in patterns and "the" not in patterns
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, patterns).collect()}
    assert masked[99] == "my passport holder <ID> here" and masked[100] is None and masked[101] == "the 2024-0001"
    assert personal_data.learn_patterns(docs.limit(0)) == []


def test_contexts_stay_known_among_many_other_numbers(spark):
    #: Log lines and identifiers are made up for the test.
    rows = [f"Some words and then passport holder 10.0.{i}.7 and more" for i in range(30)] + ["my passport holder ZX99887-1 here"]
    rows += ["\n".join(f"worker wrote block {1_000_000 + 500 * i + k}" for k in range(500)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert "passport holder" in patterns
    assert personal_data.learn_patterns(docs, at_once=2) == patterns
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs, patterns).collect()}
    assert spans[30] == [("id", 19, 28)]


def test_contexts_are_learnt_however_many_lie_between_them_and_the_seeds(spark):
    #: Nine in ten identifiers of a context also follow the one before it; all are made up for the test.
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta"]
    rows = [f"so {words[0]} {k}.0.0.1 it was" for k in range(18)]
    for level, word in enumerate(words):
        rows += [f"so {word} AB-{level}0001-X it was"] * 2 + [f"so {word} AB-{level - 1}0001-X it was"] * (18 if level else 0)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert set(words) <= set(personal_data.learn_patterns(docs))


def test_keys_teach_contexts_of_other_secrets(spark):
    rng = random.Random(9)  # the secrets are made up
    rows = [f'set token = "{rng.getrandbits(160):040x}" here' for _ in range(12)] + ['set token = "pass-1234-word" here', f"checksum {rng.getrandbits(160):040x}"]
    rows += ["x" * 5000 + " 99 checksum of all"] * 9
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert "token" in patterns and "checksum" not in patterns
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, patterns).collect()}
    assert masked[12] == 'set token = "<ID>" here' and masked[13] == rows[13]


@pytest.mark.parametrize("text,contexts", [("a bc 123456", ["a bc", "bc"]), ("a\nbc 123456", ["bc"]), ("w" * 999 + " " + "v" * 999 + ": 123456", ["w" * 999 + " " + "v" * 999, "v" * 999]),
                                           ("123456", []), ("x" + " " * 300 + "123456", ["x"])])
def test_contexts_are_whole_words_of_the_line(text, contexts):
    assert personal_data._contexts(text, text.index("123456")) == contexts


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://x/{i}", f"<p>{i % 7}</p>" * 200) for i in range(60)] + [(70, None, None), (71, "u\r\nX: y", "é"), (72, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert warc.write_archives(warc.plan_records(pages), f"{tmp_path}/a", archive_bytes=20_000) == len(rows)
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        last = max(j for j, _, h in rows if h == html) if html and len(html) >= 1000 else i
        assert (got[i].refers_to, got[i].payload) == ((None, html or "") if last == i else (last, None))
        assert got[i].payload_bytes == len((html or "").encode()) and got[i].payload_digest == got[last].payload_digest


@pytest.mark.parametrize("kind", [toxicity, quality])
def test_classifiers_on_unseen_texts(spark, kind):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 6)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randrange(5, 60))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), "zorkish")
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", 0)], "doc_id long, text string, mark int")
    model = kind.train(docs, docs.where("doc_id < 400"), "mark")
    scores = {r.doc_id: r.score for r in (kind.score_toxicity if kind is toxicity else kind.score_quality)(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(mark) for i, _, mark in rows[400:])
    assert right >= 190 and 0 < scores[1000] == scores[1001] < 1

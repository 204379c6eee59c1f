"""Quality rules, secrets, toxicity and page text."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardwash.llm import html_text, quality, secrets, toxicity

GAP = " \t\n\x0b\f\r"


def counted(text: str) -> tuple:
    words, windows, covered = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list), set()
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    for places in windows.values():
        if len(places) > 1:
            covered.update(i + k for i in places for k in range(8))
    lines = [x for x in text.split("\n") if x.strip(GAP)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(spark, odd_docs):
    pick = random.Random(2)
    texts = [r.text for r in odd_docs.collect()] + ["".join(pick.choice(["a", "b", " ", " ", "\n", "#", " "]) for _ in range(300)) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality.with_statistics(frame).collect():
        assert tuple(row.quality_stats[n] for n in names) == counted(texts[row.doc_id] or "")


def test_learned_rules_reject_bad_documents_only(spark, odd_docs, no_docs):
    pick, rows = random.Random(4), []
    for i in range(900):
        words = [f"w{pick.randrange(900)}" for _ in range(pick.randint(30, 200))]
        bad = i % 3 == 0
        rows.append((i, " ".join(w + "###" * bad for w in words) + " R&D" * (i % 5 == 0), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality.fit_quality_rules(docs, docs.where("doc_id < 600"))
    assert rules.rules
    held = quality.judge_documents(docs.where("doc_id >= 600"), rules).collect()
    assert sum(r.kept == bool(r.quality) for r in held) >= 0.98 * len(held)
    none = quality.fit_quality_rules(docs, docs.where("false"))
    assert none.rules == [] and quality.judge_documents(odd_docs, none).count() == odd_docs.count()
    assert quality.judge_documents(no_docs, rules).count() == 0


def test_fixed_patterns_and_random_strings(spark, odd_docs, no_docs):
    # Made-up credentials.
    cases = {
        "password=token: abcdefgh": [],
        "é日 password = 'hunter22x' x": [("assign", 3, 24)],
        "passwd:abc": [],
        "AKIA" + "Q" * 16 + " AKIA12": [("access", 0, 20)],
        "api_key=" + "f" * 28 + " tail": [("assign", 0, 36), ("hex", 8, 36)],
        "see zK9fQ2mQ7xLpR4vT8wZb3Nc6Yd now": [("random", 4, 30)],
        "internationalization2024 is a word": [],
    }
    words = "national international station nation action organization television relation information civilization is a word ".split()
    samples = spark.createDataFrame([(w, False) for w in words], "value string, is_random boolean").union(
        spark.range(3000).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("v"), F.lit(True)))
    ratios = secrets.train_models(samples)
    scanned = secrets.scan_secrets(spark.createDataFrame([(t,) for t in cases], "text string"), ratios)
    masked = scanned.withColumn("masked", secrets.redact(F.col("text"), F.col("secret_spans")))
    for row in masked.collect():
        spans = [(secrets.KINDS[s.kind], s.start, s.end) for s in row.secret_spans]
        assert spans == cases[row.text]
        assert ("[SECRET]" in row.masked) == bool(spans)
    assert secrets.scan_secrets(odd_docs, ratios).count() == odd_docs.count()
    assert secrets.scan_secrets(no_docs, secrets.train_models(secrets.labelled_samples(no_docs))).count() == 0


def plain_scan(text: str) -> list[tuple]:
    """Spans of the fixed patterns, by the standard library."""
    found = [("assign", m.start(), m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda x: (x[1], secrets.KINDS.index(x[0])))


def plain_mask(text: str, spans: list[tuple]) -> str:
    out, at = "", 0
    for _, start, end in spans:
        if start >= at:
            out += text[at:start] + "[SECRET]"
        at = max(at, end)
    return out + text[at:]


def test_secrets_of_crowded_texts_match_a_plain_scan(spark):
    """Made-up credentials, next to and inside each other; the last text holds thousands."""
    pick = random.Random(9)
    digits = lambda n: "".join(pick.choice("0123456789abcdef") for _ in range(n))
    parts = [lambda: "token=" + digits(pick.randint(3, 40)), lambda: "AKIA" + "Q7" * pick.randint(6, 12), lambda: digits(pick.randint(20, 30)),
             lambda: "é日 ", lambda: " ", lambda: "/", lambda: "API_KEY : '", lambda: "\U0001f600 word "]
    texts = ["".join(pick.choice(parts)() for _ in range(n)) for n in [*range(60), 12_000]]
    odd = spark.createDataFrame(list(enumerate(texts)), "n int, text string").selectExpr("*", "'extra' AS _text")
    scanned = secrets.scan_secrets(odd, [0.0] * secrets.WIDTH**2)
    for row in scanned.withColumn("masked", secrets.redact(F.col("text"), F.col("secret_spans"))).collect():
        spans = [(secrets.KINDS[s.kind], s.start, s.end) for s in row.secret_spans]
        assert spans == plain_scan(texts[row.n]) and row["_text"] == "extra"
        assert row.masked == plain_mask(texts[row.n], spans)


def test_random_strings_that_touch_other_secrets_are_left_out(spark):
    span = lambda start, end: (start, 3, end)
    pick = random.Random(3)
    for size in (0, 1, 40, 200):
        cuts = [sorted(pick.sample(range(2000), 2 * n)) for n in (size, size // 2 + 1)]
        ours, others = ([span(a, b) for a, b in zip(c[::2], c[1::2])] for c in cuts)
        frame = spark.createDataFrame([(ours, others)], f"ours {secrets.SPANS}, others {secrets.SPANS}")
        found = frame.select(secrets.apart_from(F.col("ours"), F.col("others"))).first()[0]
        assert list(map(tuple, found)) == [x for x in ours if not any(x[0] < o[2] and o[0] < x[2] for o in others)]


def best_segments(values: list[float]) -> list[tuple[int, int]]:
    best = max(((sum(values[i:j]), i - j, i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    _, _, i, j = best
    return best_segments(values[:i]) + [(i, j)] + [(a + j, b + j) for a, b in best_segments(values[j:])]


def test_maximal_segments_match_the_recursive_definition():
    pick = random.Random(1)
    for _ in range(150):
        size = pick.randint(1, 40)
        hits = [(i, pick.choice([0.37, 0.77, 2.13])) for i in sorted(pick.sample(range(size), min(size, pick.randint(0, 7))))]
        values = [dict(hits).get(i, -0.1) for i in range(size)]
        assert [x[:2] for x in toxicity.maximal_segments(hits, -0.1)] == best_segments(values)


def test_toxicity_on_documents_it_never_saw(spark, odd_docs, no_docs):
    pick, rows = random.Random(6), []
    for i in range(900):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.randint(5, 80))]
        for _ in range(3 * (i % 4 == 0)):
            words.insert(pick.randint(0, len(words)), pick.choice(["vile1", "vile2", "vile3"]))  # made-up insults
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 600"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((found[i].score >= 0.7) == bool(y) for i, _, y in rows[600:]) >= 295
    assert all(0 <= r.score <= 1 and bool(r.passages) == (r.score >= 0.7) for r in found.values())
    assert toxicity.score_toxicity(odd_docs, model).count() == odd_docs.count()
    blank = toxicity.fit_toxicity(no_docs, docs.where("false"))
    assert len({r.score for r in toxicity.score_toxicity(docs, blank).collect()}) == 1


def test_toxic_compounds_and_copies(spark):
    """A toxic word is known by its beginning, and many copies of one toxic text do not make its other words toxic."""
    pick = random.Random(7)
    word = lambda: f"w{pick.randrange(2000):04d}"
    copied, rows = [word() for _ in range(60)], []
    for i in range(1200):
        words = [word() for _ in range(60)] if i % 4 else list(copied)
        if i % 4 == 1 or not i % 4:
            for _ in range(3):
                words.insert(pick.randint(0, 50), f"vilest{pick.randrange(10**6)}")  # made-up insults, hardly any twice
        rows.append((i, " ".join(words), int(i % 4 < 2)))
    rows += [(2000 + i, " ".join(copied[i : i + 50]), 0) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 900"))
    found = {r.doc_id: r.score >= 0.7 for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(found[i] == bool(y) for i, _, y in rows[900:]) >= 300


PAGE = """<html><body><header><a href=/>Site</a></header><div class="cookie-notice">We use cookies</div><div id=wrap><div class="post n{0}">
<h1>Title &amp; {0}</h1><p>First   paragraph, long enough&nbsp;to count &eacute;.<p>Second <b>bold</b> text<br>more<ul><li>one<li>two</ul>
<div class="comments"><p>{1}</p></div><form>Sign up</form><script>var a = "<p>x</p>"</script></div></div><aside>Side</aside><footer>foot</footer>"""


def test_article_text_by_the_path_of_its_host(spark):
    chatty = "A reader wrote a very long comment that is longer than the article itself. " * 9
    rows = [(i, f"https://Site.example/{i}", PAGE.format(i, chatty)) for i in range(5)]
    rows += [(5, None, None), (6, "no url", ""), (7, "https://site.example/x", "<nav>menu</nav>"), (8, None, "plain < text"), (8, None, "plain < text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("extra")).withColumn("path", F.lit("extra"))
    found = Counter((r.page_id, r.text) for r in html_text.extract_main_text(pages).collect())
    body = "First paragraph, long enough to count é.\nSecond bold text more\none\ntwo"
    assert found == Counter({**{(i, f"Title & {i}\n{body}"): 1 for i in range(5)}, (5, ""): 1, (6, ""): 1, (7, ""): 1, (8, "plain < text"): 2})
    assert html_text.extract_main_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("article", [
    "<article><div class=lead>{0}</div><div class=text>{1}</div></article>",
    "<div class=post><h1>{0}</h1><div class=part><p>{1}</div></div>",
    "<div class='post share-enabled has-sidebar'><p>{0}<p>{1}</div>",
    "<div class=post><div class=section>{0}</div><div class=section>{1}</div></div>",
])
def test_articles_of_several_parts_come_back_whole(article):
    first, second = "A lead that says what follows.", "The text itself, which is much longer than the lead. " * 9
    page = f"<body><nav>Home About</nav><div id=wrap>{article.format(first, second)}<div class=social-share>Tell others</div></div></body>"
    assert html_text.main_text(page, []) == f"{first}\n{second.strip()}"


def test_each_template_of_a_host_counts(spark):
    text = lambda i: f"Sentence number {i} of this made-up page. " * 20
    page = lambda i: f"<div class=old><p>{text(i)}</div>" if i % 5 else f"<div class=old>Teaser</div><main class=new><p>{text(i)}</main>"
    pages = spark.createDataFrame([(i, "http://h.example/x", page(i)) for i in range(50)], "page_id long, url string, html string")
    for r in html_text.extract_main_text(pages).collect():
        assert text(r.page_id).strip() in r.text


def test_deep_nesting_takes_little_memory():
    page = html_text.Page("<div>" * 20_000 + "deep text " * 20)
    assert len(page.paths) == 20_000 and page.blocks_in(page.best_container())

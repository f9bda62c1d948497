"""Quality rules, secrets, licenses and page text on small texts made up for these tests."""

import random
import re
import time
from collections import Counter

from strideflow.llm.license_scan import license_spans
from strideflow.llm.main_text import extract_main_text, main_text, text_blocks
from strideflow.llm.quality_rules import add_verdict, keep_good, likelihood_weights
from strideflow.llm.mandatory_words import mandatory_words
from strideflow.llm.secret_scan import RULES, Rule, find_secrets, postings, redact_secrets

DOCS = "doc_id long, text string, kept string"


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})


def test_rule_counts_and_verdict(spark):
    prose = " ".join(f"word{i % 97} and{i}" for i in range(100))
    texts = [prose, "a b c a b c d", "a a a a a", "x y\nx y\n\n \n# $ z", "", None, " ".join(["spam"] * 60), prose]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS)
    weights = likelihood_weights(docs, docs.where("doc_id IN (0, 7)"))
    rows = {r.doc_id: r for r in add_verdict(docs, weights).collect()}
    assert [rows[i].n_repeat_words for i in range(8)] == [repeated_words(t) for t in texts]
    assert (rows[3].n_dup_lines, rows[3].n_symbols, rows[3].word_chars) == (1, 2, 7)
    assert [rows[i].kept for i in range(8)] == [True, False, False, False, False, False, False, True]
    good = keep_good(docs, weights)
    assert good.columns == docs.columns and sorted(r.doc_id for r in good.collect()) == [0, 7]


def test_copies_do_not_lower_the_score_of_a_text(spark):
    draw = random.Random(2)

    def prose():
        return [f"w{draw.randrange(2000)}" for _ in range(200)]

    clean, near = prose(), prose()
    texts = [prose() for _ in range(200)] + [clean] * 100
    for i in range(100):
        texts.append([*near])
        texts[-1][draw.randrange(200)] = f"new{i}"
    docs = spark.createDataFrame([(i, " ".join(t), "") for i, t in enumerate(texts)], DOCS)
    once = docs.where("doc_id <= 200 OR doc_id = 300")
    trusted = docs.where("doc_id < 100")
    with_copies, alone = ({r.doc_id: r.quality_score for r in add_verdict(docs, likelihood_weights(d, trusted)).collect()}
                          for d in (docs, once))
    assert len(with_copies) == 400
    assert max(abs(with_copies[i] - alone[i]) for i in alone) < 0.02


def test_secret_positions_and_masking(spark):
    # Invented credentials.
    texts = {1: 'é password = "hunter22x" end', 2: "token=abc API_KEY: abcdef123", 3: "AKIA" + "Q7" * 8 + " AKIA123",
             4: "0123456789abcdef01234567 feed", 5: None, 6: "token=token: abcdefgh", 7: "ghp_" + "a1B2" * 9}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {1: [("assign", 2, 23)], 2: [("assign", 10, 28)], 3: [("access", 0, 20)], 4: [("hex", 0, 24)], 5: [], 6: [],
                     7: [("github", 0, 40)]}
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[1] == 'é [assign]" end' and clean[4] == "[hex] feed" and clean[5] is None and clean[6] == texts[6]
    assert find_secrets(docs.limit(0)).count() == 0


def test_secrets_equal_a_plain_search(spark):
    # Pieces of invented credentials in random order.
    pieces = ["password", "PassWD", "api_key", "apikey", "token", "secret", ": ", "=", "'", '"', " ", "é", "\n", "hunter22", "AKIA",
              "Q7" * 8, "deadbeef" * 3, "ghp_", "a1B2" * 9, "xoxb-", "1234567890", "AIza", "eyJ", "eyJaB3dE6gH9k" + ".aB3dE6gH9k" * 2, "-----BEGIN ", "RSA ",
              "PRIVATE KEY-----", "x"]
    draw = random.Random(12)
    texts = ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, {"a": 1}) for i, t in enumerate(texts)], "doc_id long, text string, kinds map<string,int>")

    def plain(text):
        return sorted((m.start(), rank, rule.kind, m.end()) for rank, rule in enumerate(RULES)
                      for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least)

    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}
    assert {kind for spans in found.values() for _, _, kind, _ in spans} == {rule.kind for rule in RULES}


def test_words_are_derived_from_patterns(spark):
    assert mandatory_words(r"(?i)(foo|ba[rz]s?)_?key\d+") == [
        {"fookey", "foo_key", *(f"ba{c}{s}{u}key" for c in "rz" for s in ("", "s") for u in ("", "_"))}]
    assert mandatory_words(r"ab(?:c.*d)+efg") == [{"ab"}, {"c"}, {"d"}, {"efg"}]
    for free in (r"[0-9a-f]+", r"abc|", r"(abc)*", r"abc|\w+", r"[a-z&&[^b]]abc", r"\Qabc\E", r"(?iu)kiss", ""):
        assert mandatory_words(free) == []
    # A rule needs its pattern and nothing else.
    rule = Rule("ticket", r"TICKET-(?:[A-Z]{2}|none)-[0-9]+")
    docs = spark.createDataFrame([(1, "see TICKET-AB-12"), (2, "ticket-none-3 TICKET-none-4"), (3, "tickets")], "doc_id long, text string")
    assert {r.doc_id: [s.start for s in r.secrets] for r in find_secrets(docs, (rule,)).collect()} == {1: [4], 2: [14], 3: []}


def test_copies_of_a_text_spread_over_the_index(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'password: hunter22' AS text")  # an invented password
    assert postings(docs).select("key").distinct().count() == 50


def test_license_spans(spark):
    texts = [(1, "Sold UNDER the MIT-License, cc-by-nc. Under the MIT license!"), (2, "apache license version 2"), (3, None),
             (4, "Licensed under the GNU General Public License, version 3."), (5, "under the very mit license")]
    rows = license_spans(spark.createDataFrame(texts, "doc_id long, text string")).where("label is not null").collect()
    assert sorted((r.doc_id, r.label, r.first_word) for r in rows if r.is_phrase) == \
        [(1, "cc-by-nc", 5), (1, "mit", 1), (1, "mit", 8), (2, "apache-2", 0)]
    assert {(r.doc_id, r.label) for r in rows if not r.is_phrase} == {(4, "gpl-3")}


def test_license_headers_with_edited_words(spark):
    gnu = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public
      License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."""
    texts = {
        "gpl-3": gnu.format("program", "", 3), "gpl-2": gnu.format("tool", "", 2).replace("any later", "a later"),
        "lgpl": gnu.format("library", "Lesser ", "2.1"), "agpl": gnu.format("server", "Affero ", 3),
        "isc": """Permission to use, copy, modify, and/or distribute this program for any purpose with or without fee is hereby
          granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "apache-2": """you may not use these files except in compliance with the License. You may obtain a copy of the License at
          http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed
          under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
          distributed with this program, You can obtain one at https://mozilla.org/MPL/2.0/."""}
    docs = spark.createDataFrame([*texts.items()], "doc_id string, text string")
    found = license_spans(docs).where("label IS NOT NULL").select("doc_id", "label").distinct().collect()
    assert sorted(map(tuple, found)) == sorted((name, name) for name in texts)


def test_main_text(spark):
    page = """<body class="has-sidebar"><nav><a href=x>One</a></nav><div class="menu"><a href=x>Two</a> <a href=y>Three</a></div>
      <div class="content"><h2>Title</h2><p>A long &amp; winding paragraph, with text; it goes on, and ends.
      More here, too.<p>Short.<br>Line<ul><li>first<li>second</ul><form>Name</form></div>
      <div class="comments"><p>I think, therefore, this is a comment, with text, and it goes on. Really.</p></div>
      <script>if (a < b) "<p>no</p>"</script><footer>&copy; nobody</footer>"""
    want = "Title\nA long & winding paragraph, with text; it goes on, and ends. More here, too.\nShort. Line\nfirst\nsecond"
    assert main_text(page) == want
    assert main_text(None) == main_text("<p>") == main_text("") == ""
    pages = spark.createDataFrame([(1, page, "x"), (None, None, None)], "page_id long, html string, text string")
    assert sorted((r.n_chars, r.text) for r in extract_main_text(pages).collect()) == [(0, ""), (len(want), want)]


def test_main_text_directly_in_body():
    paragraph = "A long paragraph, with text; it goes on, and ends here. " * 7
    page = f"""<html><body><nav>Menu</nav>{f"<p>{paragraph}</p>" * 5}<ul><li>first<li>second</ul>
      <div class="advert">Buy</div><table><tr><td>one<td>two</table>{f"<p>{paragraph}</p>" * 5}<footer>Nobody</footer>"""
    own = [paragraph.strip()] * 5
    assert main_text(page).split("\n") == [*own, "first", "second", "one", "two", *own]


PROSE = "A sentence of some length, with a comma, that reads like an article. " * 4


def test_names_that_also_say_something_else_stay():
    parts = ['<section class="related-work">', '<div class="search-results">', '<div class="notice-period">', '<h2 id="social">']
    page = "<article>" + "".join(f"{tag}part {i}</{tag[1:].split()[0]}><p>{PROSE}</p>" for i, tag in enumerate(parts)) \
        + '<div class="related-links">Other page</div><div class="ad-box">Buy</div></article>'
    assert main_text(page).split("\n") == [x for i in range(4) for x in (f"part {i}", PROSE.strip())]


def test_title_and_end_of_an_article_without_an_element_of_its_own():
    page = f"<body><nav>Menu</nav><h1>Title</h1>{f'<p>{PROSE}</p>' * 4}<div><p>The end.</p></div><footer>Imprint.</footer></body>"
    assert main_text(page).split("\n") == ["Title", *[PROSE.strip()] * 4, "The end."]


def test_unclosed_rows_end_each_other_and_take_linear_time():
    started = time.perf_counter()
    for row, page in (("<tr><td>one, two.<td>three", "<article><table>{}</table></article>"), ("<li><p>one, two.", "<ul>{}</ul>")):
        found = text_blocks(page.format(row * 10_000))
        assert len({node for node, _, _ in found.blocks}) == 1
        assert main_text(page.format(row * 10_000)).count("one, two.") == 10_000
    assert time.perf_counter() - started < 10

"""Fill-in-middle texts against a version that handles one text at a time."""

import hashlib
import random
import re

from strideflow.llm.fill_middle import fill_in_middle, restore_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PARTS = [" ", "  ", "\n", "\t", "a", "the", "é", "日本", "😀", "<", ">", "<S", "P>", "M", "\x85", "\xa0", "word", "."]


def one_text(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return out, form, len(units), len(prefix), len(middle)


def test_equals_the_plain_version_and_restores(spark):
    draw = random.Random(7)
    rows = [(i, "".join(draw.choices(PARTS, k=draw.randint(0, 25)))) for i in range(2000)]
    rows += [(5000, None), (5001, ""), (5002, " "), (5003, "a<P>b"), (None, "no id here"), (5004, "long text " * 900_000)]
    rows += [(1, "same row"), (1, "same row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    out = restore_texts(fill_in_middle(docs)).collect()
    assert len(out) == len(rows)
    forms = set()
    for r in out:
        assert (r.fim_text, r.form, r.n_units, r.prefix_chars, r.middle_chars) == one_text(r.doc_id, r.text)
        assert r.restored == (r.text or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(3, "one two", "x", 1.5)], "doc_id long, text string, FORM string, _draws double")
    out = fill_in_middle(docs)
    assert out.columns == ["doc_id", "text", "fim_text", "form", "n_units", "prefix_chars", "middle_chars"]
    assert out.first().n_units == 2
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0

"""The stages from documents to tokens on a small corpus made up for this test."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strideflow.llm.frames import vocabulary_file

WORDS = [a + b + c for a in ("ba", "ne", "ri", "so", "tu") for b in ("la", "mi", "ko", "pe") for c in ("n", "st", "r", "ve", "d")]
#: Made-up password, so that there is a secret to mask.
SECRET = 'password = "tangerine77x"'


def prose(draw, n):
    return [draw.choice(WORDS) for _ in range(n)]


def write(spark, folder, docs, items, poor=()):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i not in poor), 0) for i in docs], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def stage_ids(spark, folder, monkeypatch):
    """Run the pipeline; the ids and the result that every stage leaves."""
    left = {}

    def watched(name, stage):
        def run(spark, docs, sf_dir):
            out = stage(spark, docs, sf_dir)
            left[name] = sorted(r.doc_id for r in out.select("doc_id").collect())
            return out
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    return left, corpus_pipeline.run(spark, str(folder)).collect()


def test_every_stage_takes_out_what_it_should(spark, tmp_path, monkeypatch):
    draw = random.Random(4)
    docs = {i: " ".join(prose(draw, 120)) + "." for i in range(40)}
    item = " ".join(prose(draw, 40))
    near = docs[6].split()
    near[60] = "changed"
    docs |= {100: "too short to keep", 101: None, 102: " ".join(near), 103: docs[8], 104: f"{' '.join(prose(draw, 80))} {item}",
             105: f"{' '.join(prose(draw, 80))} {SECRET} {' '.join(prose(draw, 20))}",
             106: " ".join(f"x{draw.random()}" for _ in range(120))}
    write(spark, tmp_path, docs, [(1, item), (2, " ".join(prose(draw, 40)))], poor={106})
    left, rows = stage_ids(spark, tmp_path, monkeypatch)
    clean = set(range(40)) - {6, 8}
    assert left["quality_rules"] == sorted({*range(40), 102, 103, 104, 105})
    kept = set(left["near_duplicates"])
    assert kept >= clean | {104, 105} and len(kept & {6, 102}) == len(kept & {8, 103}) == 1
    assert set(left["decontamination"]) == set(left["secrets"]) == set(left["tokens"]) == kept - {104}
    library = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    for r in rows:
        assert r.token_ids == library.encode(r.text, add_special_tokens=False).ids
        assert r.doc_id in (102, 103, 105) or r.text == docs[r.doc_id]
    masked = next(r.text for r in rows if r.doc_id == 105)
    assert "tangerine" not in masked and "[assign]" in masked


@pytest.mark.parametrize("docs", [{}, {1: None, 2: ""}])
def test_nothing_to_keep(spark, tmp_path, monkeypatch, docs):
    write(spark, tmp_path, docs, [], poor=docs)
    assert stage_ids(spark, tmp_path, monkeypatch)[1] == []

"""Every corpus job and pipeline stage over small folders: odd rows, repeated rows and no rows at all.

All documents, insults and credentials here are made up for the tests.
"""

import os
import random

import pytest

import corpus_pipeline
from marketlens.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
ITEM = "the keeper of the lighthouse wrote down every ship that passed the rocks in the winter of the great storm"
NEED_TOKENIZERS = {"piece_tokens", "document_tokens"}
JOBS = {
    "similar_texts": "documents", "piece_tokens": "documents", "toxicity_scores": "documents", "secret_findings": "documents",
    "document_tokens": "documents", "similar_vectors": "embeddings", "page_texts": "pages", "quality_scores": "documents",
    "whitened_vectors": "embeddings", "language_predictions": "documents", "dataset_manifest": "documents",
    "benchmark_leaks": None, "license_notices": None,
}


def small_tables():
    rng = random.Random(1)
    words = "river stone window garden letter morning bridge winter music table".split()
    docs = []
    for k in range(60):
        text = " ".join(rng.choice(words) for _ in range(60))
        docs.append((k, text + (" you stupid idiot" if k % 5 == 0 else ""), "en", f"s{k % 3}", len(text)))
    docs += [(100, None, None, None, None), (101, "", "en", "s1", 0), (102, f"Before. {ITEM} After.", "en", "s1", 9),
             (103, "password = abcdefgh1234", "en", None, 9), (104, docs[1][1], "en", "s0", 9), docs[2], docs[2]]
    return {
        "documents": docs, "labels": [(k, k % 2, int(k % 5 == 0)) for k in range(50)] + [(51, None, None)],
        "benchmark": [(1, ITEM), (2, None), (3, "")], "pages": [(1, "u", f"<article><p>{ITEM}</p></article>"), (2, None, None), (2, None, None)],
        "embeddings": [(k, [rng.random() for _ in range(6)], k % 2) for k in range(40)] + [(50, None, 1), (51, [], None)],
    }


@pytest.fixture(scope="module", params=["rows", "no rows"])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    data = small_tables() if request.param == "rows" else dict.fromkeys(SCHEMAS, [])
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, data


@pytest.mark.parametrize("name", JOBS)
def test_job(spark, tables, name):
    if name in NEED_TOKENIZERS and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder, data = tables
    found = getattr(jobs, name)(spark, folder).collect()
    if name == "whitened_vectors":
        assert len(found) == 40 * 6 * bool(data["embeddings"])
    elif JOBS[name]:
        assert len(found) == len(data[JOBS[name]])
    elif name == "benchmark_leaks":
        assert {r.doc_id for r in found} == ({102} if data["documents"] else set())


def test_pipeline_stages(spark, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder, data = tables
    docs = jobs.read_corpus(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    if not data["documents"]:
        assert not any(kept.values())
        return
    assert {k for k in range(60) if k % 5 == 0}.isdisjoint(kept["toxicity"]) and {1, 2, 104} <= kept["toxicity"]
    assert 1 in kept["simhash_near_dedup"] and 104 not in kept["simhash_near_dedup"]
    assert kept["simhash_near_dedup"] - kept["benchmark_decontamination"] == {102}
    assert kept["sentencepiece"] == kept["secret_scan"] == kept["benchmark_decontamination"]
    assert docs.where("not round_trip").count() == 0

"""Corpus operators on text, against brute force and the tokenizer libraries.

All documents here are made up for the tests, the credentials and insults in them too.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketlens.llm import licenses, page_text, passages, pieces, quality, secrets, simhash, token_files, toxicity

ODD = [None, "", "  \n\t ", "one", "one", "A b\u00a0C\r\n d", "\x00 \u2581 \ufeff \U0001f600 caf\u00e9", "x" * 3000, "so " * 4000]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeginorstu") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def simple_fingerprint(text):
    parts = (text or "").encode().lower().split()
    runs = [b" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n, linked):
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize(("bands", "joined", "leaf_rows"), [(6, 2, 4096), (6, 2, 8), (3, 1, 16), (2, 1, 4)])
def test_simhash_groups_equal_brute_force(spark, bands, joined, leaf_rows):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, 400)
        texts += [base, base, base + " end", base.replace(" ", "  ", 3), words(rng, 3)]
    rows = [(k, t, "extra") for k, t in enumerate(texts)]
    found = simhash.near_duplicates(
        spark.createDataFrame(rows, "id long, text string, print string"), bands=bands, joined=joined, leaf_rows=leaf_rows)
    got = {r.id: (int(r.fingerprint, 16), r.component_id) for r in found.collect()}
    prints = [simple_fingerprint(t) for t in texts]
    groups = components(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {k: (prints[k], groups[k]) for k in range(len(texts))}


def test_simhash_of_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "id long, text string")).count() == 0


def test_pieces_equal_the_library(spark, vocabulary):
    import sentencepiece

    path = os.path.join(vocabulary, "piece_bpe_32k.model")
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(2)
    texts = ODD + ["".join(rng.choice("aabeenntth  \u2581\n.!01Z\u6f22") for _ in range(rng.randrange(30))) for _ in range(500)]
    model = pieces.read_model(path)
    rows = spark.createDataFrame([(t, [9]) for t in texts], "text string, ids array<int>")
    for r in pieces.decode_pieces(pieces.encode_pieces(rows, model), model).collect():
        assert r.ids == library.encode(r.text or "") and r.decoded == (library.decode(r.ids) if r.ids else "")
    codec = pieces.PieceCodec(model)
    for broken in ([195, 300], [229, 148], [229, 148, 163], [0, 5], [259]):
        assert codec.decode(broken) == library.decode(broken)


def test_pieces_remember_what_can_follow_them(vocabulary, monkeypatch):
    import sentencepiece

    path = os.path.join(vocabulary, "piece_bpe_32k.model")
    library, codec, rng = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCodec(pieces.read_model(path)), random.Random(5)
    words = ["".join(rng.choice("aeinrstlo\u00e9!\u6f22") for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    merged, merge = [], codec.merge
    monkeypatch.setattr(codec, "merge", lambda text: merged.append(text) or merge(text))
    for word in words:
        assert codec.encode(word) == library.encode(word)
    assert merged and all(len(word) <= 48 for word in codec.encoder.known)
    merged.clear()
    codec.encoder.known.clear()
    assert [codec.encode(word) for word in words] == [library.encode(word) for word in words] and not merged
    # Forgetting the pairs, as when there are too many, changes nothing.
    monkeypatch.setattr(pieces, "_PAIR_CACHE", 20)
    codec.encoder.known.clear()
    assert [codec.encode(word) for word in words] == [library.encode(word) for word in words] and merged


def test_token_files_hold_the_library_ids_in_order(spark, scratch, vocabulary):
    from tokenizers import Tokenizer

    path = os.path.join(vocabulary, "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), [*ODD, "a <|endoftext|> b", "  two  spaces \n\n it's",
                                                 "Don't!!! word$$$ \u00e9t\u00e9_[x]{y} they'll's 'tis a-b\u2014c \\n `q`"]
    rows = spark.createDataFrame([(len(texts) - k, t) for k, t in enumerate(texts)], "id long, text string")
    token_files.write_token_files(rows, token_files.read_tokenizer(path), scratch)
    start = 0
    for r, text in zip(token_files.read_token_index(spark, scratch).orderBy("id").collect(), reversed(texts), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_secrets_are_found_once_and_masked_everywhere(spark, scratch):
    key = "AKIA" + "Q7" * 8
    texts = [*ODD, f"\u00e9\u00e8 token = \"{'ab12' * 10}\" {key}", f"\u00e9\u00e8 token = \"{'ab12' * 10}\" {key}",
             "Secret:short password=token=longenough", "API-KEY=no api_key='Zz9+/_.=-x'", "f" * 31 + " " + "f" * 33]
    rows = spark.createDataFrame(list(enumerate(texts)), "path long, content string")
    ledger = os.path.join(scratch, "ledger")
    patterns = [(r.kind, re.compile(r.pattern, re.ASCII), r.group, r.least) for r in secrets.RULES]
    for r in secrets.find_secrets(rows, ledger).collect():
        found = sorted(
            (m.start(), nth, kind, m.end()) for nth, (kind, p, group, least) in enumerate(patterns)
            for m in p.finditer(r.content or "") if len(m[group]) >= least)
        assert [tuple(s) for s in r.secrets] == [(a, kind, b) for a, _, kind, b in found]
    scanned = spark.read.parquet(ledger)
    distinct = len({hashlib.sha256((t or "").encode()).digest() for t in texts})
    assert scanned.count() == distinct * len(secrets.RULES)
    again = secrets.find_secrets(rows.union(spark.createDataFrame([(99, "new")], rows.schema)), ledger)
    assert spark.read.parquet(ledger).count() == (distinct + 1) * len(secrets.RULES)
    masked = {r.path: r.m for r in again.select("path", secrets.mask_secrets(again.content, again.secrets).alias("m")).collect()}
    assert masked[9] == "\u00e9\u00e8 [SECRET]\" [SECRET]" and masked[3] == "one" and masked[99] == "new"


def test_passages_inside_long_texts(spark):
    rng = random.Random(5)
    items = [words(rng, n) for n in (1, 4, 5, 12, 17, 30, 59)] + [None, " "]
    texts = [*ODD, items[0], f"before {items[1]} after it"]
    for item in items[2:7]:
        parts = item.split()
        texts.append(words(rng, 3000) + " " + item.upper() + " " + words(rng, 3000))
        texts.append(words(rng, 50) + " " + " ".join(parts[: len(parts) // 2]))
    found = passages.find_passages(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "id long, text string"), passages_per_pass=3)

    def shingles(text, size):
        parts = (text or "").lower().split()
        return {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)}

    wanted = set()
    for k, item in enumerate(items):
        size = min(5, len((item or "").split()))
        own = shingles(item, size) if size else set()
        wanted |= {(t, k) for t, text in enumerate(texts) if own and len(own & shingles(text, size)) >= 0.8 * len(own)}
    assert {(r.text_id, r.passage_id) for r in found.collect()} == wanted and len(wanted) >= 6


def test_license_notices(spark):
    rows = spark.createDataFrame([(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "No license"), (3, None)], "id long, t string")
    assert [(r.text_id, r.license) for r in licenses.find_licenses(rows).collect()] == [(1, "MIT")]


def test_license_headers_in_comments(spark):
    header = ("Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and associated\n"
              "# documentation files (the 'Software'), to deal\n# in the Software without restriction")
    texts = ["# " + header, "code released under the MIT license, see LICENSE", "// SPDX-License-Identifier: MIT\nint a;"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    assert sorted((r.text_id, r.license) for r in licenses.find_licenses(rows).collect()) == [(0, "MIT"), (1, "MIT"), (2, "MIT")]


def test_toxicity_learns_terms_and_scores_odd_texts(spark):
    rng = random.Random(6)
    marks = [k % 4 == 0 for k in range(400)]
    texts = [words(rng, 60) + (" vexoid blatherer vexoids" if m else "") + " " + words(rng, 20) for m in marks]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    labels = spark.createDataFrame([(k, int(m)) for k, m in enumerate(marks) if k < 300], "id long, toxic int")
    model = toxicity.fit(rows, labels)
    scored = {r.id: r.toxicity for r in toxicity.score(rows, model).where("id >= 300").collect()}
    assert all((scored[k] >= 0.5) == marks[k] for k in scored)
    assert all(0 <= s <= 1 for s in model.scores(pa.array(ODD, pa.string())))
    none = toxicity.fit(rows, labels.where("toxic = 5"))
    assert 0 <= none.scores(pa.array(["a"]))[0] <= 1


def test_toxicity_learns_words_of_few_texts(spark):
    rng = random.Random(8)
    insults = ["vexoid", "blatherer", "gromple", "snurfwit", "quibnard", "fozzlewick", "drabkin", "yawpling"]
    marks = [k % 10 == 0 for k in range(600)]
    texts = [words(rng, 40) + f" {insults[k // 10 % 8]} " * 2 * m + " " + words(rng, 40) for k, m in enumerate(marks)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    labels = spark.createDataFrame([(k, int(m)) for k, m in enumerate(marks) if k < 400], "id long, toxic int")
    for size in (8000, 200):  # the smaller sample still holds all forty toxic texts
        scores = toxicity.fit(rows, labels, rows=size).scores(pa.array(texts[400:]))
        assert [s >= 0.5 for s in scores] == marks[400:]


def test_quality_separates_noise(spark):
    rng = random.Random(7)
    good = [k % 3 > 0 for k in range(300)]
    rows = [(k, words(rng, 80) if g else "buy!!! $$$ now " * 20, "en", f"s{k % 4}", 100) for k, g in enumerate(good)]
    rows += [(1000 + k, t, None, None, None) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good) if k < 200], "doc_id long, quality int")
    scores = {r.id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.5) == good[k] for k in range(200, 300))


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies to make this site better for everyone who visits.</div>
      <article><header><h1>A &amp; B</h1></header><p>First<br>line with <a href=y>a link</a> in it.<p>Second&nbsp;one.</article>
      <div id=comments><p>I liked this a lot, thank you for writing it down so clearly.</p></div><form>Name</form>
      <footer>Imprint</footer><script>if (a < b) { "</p>" }</script></body></html>"""
    rows = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<nav>Menu", "")], "id long, html string, text string")
    got = {r.id: r.text for r in page_text.extract_text(rows).collect()}
    assert got == {1: "A & B\nFirst line with a link in it.\nSecond one.", 2: "", 3: "", 4: ""}

"""Document operators against brute force, with odd rows. All texts, addresses and numbers are made up for the tests."""

import gzip
import random
import textwrap
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from balcao.llm import code_search, decontamination, licences, packing, pii, simhash, toxicity, warc
from balcao.llm.components import merge_labels

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, _rows int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1) for i, t in rows], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.mark.parametrize("block", [simhash.BLOCK, 3])
def test_near_duplicates_like_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(2)
    base = prose(rng, 400)
    near = [" ".join([*base.split()[: 390 + i % 9], *prose(rng, i % 3).split()]) for i in range(30)]
    texts = [None, "", " ", "one", "two words", *near, base, base, *(prose(rng, 50) for _ in range(40))]
    rows = [*enumerate(texts), (7, near[2]), (None, base), (None, None)]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = np.array([simhash.fingerprint(t and t.encode()) for _, t in rows], np.int64).view(np.uint64)
    labels = np.arange(len(rows))
    for i in range(len(rows)):
        j = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3)
        labels = merge_labels(labels, np.full(len(j), i), j)
    smallest = lambda label: min((rows[i][0] for i in np.flatnonzero(labels == label) if rows[i][0] is not None), default=None)
    want = sorted(((rows[i][0], smallest(label)) for i, label in enumerate(labels)), key=str)
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == want
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for d, c in want if c is not None}) and ids.count(None) == 2
    assert simhash.near_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_contamination_like_comparing_all_windows(spark):
    rng = random.Random(3)
    words = [prose(rng, 1) for _ in range(12)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", ".\n", "é "]) for _ in range(n))
    items = [(i, text(rng.choice([3, 5, 9, 10, 12, 25]))) for i in range(15)] + [(1, "?!"), (2, None), (3, text(11)), (3, "ABA cdc")]
    passages = [passage for _, passage in items if passage]
    bodies = [None, "", "...", "aba CDC", *(text(20) + rng.choice(passages)[:70] + text(5) if i % 2 else text(30) for i in range(40))]
    rows = [*enumerate(bodies), (5, bodies[5]), (None, bodies[7])]
    split = lambda t: [w.decode() for w in (t or "").encode().translate(decontamination._WORD_BYTES).split()]
    want = []
    for i, body in rows:
        doc, hit, found = split(body), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(len(p), 10)
            for k in range(len(p) - n + 1 if p else 0):
                for at in range(len(doc) - n + 1):
                    if doc[at : at + n] == p[k : k + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item))
        want.append((i, len(doc), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(documents(spark, rows), benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == sorted(want, key=str)
    clean = decontamination.without_contaminated(documents(spark, rows), benchmark)
    assert clean.count() == sum(not hits for _, _, hits, _ in want)
    assert decontamination.contamination(documents(spark, rows), benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (None, None),
        ("", ""),
        ("write to a.b@example.com or 10.0.0.1", "write to [EMAIL] or [IP]"),
        ("write to jane dot roe at example dot com", "write to [EMAIL]"),
        ("bob [at] mail.example.org!", "[EMAIL]!"),
        ("jоhn@exаmple.com", "[EMAIL]"),
        ("call plus one four one five five five five two six seven one", "call [PHONE]"),
        ("pay 4111 1111 1111 1111 now", "pay [CARD] now"),
        ("we met at noon. look at example.com", "we met at noon. look at example.com"),
    ],
)
def test_masked_texts(text, masked):
    assert pii.mask_text(text) == masked


# The addresses are made up for the test.
@pytest.mark.parametrize(
    "address",
    ["192[.]168[.]0[.]1", "192 dot 168 dot 0 dot 1", "192.168(dot)0 [.] 1", "one nine two dot one six eight dot zero dot one", "1 9 2 dot 1 6 8 dot 0 dot 1", "one two seven.0.0.one"],
)
def test_disguised_ip_addresses_are_masked(address):
    assert pii.mask_text(f"port eight zero, {address}, up") == "port eight zero, [IP], up"
    assert pii.mask_text(f"Rule 1 {address}.") == "Rule 1 [IP]."


@pytest.mark.parametrize("text", ["0.1 2.3 4.5 6 7", "300[.]1[.]1[.]1", "one point five, two point five", "3 dot 4 dot 5"])
def test_other_dotted_numbers_stay(text):
    assert pii.mask_text(text) == text


# The numbers and addresses are made up for the test.
@pytest.mark.parametrize(
    "text, masked",
    [
        ("call +1 415 five five five 2671 now", "call [PHONE] now"),
        ("plus one (four one five) five five five two six seven one", "[PHONE]"),
        ("card 4111 one one one one 1111 1111, ok", "card [CARD], ok"),
        ("card 4111 one one one two 1111 1111, ok", "card 4111 one one one two 1111 1111, ok"),
        ("+1 one, 22 and three 4 5 6", "+1 one, 22 and three 4 5 6"),
        ("mail joe\u200b@mail.com or j\u00adoe@\u2060mail.com", "mail [EMAIL] or [EMAIL]"),
        ("to a dot b dot c dot d dot e dot f dot g at mail dot com.", "to [EMAIL]."),
        ("x@a.com y dot z at b dot com", "[EMAIL] [EMAIL]"),
    ],
)
def test_partly_disguised_identifiers_are_masked(text, masked):
    assert pii.mask_text(text) == masked


@pytest.mark.parametrize("unit", ["1 dot ", "a dot ", "plus one ", "(1", "a@", "\u200b", "one (", "five 1 dot "])
def test_long_texts_of_near_misses_take_linear_time(unit):
    started = time.monotonic()
    pii.find_spans(unit * (500_000 // len(unit)))
    assert time.monotonic() - started < 20


def test_masked_table(spark):
    docs = documents(spark, [(1, "x a@b.co"), (1, "x a@b.co"), (None, None)])
    out = pii.masked(docs)
    assert out.columns == docs.columns and sorted(str(r.text) for r in out.collect()) == ["None", "x [EMAIL]", "x [EMAIL]"]


def test_masked_table_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "x a@b.co", "note", "z")], "doc_id long, text string, _source string, Fingerprint string")
    assert pii.masked(docs).collect() == [(1, "x [EMAIL]", "note", "z")]
    assert simhash.fingerprints(docs).columns == ["doc_id", "text", "_source", "fingerprint"]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 60) + (" you grumbold " if i % 4 == 0 else " ") + prose(rng, 9), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows[:300], (None, None, 0), (1, "", None)], "doc_id long, text string, label int")
    scorer = toxicity.fit(labelled)
    held = toxicity.score(spark.createDataFrame(rows[300:], labelled.schema), scorer)
    assert held.where((F.col("toxicity") >= 0.7) != (F.col("label") == 1)).count() <= 2
    assert 0 < scorer.score(None) == scorer.score("") < 0.7
    assert toxicity.fit(labelled.limit(0)).score("x") == 0.5


def test_packing_loses_nothing(spark):
    rng = random.Random(5)
    sizes = [rng.randrange(1, 65) for _ in range(500)]
    sequences = packing.best_fit_decreasing(sizes, 64)
    assert sorted(i for s in sequences for i in s) == list(range(500))
    assert max(sum(sizes[i] for i in s) for s in sequences) <= 64 and len(sequences) <= 1.05 * sum(sizes) / 64 + 1
    texts = [None, "", *(prose(rng, rng.randrange(1, 150)) for _ in range(50))]
    rows = packing.pack(documents(spark, enumerate(texts)), packing.ranks_path(), 64).collect()
    pieces = {}
    for r in rows:
        assert len(r.input_ids) == len(r.position_ids) == 64
        for doc, offset, start, end in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert r.position_ids[start:end] == list(range(end - start))
            pieces.setdefault(doc, []).append((offset, r.input_ids[start:end]))
    from balcao.llm import bpe

    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        codec = bpe.ByteBpe(f.read())
    joined = {doc: [t for _, p in sorted(parts) for t in p] for doc, parts in pieces.items()}
    assert joined == {i: np.frombuffer(codec.encode(t), "<u4").tolist() for i, t in enumerate(texts) if t}


@pytest.mark.parametrize("region", [(code_search.REGION_CODES, code_search.REGION_QUERIES), (20, 3)])
def test_code_search_like_brute_force(spark, monkeypatch, region):
    monkeypatch.setattr(code_search, "REGION_CODES", region[0])
    monkeypatch.setattr(code_search, "REGION_QUERIES", region[1])
    rng = np.random.default_rng(6)
    codes = np.concatenate([rng.integers(-(2**62), 2**62, 300), np.full(40, 12345), [-1, 0, 1]])
    table = spark.createDataFrame([*((i, int(c)) for i, c in enumerate(codes)), (999, None)], "id long, code long")
    got = code_search.nearest_codes(table, table.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect()
    for q in range(0, len(codes), 20):
        distances = np.bitwise_count(codes.view(np.uint64) ^ codes[q : q + 1].view(np.uint64))
        best = np.lexsort((np.arange(len(codes)), distances))[:10]
        assert [(r.id, r.distance) for r in got if r.query_id == q] == [(i, distances[i]) for i in best]
    assert code_search.nearest_codes(table.limit(0), table, 3).count() == 0


def test_warc_records(spark):
    html = '<title>A &amp; B</title><script>no</script><p>One<br>two <a href="/x">three</a><!-- no --><p>é'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + html.encode()
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", block), ("<urn:uuid:2>", None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary")
    made = {(r.refers_to, r.warc_type): r for r in warc.derive_records(responses).collect()}
    assert len(made) == 3
    text = made["<urn:uuid:1>", "conversion"]
    assert bytes(text.block).decode() == "A & B\nOne\ntwo three\né"
    assert text.source_headers == {"content-type": "text/html; charset=utf-8"} and text.source_payload_digest == warc.digest(html.encode())
    assert warc.record_bytes(text.asDict()).startswith(b"WARC/1.1\r\nWARC-Type: conversion\r\n")


def _chunked(body):
    return b"5;note=x\r\n" + body[:5] + b"\r\n" + b"%X\r\n" % len(body[5:]) + body[5:] + b"\r\n0\r\n\r\n"


def _packed(body, codec):
    out = pa.BufferOutputStream()
    with pa.CompressedOutputStream(out, codec) as stream:
        stream.write(body)
    return out.getvalue().to_pybytes()


_HTML = "<title>T</title><p>caf\u00e9 one<p>two".encode()


@pytest.mark.parametrize(
    ("headers", "body", "payload"),
    [
        ("Content-Encoding: gzip", gzip.compress(_HTML, mtime=0), gzip.compress(_HTML, mtime=0)),
        ("Content-Encoding: GZIP", gzip.compress(_HTML[:9]) + gzip.compress(_HTML[9:]), None),
        ("Content-Encoding: gzip", _HTML, _HTML),
        ("Content-Encoding: deflate", zlib.compress(_HTML), None),
        ("Content-Encoding: deflate", zlib.compress(_HTML)[2:-4], None),
        ("Content-Encoding: br", _packed(_HTML, "brotli"), None),
        ("Content-Encoding: zstd", _packed(_HTML, "zstd"), None),
        ("Transfer-Encoding: chunked", _chunked(_HTML), _HTML),
        ("Transfer-Encoding: chunked", _HTML, _HTML),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", _chunked(gzip.compress(_HTML, mtime=0)), gzip.compress(_HTML, mtime=0)),
    ],
)
def test_encoded_responses_give_their_text(headers, body, payload):
    made = warc.derivatives("<urn:uuid:1>", f"HTTP/1.1 200 OK\r\nContent-Type: Text/HTML\r\n{headers}\r\n\r\n".encode() + body)
    assert [(r[0], r[3].decode()) for r in made[1:]] == [("conversion", "T\ncaf\u00e9 one\ntwo")]
    assert payload is None or made[1][5] == warc.digest(payload)


def test_written_records_keep_digest_and_headers_of_their_source():
    names = ("warc_type", "record_id", "content_type", "block", "block_digest", "source_payload_digest", "source_headers")
    made = warc.derivatives("<urn:uuid:1>", b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\nhello")[1]
    record = dict(zip(names, made)) | {"refers_to": "<urn:uuid:1>", "target_uri": None, "warc_date": None}
    head = warc.record_bytes(record).partition(b"\r\n\r\n")[0].decode().split("\r\n")
    assert f"WARC-Refers-To-Payload-Digest: {warc.digest(b'hello')}" in head and "WARC-Refers-To-HTTP-Header: content-type: text/plain" in head


def test_licences_are_stated_or_inherited(spark):
    mit = licences.TEMPLATES[3][1]
    rows = [
        ("a/LICENSE", mit), ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/x.py", "code"),
        ("a/b/c/y.py", None), ("a/b/z.py", "code\n# Licensed under the Apache License, Version 2.0.\n"), ("q/n.py", "a licence to print"), (None, "x"), ("top.py", ""),
    ]
    found = {r.path: (r.licence, r.origin, r.stated_in) for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "notice", "a/LICENSE"), "a/b/COPYING": ("GPL-3.0", "notice", "a/b/COPYING"), "a/x.py": ("MIT", "inherited", "a/LICENSE"),
        "a/b/c/y.py": ("GPL-3.0", "inherited", "a/b/COPYING"), "a/b/z.py": ("Apache-2.0", "notice", "a/b/z.py"),
        "q/n.py": (None, "none", None), None: (None, "none", None), "top.py": (None, "none", None),
    }


def test_whole_licence_texts_and_wrapped_notices(spark):
    whole = {name: (licences.TEXTS / f"{name}.txt").read_text(encoding="utf-8") for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "MIT")}
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Person\n\n{text}") for name, text in whole.items()]
    wrapped = textwrap.wrap("Copyright (c) 2020 A. Person " + whole["MIT"].removeprefix("MIT License"), 76)
    rows += [("x/hash.py", "\n".join(f"# {line}" for line in wrapped) + "\nimport os\n"), ("x/star.c", "/*\n" + "\n".join(f" * {line}" for line in wrapped) + "\n */\nint x;\n")]
    # The terms of this licence are made up for the test.
    rows += [("MIT/own/LICENSE", "All rights reserved. Nobody may copy, read or run these files without a written contract."), ("MIT/own/a/b.py", "code"), ("MIT/c.py", "code")]
    found = {r.path: (r.licence, r.origin, r.stated_in) for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{name}/LICENSE": (name, "notice", f"{name}/LICENSE") for name in whole} | {
        "x/hash.py": ("MIT", "notice", "x/hash.py"), "x/star.c": ("MIT", "notice", "x/star.c"),
        "MIT/own/LICENSE": ("unknown", "notice", "MIT/own/LICENSE"), "MIT/own/a/b.py": ("unknown", "inherited", "MIT/own/LICENSE"),
        "MIT/c.py": ("MIT", "inherited", "MIT/LICENSE"),
    }


def test_tags_and_notices_of_other_licences_are_not_inherited(spark):
    tag = "# SPDX-License-Identifier: "
    # The name of the house licence is made up for the test.
    cases = {
        "agpl.py": (tag + "AGPL-3.0-only\ncode", "AGPL-3.0"), "either.py": (tag + "MIT OR Apache-2.0\ncode", "MIT OR Apache-2.0"),
        "denied.py": ("Not licensed under the MIT License.\ncode", "unknown"), "wrapped.py": ("# This file is not\n# licensed under the MIT License.\n", "unknown"),
        "house.py": ("// Licensed under the Grumbold House Terms 7, which see.\n", "unknown"), "points.py": ("# Licensed under the terms in the LICENSE file.\n", "MIT"),
        "but.py": ("Not licensed under the MIT License.\nLicensed under the Apache License, Version 2.0.\n", "Apache-2.0"),
        "both.py": (f"{tag}MIT\n{tag}GPL-2.0-or-later\n{tag}MIT\n", "GPL-2.0 AND MIT"), "plain.py": ("code", "MIT"),
    }
    rows = [("LICENSE", licences.TEMPLATES[3][1]), *((path, text) for path, (text, _) in cases.items())]
    files = spark.createDataFrame(rows + rows[:3], "path string, text string")
    found = licences.licences(files).collect()
    assert len(found) == len(rows) + 3 and {r.path: r.licence for r in found} == {path: want for path, (_, want) in cases.items()} | {"LICENSE": "MIT"}
    assert licences.licences(files.limit(0)).count() == 0


def test_long_white_space_is_packed_without_loss(spark):
    from balcao.llm import bpe

    texts = [" " * 1_000_000, "a" + "\n" * 300_000 + "b c", "x" + " \t" * 900 + "y  z", "w" * 100_000, "", None]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(1, texts[1], "en")], "doc_id long, text string, input_ids string")
    sequences = packing.pack(table, packing.ranks_path(), 256)
    pieces = {}
    for r in packing.packed_bytes(sequences).collect():
        ids, positions, ends = (np.frombuffer(c, "<i4") for c in (r.input_ids, r.position_ids, r.cu_seqlens))
        assert len(ids) == len(positions) == 256
        for doc, offset, start, end in zip(r.doc_ids, r.doc_offsets, ends, ends[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces.setdefault(doc, []).append((offset, ids[start:end].tolist()))
    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        codec = bpe.ByteBpe(f.read())
    for doc, text in enumerate(texts[:4]):
        copies = 2 if doc == 1 else 1
        got = [t for _, piece in sorted(pieces[doc])[::copies] for t in piece]
        assert got == np.frombuffer(codec.encode(text), "<u4").tolist()
    assert set(pieces) == {0, 1, 2, 3} and packing.packed_bytes(packing.pack(table.limit(0), packing.ranks_path())).count() == 0


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", "</a ", '<a href="', "<![CDATA[", "<?"])
def test_pages_of_unclosed_tags_take_linear_time(unclosed):
    started = time.monotonic()
    assert warc.page_text("<title>T</title><p>one" + unclosed * (1_000_000 // len(unclosed))) == ("T\none", "T", [])
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("width", [3, 64, 128, 130])
def test_search_by_all_signs_like_brute_force(spark, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(20, width))
    vectors = np.concatenate([centres[rng.integers(0, 20, 300)] + rng.normal(size=(300, width)) * 0.4, centres[:1], centres[:1]])
    rows = [*((i, v.tolist(), "x") for i, v in enumerate(vectors)), (0, vectors[0].tolist(), "x"), (900, None, "x"), (920, [], "x")]
    table = spark.createDataFrame(rows, "id long, embedding array<double>, distance string").withColumn("code", code_search.sign_code())
    got = code_search.nearest_codes(table, table.where("id % 20 = 0"), 7).distinct().orderBy("query_id", "rank").collect()
    signs = vectors > 0
    for q in range(0, len(vectors), 20):
        distances = (signs != signs[q]).sum(axis=1)
        best = np.lexsort((np.arange(len(vectors)), distances))[:7]
        assert [(r.id, r.distance) for r in got if r.query_id == q] == [(i, distances[i]) for i in best]
    assert {r.query_id for r in got} == set(range(0, len(vectors), 20))

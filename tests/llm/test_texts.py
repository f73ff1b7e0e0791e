"""Operators on single documents against plain re-statements of what they return."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import licenses, line_dedup, pii, quality, texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def kept_lines(all_texts, min_documents):
    """(kept text, lines, dropped lines) of each text, by counting whole line keys."""
    def key(line):
        return line.strip(SPACE).translate(LOWER)
    found = Counter(k for t in all_texts for k in {key(x) for x in t.split("\n")} if k)
    out = []
    for text in all_texts:
        lines = text.split("\n")
        kept = [x for x in lines if found[key(x)] < min_documents]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_common_lines_of_the_corpus(corpus):
    docs, by = corpus
    got = by_id(line_dedup.line_dedup_report(docs))
    want = dict(zip(by, kept_lines(list(by.values()), 10)))
    assert sum(dropped for _, _, dropped in want.values()) > 0
    assert {i: (r.kept_sha256, r.n_lines, r.n_dropped) for i, r in got.items()} == \
        {i: (sha(text), n, dropped) for i, (text, n, dropped) in want.items()}


def test_common_lines_of_odd_rows(make_docs, odd_rows):
    rows = odd_rows + [(10 + k, f"own {k}\n  MENU \t\nÉ\nmenu\n") for k in range(3)]
    out = line_dedup.drop_common_lines(make_docs(rows, kept="x", places=1, n_lines=7), min_documents=3)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept", "places", "n_lines"]
    want = kept_lines([t or "" for _, t in rows], 3)
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == \
        sorted((i or 0, text) for (i, _), (text, _, _) in zip(rows, want))
    assert "MENU" not in "".join(r.text for r in out.collect())


def test_text_statistics():
    text = "a b c x a b c\nsame line\nsame line\n\n\n# *$ é"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    assert quality.text_statistics(text) == (len(words), sum(map(len, words)), 3, 1, len(covered))
    assert quality.text_statistics("") == (0, 0, 0, 0, 0)


def test_quality_separates_labelled_documents(spark, corpus, mid_dir):
    docs, _ = corpus
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = quality.quality_report(docs, labels).join(labels, "doc_id").where("NOT base_failed").collect()
    right = [row.kept == (row.quality == 1) for row in rows]
    assert len(rows) > 100 and np.mean(right) > 0.97


def test_quality_of_odd_rows(spark, make_docs, odd_rows):
    labels = spark.createDataFrame([(4, 1, 0), (None, 1, None), (99, None, 1)], "doc_id bigint, quality int, toxic int")
    docs = make_docs(odd_rows, trusted="x", score=1.0, doc=2)
    rows = quality.quality_report(docs, labels).collect()
    assert len(rows) == len(odd_rows) and not any(r.kept for r in rows if r.doc_id != 5)
    kept = quality.keep_good_documents(docs, labels.limit(0))
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] in ([], [5])
    assert quality.quality_report(docs.limit(0), labels).count() == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and pii.luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}
# Made-up personal data and credentials.
TRICKY = [
    "a@b@c.de.", "x@y.zz_w@v.uu", "@a.b c@d", "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.256", "+1 (414) 555-7134 + 22 +1-",
    "4111 1111 1111 1111 4111-1111-1111-1112 0000000000000", "é 1.1.1.1é+49 30 1234567é a.b+c@d-e.f-g",
    "....@x.y %@1.2", "12 34", "mail a@b.c, ip 1.2.3.4", "0001.002.3.4", "9" * 3000, "a" * 3000 + "@",
]


@pytest.mark.parametrize("text", TRICKY)
def test_common_kinds_match_their_plain_patterns(text):
    want = {(m.start(), kind, m.end()) for kind, (pattern, valid) in BASE.items()
            for m in re.finditer(pattern, text) if valid(m[0])}
    assert {s for s in pii.find_spans(text) if s[1] in pii.BASE_KINDS} == want


def test_context_and_checksums():
    found = {kind for _, kind, _ in pii.find_spans('token = "24be64439e3e49cf46b2d7c90f3602a3" and DE89 3704 0044 0532 0130 00')}
    assert found == {"secret", "iban"}  # both made up
    assert not pii.find_spans("see 24be64439e3e49cf46b2d7c90f3602a3, part 123-45-6789, DE88 3704 0044 0532 0130 00")


# Made-up account numbers and credentials.
@pytest.mark.parametrize("before, kind, value, after", [
    ("IBAN ", "iban", "DE89 3704 0044 0532 0130 00", " BIC COBADEFF"),
    ("REF AB12 3456 ", "iban", "DE89 3704 0044 0532 0130 00", " 17 EUR"),
    ("", "iban", "GB82WEST12345698765432", " DE"),
    ("password: ", "secret", "hunter2", ", thanks"),
    ("api_key=", "secret", "a1B2" * 80, "\n"),
    ("password: ", "secret", "correct-horse!battery9", " and more"),
    ("pwd=", "secret", "P@ssw0rd!23", ""),
    ("password: ", "secret", "letmein", "\n"),
    ("The password is ", "secret", "hunter2", "."),
    ('"password": "', "secret", "two words, 1 quote", '", "user": "x"'),
])
def test_whole_values_are_found(before, kind, value, after):
    found = [s for s in pii.find_spans(before + value + after) if s[1] == kind]
    assert found == [(len(before), kind, len(before) + len(value))]


def test_talk_about_passwords_is_no_password():
    assert not pii.find_spans("Your password is required. The password must be long; passwords: see below\npassword:\n")
    assert not pii.find_spans("The password is wrong, and the password must have 8 characters.")


def test_masking_keeps_all_else(make_docs, odd_rows):
    docs = make_docs([*odd_rows, (7, "write a.b@c.de or 10.0.0.1 now")], spans="x", masked=1)
    out = pii.mask_pii(docs)
    assert out.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text) for r in out.collect())
    assert (7, "write <email> or <ip> now") in got
    assert [x for x in got if x[0] != 7] == sorted((i or 0, t or "") for i, t in odd_rows)
    assert pii.pii_report(docs.limit(0)).count() == 0


def test_personal_data_report(corpus):
    docs, by = corpus
    got = by_id(pii.pii_report(docs))
    order = list(BASE)
    for i, text in by.items():
        if len(text) > 20_000 or not re.search("[0-9@]", text):
            continue
        spans = sorted((m.start(), order.index(k), k, m.end()) for k, (p, ok) in BASE.items()
                       for m in re.finditer(p, text) if ok(m[0]))
        assert got[i].base_sha256 == sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in spans))


def test_license_report(corpus):
    docs, by = corpus
    got, found = by_id(licenses.license_report(docs)), 0
    for i, text in by.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        found += bool(row.labels)
    assert found


def test_notices_match_a_brute_force_containment():
    rng = np.random.default_rng(0)
    templates = {"a": "one two three four five", "b": "two two six", "c": "seven"}
    vocabulary = "one two three four five six seven eight nine".split()
    frequency = {w.encode(): int(rng.integers(9)) for t in templates.values() for w in t.split()}
    for containment in (0.5, 0.8, 1.0):
        index = licenses.TemplateIndex(templates, frequency, containment)
        for _ in range(300):
            line = rng.choice(vocabulary, rng.integers(0, 7)).tolist()
            want = {k: len(set(t.split()) & set(line)) / len(set(t.split())) for k, t in templates.items()}
            want = {k: v for k, v in want.items() if v >= containment}
            assert index.search([w.encode() for w in line]) == pytest.approx(want)


def test_notices_wrapped_over_lines(make_docs):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    mpl = ("own line\n/* This Source Code Form is subject to the terms of the Mozilla Public\n"
           " * License, v. 2.0. If a copy of the MPL was not distributed */")
    far = "Redistribution and use in source\n" + "other words\n" * 20 + "binary forms with or without modification are permitted"
    whole = licenses.TEMPLATES["bsd"]
    rows = by_id(licenses.scan_licenses(make_docs([(1, bsd), (2, mpl), (3, far), (4, f"x\n{whole}\nand so on")]))
                 .select("doc.doc_id", "notices"))
    assert {i: [tuple(n) for n in r.notices] for i, r in rows.items()} == {
        1: [(0, "bsd", 1.0)], 2: [(1, "mpl-2.0", 1.0)], 3: [], 4: [(1, "bsd", 1.0)]}


def test_license_scan_of_odd_rows(make_docs, odd_rows):
    rows = licenses.license_report(make_docs([*odd_rows, (8, "All\nRIGHTS, reserved")], notices=1, phrases=2)).collect()
    assert len(rows) == len(odd_rows) + 1
    assert [(r.doc_id, r.labels, r.score) for r in rows if r.labels] == [(8, "reserved", 1.0)]


def test_slices_hold_bounded_text():
    batch = pa.RecordBatch.from_pydict({"text": ["x"] * 10 + ["y" * 50, "", "z" * 9]})
    parts = list(texts.sliced([batch, batch.slice(0, 0)], max_bytes=10))
    assert [t for p in parts for t in p.column("text").to_pylist()] == batch.column("text").to_pylist()
    assert all(len(p) == 1 or sum(map(len, p.column("text").to_pylist())) <= 10 for p in parts)
    data, ends = texts.utf8(batch.column("text").slice(9, 3))
    assert bytes(data) == b"x" + b"y" * 50 and ends.tolist() == [0, 1, 51, 51]


def test_checksum_of_ids_is_that_of_zlib(spark):
    row = spark.range(1).select(F.crc32(F.lit(b"\x01\x00\x00\x00")).alias("c")).first()
    assert row.c == zlib.crc32(b"\x01\x00\x00\x00")


@pytest.mark.parametrize("line, labels", [
    ("Licensed under the Mozilla Public License, Version 2.0", {"mpl"}),
    ("Released under the Apache License", {"apache"}),
    ("Released under the GPL license", {"gpl-name"}),
    ("Released under the MIT License", {"mit"}),
    ("Released under the\nMIT License", {"mit"}),
    ("Licensed under the Apache License, Version 2.0", {"apache", "apache-2.0"}),
    ("Sold under the licence of the city", set()),
])
def test_notices_need_their_telling_words(line, labels):
    words = {w for t in licenses.TEMPLATES.values() for w in licenses.words_of(t)}
    index = licenses.TemplateIndex(licenses.TEMPLATES, dict.fromkeys(words, 1), 0.8, licenses.TELLING)
    assert {n["label"] for n in licenses.find_notices(index, line, licenses.words_of(line))} == labels


def test_long_texts_come_in_small_batches(make_docs):
    docs = make_docs((k, "long text " * 5_000) for k in range(400)).coalesce(1)

    def sizes(batches):
        for batch in batches:
            size = pa.array([batch.column("text").nbytes])
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(0, 1), size], names=["doc", "size"])

    rows = texts.map_texts(docs, sizes, "size bigint").collect()
    assert sum(row["size"] for row in rows) > 20_000_000
    assert max(row["size"] for row in rows) < 5_000_000

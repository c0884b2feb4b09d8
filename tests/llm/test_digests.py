"""Counts and digests that the corpus jobs return, against plain Python over whole tables."""

import hashlib
import re

import pytest

from ledgerflow.llm import personal_data, queries
from tests.llm.test_exact import ADDRESS, BASE_SECRETS, CARD, EMAIL, PHONE


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secret_spans(text):
    found = [
        (m.start(), order, m.end())
        for order, (_, pattern, group, least) in enumerate(BASE_SECRETS)
        for m in re.finditer(pattern, text)
        if len(m[group]) >= least
    ]
    return [(("assign", "access", "hex")[order], start, end) for start, order, end in sorted(found)]


def personal_spans(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    checks = [
        (EMAIL, lambda m: True),
        (ADDRESS, lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (CARD, lambda m: 12 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), order, m.end()) for order, (kind, ok) in enumerate(checks) for m in kind.finditer(text) if ok(m)]
    return [(("email", "ip", "card", "phone")[order], start, end) for start, order, end in sorted(found)]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.mark.parametrize(
    ("job", "kinds", "plain"),
    [
        (queries.document_secrets, ("assign", "access", "hex"), secret_spans),
        (queries.document_personal_data, ("email", "ip", "card", "phone"), personal_spans),
    ],
)
def test_spans(spark, folder, texts, job, kinds, plain):
    found = job(spark, folder).collect()
    assert {r.doc_id for r in found} == set(texts)
    hits = 0
    for r in found:
        expected = plain(texts[r.doc_id])
        listed = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(e[0] == kind for e in expected) for kind in kinds]
        assert r.base_sha256 == sha256(",".join(listed))
        assert [s for s in r.spans.split(",") if s.split(":")[0] in kinds] == listed
        hits += len(listed)
    assert hits


def test_texts_without_repeats(spark, folder, texts):
    seen, expected = set(), {}
    for doc in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc])
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        expected[doc] = (len(words), len(gone), sha256(kept))
    found = queries.documents_without_repeats(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
    assert any(removed for _, removed, _ in expected.values())

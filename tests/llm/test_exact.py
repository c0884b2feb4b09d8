"""Operators with an exact answer, against plain Python on small made-up rows that include odd ones."""

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, packing, passages, personal_data, secrets, simhash
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.text_statistics import add_counts

SCHEMA = "doc_id long, text string, words string, spans long"  # the last two clash with names used inside
EMPTY = [(900, None), (901, ""), (902, " \n\t "), (None, "a text without an id"), (903, "one"), (903, "one")]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)


def prose(rng, n, size=400):
    return " ".join(rng.choice(["the", "of", f"w{rng.randrange(size)}", f"v{rng.randrange(size)}"]) for _ in range(n))


def test_counts(spark):
    rng = random.Random(1)
    rows = EMPTY + [(i, prose(rng, rng.randrange(200), 5).replace("the", "a\nb\na\n#")) for i in range(40)]
    rows += [(50, "a a a a"), (51, "x\x85y   z"), (52, "q r s q r s"), (53, "long " * 5000)]
    for r in add_counts(documents(spark, rows), "text").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert tuple(r.counts)[:5] == expected


def plain_components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(60, 99)]
    label = plain_components(100, links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: label[x] for pair in links if pair[0] != pair[1] for x in pair}


@pytest.mark.parametrize("chunk", [3, 1 << 13])
def test_bit_sliced_search_finds_every_link(chunk):
    rng = np.random.default_rng(3)
    groups = []
    for size in (1, 2, 63, 64, 65, 200):
        centre = rng.integers(0, 2**63, size=max(1, size // 6))
        values = {int(rng.choice(centre)) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 5)))) for _ in range(size)}
        groups.append(sorted(values))
    starts = np.cumsum([0, *map(len, groups)])[:-1]
    root = simhash.link_groups(np.array(sum(groups, []), np.uint64), starts, 3, chunk)
    for begin, values in zip(starts, groups, strict=True):
        near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
        label = plain_components(len(values), near)
        mine = root[begin : begin + len(values)]
        assert len(set(zip(label, mine))) == len(set(label)) == len(set(mine))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rng = random.Random(4)
    rows = list(EMPTY)
    for i in range(20):
        text = prose(rng, 300)
        rows += [(10 * i + k, text.replace(f"w{k}", "Changed") if k else text) for k in range(6)]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    label = plain_components(len(rows), near)
    smallest = {c: min((rows[i][0] for i in range(len(rows)) if label[i] == c and rows[i][0] is not None), default=None) for c in label}
    expected = Counter((rows[i][0], f"{prints[i]:016x}", smallest[label[i]]) for i in range(len(rows)))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "words", "spans"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(smallest.values()))


def test_each_class_keeps_a_row_also_without_ids_of_its_own(spark):
    rng = random.Random(9)
    texts = [prose(rng, 100) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[2])]
    kept = simhash.keep_one_of_each(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter({(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])})


def test_benchmark_leaks(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 20 + i)) for i in range(12)] + [(20, "too Short"), (21, None), (None, "x " * 9), (22, " "), (23, "w1")]
    # Texts that repeat themselves, in the item and in the documents.
    items += [(30, prose(rng, 60) + " ha" * 15), (31, prose(rng, 40, 2)), (32, "again and again " * 9)]
    rows = [*EMPTY, (200, f"{prose(rng, 9)} too\tshort {prose(rng, 9)}"), (201, "too shorter short"), (202, "again and again " * 20)]
    matched = [(i, text) for i, text in items if i is not None and text and text.strip()]
    for i in range(60):
        item = rng.choice(items[:12] + items[-3:] * 3)[1].split()
        for _ in range(rng.randrange(4)):
            item[rng.randrange(len(item))] = "other"
        rows.append((i, f"{prose(rng, 80)} {' '.join(item).upper()}\n{prose(rng, 30)}" if i % 3 else prose(rng, 90)))
    # Documents shorter than the item: one word less is still a repeat, half of it is not.
    rows += [(100 + i, " ".join(text.split()[: -1 - i])) for i, text in items[:12]]
    rows += [(120, " ".join(items[11][1].split()[1:])), (121, " ".join(items[11][1].split()[:15]))]

    def shingles(words, size):
        return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))

    expected = set()
    for doc, text in rows:
        words = (text or "").lower().split()
        for item, item_text in matched:
            own = item_text.lower().split()
            size = min(5, len(own))
            for at in range(max(1, len(words) - len(own) + 1)):
                a, b = shingles(words[at : at + len(own)], size), shingles(own, size)
                if a & b and (a & b).total() >= 0.8 * (a | b).total():
                    expected.add((doc, item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert {(100, 0), (120, 11), (200, 20), (202, 32)} <= expected and (121, 11) not in expected and (201, 20) not in expected
    clean = decontaminate.drop_leaks(documents(spark, rows), benchmark)
    assert Counter(r.doc_id for r in clean.collect()) == Counter(d for d, _ in rows if d not in {e[0] for e in expected})
    assert decontaminate.find_leaks(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_a_benchmark_index_stays_small():
    rng = random.Random(8)
    items = [(i, prose(rng, 150, 20_000)) for i in range(1500)]
    size = sum(len(text) for _, text in items)
    tracemalloc.start()
    index = decontaminate.BenchmarkIndex(items)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 10 * size and index.matches(items[7][1])[0][:2] == (7, 1.0)


# Made-up credentials.
SECRETS = [
    (1, "é password = 'hunter2hunter2' and API_KEY:abcdefgh1234 token=short"),
    (2, "AKIA" + "ABCD1234" * 2 + " AKIASHORT " + "0123456789abcdef" * 2),
    (3, "secret: " + "deadbeef" * 4),
]


def test_secrets_are_scanned_once_and_joined_to_all_copies(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = EMPTY + SECRETS + [(11, SECRETS[0][1]), (12, SECRETS[0][1])]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.scan(documents(spark, rows), ledger).collect()}
    assert found[1] == found[11] == found[12] == [("assign", 2, 28), ("assign", 34, 54)]
    assert [s[0] for s in found[2]] == ["access", "hex"] and found[3] == [("assign", 0, 40), ("hex", 8, 40)]
    assert found[900] == found[None] == []
    # A row repeated whole is the one case that is scanned twice.
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for _, t in rows}) + 1
    clean = secrets.redact(documents(spark, [*rows, (13, "new text")]), ledger)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[1] == "é [SECRET]' and [SECRET] token=short" and texts[3] == "[SECRET]"
    assert texts[13] == "new text" and texts[900] is None and clean.columns == ["doc_id", "text", "words", "spans"]
    assert spark.read.parquet(ledger).count() == scanned + 1


BASE_SECRETS = [  # kind, pattern, group whose length counts, least length
    ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def test_secrets_equal_patterns_over_the_whole_text():
    rng = random.Random(12)
    parts = ["token", "Api_KEY", "password", "passwd", "Secret", '"', "'", " ", ":", "=", "abcd", "12345678", "AKIA", "ABCDEFGH" * 2, "é", "\n", "0123456789abcdef", "-", ".", "eyJabcdefghijkl"]
    token = re.compile(r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(16)))
        expected = [
            (m.start(), order, m.end())
            for order, (_, pattern, group, least) in enumerate(BASE_SECRETS)
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        ]
        expected += [(m.start(), 4, m.end()) for m in token.finditer(text)]
        kinds = ["assign", "access", "hex", "private_key", "web_token"]
        assert [tuple(s.values()) for s in secrets.find_secrets(text)] == [(kinds[k], a, b) for a, k, b in sorted(expected)]


@pytest.mark.parametrize("part", ["eyJabcdefghijklmno-", "token=abcdefgh1 ", "-----BEGIN A", "eyJabcdefghij.", "password    "])
def test_secrets_in_very_long_texts_take_linear_time(part):
    text = part * (10_000_000 // len(part))
    begin = time.perf_counter()
    spans = secrets.find_secrets(text)
    assert len(secrets.cut_out(text, spans, "")) <= len(text)
    assert time.perf_counter() - begin < 60  # a quadratic scan would take hours


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def test_personal_data_equals_patterns_over_the_whole_text():
    rng, cues = random.Random(6), personal_data.build_cues()
    parts = "a b _ @ . .com 1 2 4111111111111111 - + ( ) 1.2.3.4 x@y.de é 00 255".split(" ") + [" ", "\n", "+49 170 1234567"]

    def digits(text):
        return re.sub("[^0-9]", "", text)

    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
        spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := digits(m[0])) <= 19 and personal_data.passes_luhn(d)]
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
        expected = [(personal_data.BASE_KINDS[k], a, b) for a, k, b in sorted(spans)]
        found = [tuple(s.values()) for s in personal_data.find_personal_data(text, cues)]
        assert [s for s in found if s[0] in personal_data.BASE_KINDS] == expected


def test_personal_data_adds_accounts_and_logins(spark):
    rows = [*EMPTY, (1, "IBAN DE89 3704 0044 0532 0130 00, then ftp://user:pw@host/")]  # a published example account
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.scan(documents(spark, rows)).collect()}
    assert found[1] == ["iban", "login"] and found[900] == []


@pytest.mark.parametrize(
    "text, kind, value",
    [  # published example accounts and documentation addresses
        ("account DE89 3704 0044 0532 0130 00 then", "iban", "DE89 3704 0044 0532 0130 00"),
        ("Iban: de89370400440532013000.", "iban", "de89370400440532013000"),
        ("xDE89370400440532013000", None, None),
        ("DE89370400440532013001", None, None),
        ("Tel: (030) 123-4567, or", "tel", "(030) 123-4567"),
        ("from 2001:db8::ff00:42:8329.", "ipv6", "2001:db8::ff00:42:8329"),
        ("2001:db8:1:2:3:4:5:6", "ipv6", "2001:db8:1:2:3:4:5:6"),
        ("at 10:30:45 std::deadbeef a::b", None, None),
        (f"ftp://user:{'x' * 500}@host", "login", f"user:{'x' * 500}"),
    ],
)
def test_other_personal_data(text, kind, value):
    found = [s for s in personal_data.find_personal_data(text, personal_data.build_cues()) if s["kind"] not in ("card", "phone", "ip")]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found] == ([(kind, value)] if kind else [])


@pytest.mark.parametrize("part", ["DE8", "a:", "://a:b", "tel:1 ", "1.", "+1 ", "a@b.", "IBAN DE89 3704 "])
def test_personal_data_in_very_long_texts_takes_linear_time(part):
    begin = time.perf_counter()
    personal_data.find_personal_data(part * (2_000_000 // len(part)), personal_data.build_cues())
    assert time.perf_counter() - begin < 60  # a quadratic scan would take hours


def test_accounts_end_before_the_words_that_follow():
    cues, account = personal_data.build_cues(), "DE89 3704 0044 0532 0130 00"  # a published example account
    for number in (account, account.replace(" ", "")):
        for after in ("", " BIC: COBADEFFXXX", " 2024 paid", " AND MORE", ", then", " Paid"):
            found = personal_data.find_personal_data(f"IBAN: {number}{after}", cues)
            assert [(s["start"], s["end"]) for s in found if s["kind"] == "iban"] == [(6, 6 + len(number))], after
    wrong = personal_data.find_personal_data(f"IBAN: {account[:-1]}1 BIC", cues)
    assert "iban" not in {s["kind"] for s in wrong}


@pytest.mark.parametrize("gathered", [passages.GATHERED_PLACES, 3])
def test_repeated_passages(spark, monkeypatch, gathered):
    monkeypatch.setattr(passages, "GATHERED_PLACES", gathered)
    rng = random.Random(7)
    shared = [prose(rng, n) for n in (19, 20, 21, 60)]
    rows = [(i, f"{prose(rng, 30)} {rng.choice(shared)} {rng.choice(shared)}\n{prose(rng, 10)}") for i in range(60)]
    rows += [r for r in EMPTY if r[0] is not None] + [(70, rows[3][1]), (71, "a " * 50), (72, "b c " * 3000)]
    seen, expected = set(), {}
    for doc, text in sorted(dict(rows).items()):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = passages.remove_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert len(found) == len(rows)


def test_different_texts_without_ids_are_different_documents(spark):
    rng = random.Random(17)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(3)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (1, texts[1]), (2, texts[2])]
    found = passages.remove_repeats(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_removed) for r in found) == Counter([(None, 0)] * 3 + [(1, 40), (2, 0)])


def test_passages_with_partly_equal_hashes_stay(spark):
    # The hashes of these two passages share an anchor and their lower 40 bits.
    same = "w1685 w339 w2528 w1264 w660 w1758 w453 w62 w0 w1 w2 w3 w4 w5 w6 w7 w8 w9"
    found = passages.remove_repeats(documents(spark, [(1, f"{same} w1716 w236"), (2, f"{same} w47 w954")])).collect()
    assert [r.n_removed for r in found] == [0, 0]


def test_packing_holds_every_token_once(spark):
    rng = random.Random(8)
    path = packing.default_tokenizer()
    model = tokenizers.Tokenizer.from_file(path)
    odd = "İstanbul xİ. don't I'LL áb́ ... x1y2.z3 ½ 日本語、 a\x85b <|endoftext|>x ẞ ΑΣ."
    rows = EMPTY[:3] + [(i, prose(rng, rng.randrange(1, 400))) for i in range(80)] + [(200, odd), (201, prose(rng, 9000))]
    pieces, sequences = defaultdict(list), defaultdict(list)
    found = packing.pack(documents(spark, rows), path).collect()
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in rows:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= packing.SEQUENCE_TOKENS
    assert sum(r.length for r in found) > 0.8 * packing.SEQUENCE_TOKENS * len(sequences)


def test_empty_tables(spark, tmp_path):
    none = documents(spark, EMPTY).limit(0)
    assert simhash.near_duplicates(none).count() == passages.remove_repeats(none).count() == 0
    assert secrets.scan(none, str(tmp_path / "none")).count() == personal_data.scan(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert none.select(F.count("*")).first()[0] == 0

"""Rule spans against the plain patterns; context finds what the rules miss."""

from __future__ import annotations

import hashlib
import re

from regiograph.llm.personal_data import base_spans, find_personal_data, passes_luhn, personal_data_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


# All addresses and numbers below are made up for the test.
ODD = ["", "a@b.c@d.e", "@b.c@d.e", "x@y", "a@@b.cc", "1.2.3.4.5.6.7.8", "256.1.1.1 0001.2.3.004", "..@a-b.c-d.", "é@a.bc z@a.b.", "+1+2 345 678 901",
       "+49 (30) 1234-5678 4111 1111 1111 1111", "4111-1111-1111-1111", "4111  1111", "+1 23", "a.b+c%d@e.f, g@h.i;j@k.l", "1" * 3000, "a" * 3000 + "@b.c", "😀 a@b.cd 1.1.1.1"]


def test_rules_match_plain_patterns():
    for text in ODD:
        assert [f"{k}:{a}:{b}" for a, b, k in base_spans(text)] == plain(text), text


def test_documents_match_plain_patterns(spark, data_root):
    for size in ("sf0.001", "odd"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{size}/documents.parquet").collect()}
        rows = personal_data_spans(spark, f"{data_root}/{size}").collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        for r in rows:
            want = plain(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert set(want) <= set(r.spans.split(",")) | {""}
            assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.startswith(k) for s in want) for k in PLAIN)


def test_context_finds_numbers_that_run_together(spark):
    seeds = [(i, f"call +1 (555) 010-{1000 + i} now") for i in range(30)]
    cards = [(100 + i, f"paid {n} today") for i, n in enumerate(n for n in range(4111111111110000, 4111111111111000) if passes_luhn(str(n)))]
    both = "call +1 (555) 010-9999 4111111111111111 now"
    odd = [(900, both), (900, both), (901, None), (902, ""), (903, "serial 123456789012 part 4111111111111112")]
    df = spark.createDataFrame([(*r, "x") for r in seeds + cards + odd], "doc_id long, text string, row string")
    rows = find_personal_data(df).collect()
    assert len(rows) == len(seeds + cards + odd)
    got = {r.doc_id: [(both[s.start:s.end], s.kind) for s in r.spans] for r in rows}
    assert got[900] == [("+1 (555) 010-9999", "phone"), ("4111111111111111", "card")]
    assert not got[901] and not got[902] and not got[903]
    assert find_personal_data(df.limit(0)).count() == 0


def test_context_finds_numbers_in_a_new_form(spark):
    """National numbers are known by the words beside them, and a known number in any form."""
    texts = [f"call +1 (555) 010-{1000 + i} now" for i in range(60)]  # numbers made up for the test
    cases = {"please call (017) 555-7713 today": ["(017) 555-7713"], "please call 030 1234 5678 today": ["030 1234 5678"],
             "or 1-555-010-1004 instead": ["1-555-010-1004"], "part 030 1234 5679 is sold out": [], "call 12 people": []}
    df = spark.createDataFrame(list(enumerate([*cases, *texts])), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_personal_data(df).collect()}
    for i, (text, want) in enumerate(cases.items()):
        assert [(text[a:b], kind) for a, b, kind in got[i]] == [(w, "phone") for w in want]

"""Identifiers equal a plain scan with regular expressions; revealing words need two contexts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from trendlines.llm import identifiers, jobs

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        twice = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return True


def plain_scan(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in KINDS.items()
            for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]


def odd_texts() -> list[str | None]:
    """Random texts from the characters that identifiers are made of, and hand-written ones, all made up."""
    rng = random.Random(5)
    texts: list[str | None] = ["".join(rng.choices("ab@.1234567890+-() é_\U0001F600", k=rng.randrange(60))) for _ in range(400)]
    texts += ["".join(rng.choices(["4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "300.1.1.1", ".007", "0000001.2.3.255",
                                   "+1 (555) 010-9999", "a@b.co", "a@b.c_d@e.f", " ", "\n", ",", "x"], k=12)) for _ in range(200)]
    return texts + [None, "", "a" * 50_000, "a." * 20_000 + "@", "1" * 30_000, "x@y" + ".z" * 20_000]


def test_spans_equal_a_plain_scan(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in identifiers.scan(docs).collect()}
    for i, text in enumerate(texts):
        got = [f"{k}:{s['start']}:{s['end']}" for k in KINDS for s in found[i][k]]
        assert got == plain_scan(text), repr(text)[:200]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_digests(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want = sorted((r["doc_id"] is None, r["doc_id"] or 0, hashlib.sha256(",".join(plain_scan(r["text"])).encode()).hexdigest())
                  for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["base_sha256"]) for r in jobs.personal_data(spark, folder).collect())
    assert got == want


def test_short_and_long_runs_of_digits_equal_a_plain_scan(spark):
    # Made-up numbers around the lengths from which a run of digits can be a card.
    rng = random.Random(3)
    texts = ["".join(rng.choice(["", "", "-", " ", "  "]) * (i > 0) + rng.choice("0123456789") for i in range(n)) for n in range(1, 45) for _ in range(12)]
    texts += [f"{a}{'0' * n}.{b}.1.1{c}" for a in ("", "5", "x", ".") for b in ("7", "256") for c in ("", ".9", ".9.9.9.9", "0") for n in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in identifiers.scan(docs).collect():
        assert [f"{k}:{s['start']}:{s['end']}" for k in KINDS for s in r[k]] == plain_scan(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_texts_are_searched_and_hashed_once(spark):
    def plan(df) -> str:
        return df._jdf.queryExecution().optimizedPlan().toString()

    docs = _made_up_corpus(spark)
    assert plan(identifiers.disclosures(docs)).count(identifiers.TERM) == 1
    # Keys stand below the generator, which repeats its rows for each word.
    lines = plan(identifiers._held_terms(docs, "doc_id", "text")).splitlines()
    generator = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert not any("xxhash64(doc_id" in line for line in lines[:generator])
    assert any("xxhash64(doc_id" in line for line in lines[generator:])


def _made_up_corpus(spark):
    # Made-up people and addresses: one surname stands only beside one address, in two contexts.
    texts = ["Write to Quillfeather at desk@example.org before noon on any working day",
             "yesterday desk@example.org was answered by Quillfeather from the office",
             "write to the office at front@example.org before noon",
             "the office was closed yesterday", None, ""]
    texts += [f"the office of number {i} opens before noon on any working day" for i in range(40)]
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, share long")


def test_revealing_words_are_found_and_replaced(spark):
    docs = _made_up_corpus(spark)
    terms = {r["doc_id"]: [(t["start"], t["end"]) for t in r["terms"]] for r in identifiers.scan(docs).collect()}
    assert terms[0] == [(9, 21)] and terms[1] == [(43, 55)]
    assert not any(terms[i] for i in terms if i > 1)
    clean = {r["doc_id"]: r for r in identifiers.sanitise(docs).collect()}
    assert clean[0]["text"] == "Write to <removed> at <email> before noon on any working day"
    assert clean[2]["text"] == "write to the office at <email> before noon"
    assert clean[3]["text"] == "the office was closed yesterday" and clean[4]["text"] is None and clean[5]["text"] == ""
    assert clean[7]["share"] == 7 and len(clean) == docs.count()


def test_copies_of_one_passage_reveal_nothing(spark):
    docs = spark.createDataFrame([(1, "Ask Quillfeather via desk@example.org now")] * 5 + [(i, "plain words") for i in range(20)], "doc_id long, text string")
    rows = identifiers.scan(docs).collect()
    assert len(rows) == 25 and not any(r["terms"] for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert identifiers.scan(docs).count() == 0 and identifiers.sanitise(docs).count() == 0


def test_revealing_words_far_from_the_identifier_and_without_it(spark):
    # Made-up people and addresses: the name is never close to the address, and once stands without it.
    far = "the office opens before noon on any working day and answers all mail within one week of its arrival "
    other = "nobody knew when rain would come but farmers had long since brought their whole harvest under a roof "
    texts = [f"Quillfeather wrote this. {far} Answers go to desk@example.org please",
             f"{other} letters reach desk@example.org daily. {other} Signed, Quillfeather",
             "a note that only names quillfeather, and nobody else"]
    texts += [f"{far} {other} number {i} please, wrote this, answers go, letters reach daily, signed" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][t["start"]:t["end"]] for t in r["terms"]] for r in identifiers.scan(docs).collect()}
    assert [found[i] for i in range(3)] == [["Quillfeather"], ["Quillfeather"], ["quillfeather"]]
    assert not any(found[i] for i in found if i > 2)
    clean = {r["doc_id"]: r["text"] for r in identifiers.sanitise(docs).collect()}
    assert not any("quillfeather" in text.lower() for text in clean.values())
    assert clean[2] == "a note that only names <word>, and nobody else" and clean[5] == texts[5]


def test_near_copies_of_a_document_reveal_nothing(spark):
    # Made-up words, of which each is in two documents only: copies that differ beside the address.
    story = " ".join(f"rare{chr(97 + i % 26)}{chr(97 + i // 26)}word" for i in range(120))
    plain = "plain words " * 8
    texts = [f"{story} {plain} 1 desk@example.org", f"{story} {plain} 2 desk@example.org"] + [f"plain words {i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not any(r["terms"] for r in identifiers.scan(docs).collect())


def test_pages_of_one_template_are_evidence(spark):
    # Made-up people and addresses: each name stands on two pages with its address, all pages begin alike.
    rng = random.Random(8)
    template = " ".join(f"menu{chr(97 + i)}" for i in range(26)) + " home search contact legal"
    names = [f"Quill{chr(97 + i)}feather" for i in range(20)]

    def filler() -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(150))

    texts = [f"{template} {filler()} {name} {filler()} desk{i}@example.org {filler()}" for i, name in enumerate(names) for _ in range(2)]
    texts += [f"{template} {filler()}" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {texts[r["doc_id"]][t["start"]:t["end"]] for t in r["terms"]} for r in identifiers.scan(docs).collect()}
    assert all(names[i // 2] in found[i] for i in range(40))
    assert not any(found[i] & set(template.split()) for i in found)


def test_words_of_many_other_documents_stay(spark):
    # Made-up: a word is in both documents of an address and in five others; the corpus is large enough to make it look rare.
    texts = ["Harvestmoon came by, said the note to desk@example.org today", "letters for desk@example.org go out before the next Harvestmoon"]
    texts += [f"farmers {i} wait for the harvestmoon" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    many = spark.range(100, 60_100).select("id", F.concat(F.lit("plain words "), "id"))
    assert not any(r["terms"] for r in identifiers.scan(docs.union(many)).where("size(terms) > 0").collect())

"""Well-known forms equal a plain scan; assignments are traced to their literals. All credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from trendlines.llm import credentials, jobs

BASE = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plain_scan(text: str | None) -> str:
    found = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for *_, x in sorted(found))


def test_forms_equal_a_plain_scan():
    rng = random.Random(3)
    parts = ["password", "PassWd", "secret", "ſecret", "toKen", "api_key", "APIKEY", " ", ": ", "=", "'", '"', "AKIA", "ABCDEFGHIJ234567",
             "0123456789abcdef", "abcdef", "é", "\n", "+/_.=-", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        got = ",".join(f"{f.kind}:{f.start}:{f.end}" for f in credentials.find_credentials(text) if f.kind != "literal")
        assert got == plain_scan(text), text


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_digests(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted(((r["doc_id"], hashlib.sha256(plain_scan(r["text"]).encode()).hexdigest())
                   for r in spark.read.parquet(f"{folder}/documents.parquet").collect()), key=key)
    assert sorted(((r["doc_id"], r["base_sha256"]) for r in jobs.found_credentials(spark, folder).collect()), key=key) == want


@pytest.mark.parametrize("text, literals", [
    ('db_pwd = "hj3Kq9_zzT"', ["hj3Kq9_zzT"]),
    ('part = "hj3Kq9"\nother = 5\nclientSecret := part + "zzT81q"', ["hj3Kq9", "zzT81q"]),
    ('{"user": "anna", "authToken" : "Zq81-kk20-pq"}', ["Zq81-kk20-pq"]),
    ("export SIGNING_KEY=Zq81kk20pq\nrun", ["Zq81kk20pq"]),
    ("base=Zq81kk20pq\nSIGNING_KEY=${base}", ["Zq81kk20pq"]),
    ('token_count = "123456789"\nclient_pwd = "changeme"\ntitle = "Zq81kk20pq"', []),
    ('api_key: str = "Zq81kk20pq"', ["Zq81kk20pq"]),
    ('const password: string = "Zq81kk20pq";', ["Zq81kk20pq"]),
    ('private val authToken: String? = "Zq81kk20pq"', ["Zq81kk20pq"]),
    ("db_pwd: Optional[str] = 'Zq81kk20pq'\ntoken: str | None='hj3Kq9zzT'", ["Zq81kk20pq", "hj3Kq9zzT"]),
    ("password: Zq81kk20pq=\nname = x", ["Zq81kk20pq="]),
    ("pwd == other", []),
    ('auth_token = get_token("abcdefg")', []),
    ('key = "hj3Kq9_zzT"\nkey = key + key\nsecret_key = key + key', ["hj3Kq9_zzT"]),
    ('a = "hj3Kq9"\na = a + "zzT81q"\npwd = a\na = "other words"', ["hj3Kq9", "zzT81q"]),
    ("he said: hello", []),
])
def test_assignments(text, literals):
    assert [text[f.start:f.end] for f in credentials.find_credentials(text) if f.kind == "literal"] == literals


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "password " * 40_000, "=" * 300_000, '"' * 300_000, "a." * 150_000, "password" + " " * 300_000, "a=" * 100_000):
        credentials.find_credentials(text)


def test_sums_of_sums_take_linear_time():
    for line in ("x = x + x\n", 'sql = sql + "a b"\n', 'token = token + "Zq8"\n', "x = y + x\ny = x + y\n"):
        text = 'x = "Zq81kk"\ny = "20pq"\ntoken = "hj3"\n' + line * 10_000 + "api_secret = x + y"
        literals = [f for f in credentials.find_credentials(text) if f.kind == "literal"]
        assert len(literals) == (10_003 if line.startswith("token") else 2)

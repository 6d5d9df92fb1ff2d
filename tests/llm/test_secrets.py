"""Secret spans against the plain patterns, and guessing costs. All
credentials are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import time

import pytest

from tally.llm import secrets
from tally.llm.queries import secret_digests

MADE_UP = [
    'password = "hunter2x"', "PASSWD:abc", "api_key: 'Zx9/+=_.-Q'", "token:secret=abcdefgh", "secret: token: abcdef12",
    "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "xAKIAAKIA" + "B" * 20, "f" * 24, "f" * 23, "é" * 5 + "0123456789abcdef" * 3,
    "the login is Tr0ub4dor&3#x9", "the password is required here", "", None, "ſecret=abcdefgh", "pwd: aaaaaaaaaaaaaaaa",
]


def plain_spans(text):
    out = []
    for kind, pattern, flags, least, group in (
            ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6, 2),
            ("access", "AKIA[A-Z0-9]+", 0, 20, 0), ("hex", "[0-9a-f]+", 0, 24, 0)):
        out += [(m.start(), "assign access hex".split().index(kind), f"{kind}:{m.start()}:{m.end()}")
                for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [s for _, _, s in sorted(out)]


def test_digests_equal_plain_patterns(spark, tmp_path):
    texts = MADE_UP + [f"{a} and\n{b}" for a, b in itertools.permutations([t for t in MADE_UP if t], 2)]
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("text").collect()
    texts += [r.text for r in given] + ["password: " + "a1" * 30_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_digests(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [
            sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("guess")] == want


def test_costly_values_near_credential_words():
    kinds = lambda text: [(k, text[a:b]) for k, a, b in secrets.secret_spans(text)]
    assert kinds("the login is Tr0ub4dor&3#x9 now") == [("guess", "Tr0ub4dor&3#x9")]
    for everyday in ("the password is required here", "login qwertyuiop", "passphrase 2019-12-31", "pwd aaaaaaaaaaaaaaaa"):
        assert kinds(everyday) == []


def test_values_after_two_credential_words_and_long_letter_runs():
    kinds = lambda text: [(k, text[a:b]) for k, a, b in secrets.secret_spans(text)]
    assert kinds("login password: Xq$7!mZ#kd") == [("guess", "Xq$7!mZ#kd")]
    assert kinds("pwd: qzxkvjwpfmtbhgyd") == [("guess", "qzxkvjwpfmtbhgyd")]
    assert kinds("login token/Xq$7!mZ#kd") == [("guess", "token/Xq$7!mZ#kd")]
    assert kinds("login credentials: authentication required") == []


def test_long_runs_of_credential_words_take_linear_time():
    begin = time.process_time()
    assert secrets.secret_spans("token" * 100_000) == [("guess", 5, 500_000)]  # ten powers of ten for so many repeats
    assert secrets.secret_spans("token" * 1_000) == []
    assert time.process_time() - begin < 20


@pytest.mark.parametrize("value", ["Summer2019!", "abcabcabcabc", "qwerty123", "x9$Kp2", "letmein", "p4ssw0rd7Zq"])
def test_cost_is_the_least_over_all_segmentations(value):
    segments = {(s, e): c for e, row in secrets._segments(value).items() for s, c in sorted(row, reverse=True)}
    best = min(sum(segments.get(p, float(p[1] - p[0])) for p in itertools.pairwise([0, *cuts, len(value)]))
               for n in range(len(value)) for cuts in itertools.combinations(range(1, len(value)), n))
    assert secrets.guess_cost(value) == pytest.approx(best)


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "x token=abcdefgh y", "password=abcdefgh"), (2, None, None), (1, "plain", "b")]
    docs = spark.createDataFrame(rows, "spans int, text string, kind string")
    assert [tuple(r) for r in secrets.redact_secrets(docs).collect()] == [
        (1, "x [secret] y", "password=abcdefgh"), (2, None, None), (1, "plain", "b")]
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0

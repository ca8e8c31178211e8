"""Filling in the middle: against a plain version, and back to the exact text."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerorisk.llm import queries
from aerorisk.llm.middle_filling import BLOCK, rearrange


def plain_version(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_all_documents_equal_the_plain_version(spark, table, request):
    root = request.getfixturevalue(table)
    expected = []
    for d in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        text = d.text or ""
        n, form, prefix, middle, output = plain_version(d.doc_id, text)
        expected.append((d.doc_id, n, form, prefix, middle, sha(output), sha(text)))
    assert sorted(map(tuple, queries.middle_filling_texts(spark, root).collect()), key=repr) == sorted(expected, key=repr)


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.text(alphabet="ab Z<>PSM.é漢😀\n", max_size=40), st.integers(1, 40))
def test_any_text_is_cut_like_the_plain_version(doc_id, text, repeats):
    text *= repeats
    n, form, output, prefix, middle = rearrange(doc_id, text.encode(), 1, 10, 20)
    assert (n, form, prefix, middle, output.decode()) == plain_version(doc_id, text)


def test_runs_of_letters_longer_than_many_blocks():
    for text in ("a" * BLOCK * 9 + ".", "." + "b" * BLOCK * 5, "é" * BLOCK * 3):
        for doc_id in range(20):
            n, form, output, prefix, middle = rearrange(doc_id, text.encode(), 1, 10, 20)
            assert (n, form, prefix, middle, output.decode()) == plain_version(doc_id, text)

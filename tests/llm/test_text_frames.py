"""Texts in compressed frames, rearranged and read back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import zstandard

from chirpwork.llm import text_frames as tf
from tests.llm.rows import no_documents, odd_documents

CODEC = (zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress)


def plain_version(doc_id, text, percent=100, suffix_first=50):
    """Lines, form, characters of prefix and middle, and new text, from slices of the whole text."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("frame_bytes", [1, 2, 7, 64])
def test_rearranged_texts_match_slices_for_any_frame_size(monkeypatch, frame_bytes):
    monkeypatch.setattr(tf.FramedText.__init__, "__defaults__", (frame_bytes,))
    rng = random.Random(frame_bytes)
    for doc_id in range(1000):
        text = "".join(rng.choices("ab é\n\U0001f600", k=rng.randrange(40))) + "<S>" * (doc_id % 50 == 0)
        *found, frames = tf.rearrange(doc_id, text.encode(), CODEC, 7, 80, 50)
        assert (*found, b"".join(map(CODEC[1], frames)).decode()) == plain_version(doc_id, text, percent=80)
        assert b"".join(tf.restored(frames, found[1], CODEC[1])).decode() == text


def test_a_cut_reads_only_the_frame_around_it():
    read = []
    text = tf.FramedText(b"a line\n" * 10_000, CODEC[0], lambda f: read.append(f) or CODEC[1](f), 1000)
    cut = text.after_line(5000)
    assert text.chars_before(cut) == 35_000 and len(read) == 1


def test_odd_documents(spark):
    docs = odd_documents(spark)
    found = sorted(map(tuple, tf.text_digests(tf.fill_in_middle(docs)).collect()), key=repr)
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        *columns, new = plain_version(doc_id, text or "")
        want.append((doc_id, *columns, *(hashlib.sha256(t.encode()).hexdigest() for t in (new, text or ""))))
    assert found == sorted(want, key=repr)
    assert tf.text_digests(tf.fill_in_middle(no_documents(spark))).count() == 0

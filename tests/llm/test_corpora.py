"""Near duplicates, mixing, sharding, packing, token files and chat windows on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chirpwork.llm import chat_windows, mixture, near_duplicates, packing, shards, token_scan
from chirpwork.llm.tokens import WordIds
from tests.llm.rows import TOKENIZER, no_documents, odd_documents, prose


def grams(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def plain_links(texts):
    """For each document, those with a similar text, by comparing all pairs."""
    sets, links = {i: grams(t or "") for i, t in texts.items()}, defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
    return links


def near_copies(sizes):
    """Groups of texts that differ in a few words."""
    rng, texts, n = random.Random(5), {}, 0
    for size in sizes:
        words = prose(n + 1000, 300).split()
        for _ in range(size):
            copy = list(words)
            for at in rng.sample(range(len(words)), rng.choice([0, 1, 3])):
                copy[at] = f"new{rng.random()}"
            texts[n] = " ".join(copy)
            n += 1
    return texts


def lengthened_copies(first):
    """Pairs of a text and the same with words appended, at a similarity of exactly 0.8."""
    texts = {}
    for more in range(1, 41):
        text = " ".join(prose(first + more, 4 * more + 14).split()[: 4 * more + 4])
        texts[first + 2 * more] = text
        texts[first + 2 * more + 1] = " ".join([text, *(f"more{more}x{i}" for i in range(more))])
    return texts


@pytest.mark.parametrize(("sizes", "part"), [([1] * 20 + [2, 2, 3, 4, 6], 500), ([1, 2, 90], 20)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, sizes, part):
    """Also where a group of different texts is compared in several parts."""
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", part)
    texts = near_copies(sizes) | lengthened_copies(5000)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = plain_links(texts)
    assert {i: r.n_links for i, r in got.items()} == {i: len(want[i]) for i in texts}
    assert all(got[a].class_id == got[b].class_id for a in want for b in want[a])
    assert all(r.class_id == i for i, r in got.items() if not want[i])
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.class_id for r in got.values()})


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(rows) == docs.count()
    got = {r.doc_id: r for r in rows if r.doc_id not in (None, 10)}
    assert got[2].class_id == 1 and got[2].n_links == 1
    # The texts of 4, 5, 6 and of the row without any value have no words.
    assert {got[i].class_id for i in (4, 5, 6)} == {4} and got[5].n_links == 3
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, None, 8, 9, 10, 10])
    assert near_duplicates.near_duplicate_classes(no_documents(spark)).count() == 0


def test_common_values_over_several_steps(monkeypatch):
    monkeypatch.setattr(near_duplicates, "STEP_GRAMS", 5)
    rng = random.Random(2)
    sets = [set(rng.sample(range(40), n)) for n in (0, 3, 10, 17, 25, 40)]
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    got = near_duplicates.common_values(owners, np.array([v for x in sets for v in x]), len(sets))
    assert all(got[i, j] == len(a & b) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def test_band_layout_reaches_the_recall():
    for similarity, recall in [(0.8, 0.999), (0.8, 0.9), (0.5, 0.95), (1.0, 0.999)]:
        bands, rows = near_duplicates.band_layout(similarity, recall)
        assert bands * rows <= 128 and 1 - (1 - similarity**rows) ** bands >= recall - 1e-12
    with pytest.raises(ValueError):
        near_duplicates.band_layout(0.05, 0.9999)


def test_mix_reaches_the_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mix_sources(docs, {"big": 1.0, "small": 1.0}).collect()
    shares = Counter(r.source for r in got)
    assert shares["big"] == pytest.approx(10_000, rel=0.05) and shares["small"] == pytest.approx(10_000, rel=0.05)
    # Five copies on average: as spread as a Poisson variable, and the same in a second run.
    copies = np.array(list(Counter(r.doc_id for r in got if r.source == "small").values()))
    assert copies.var() == pytest.approx(5, rel=0.2)
    again = mixture.mix_sources(docs.repartition(7), {"big": 1.0, "small": 1.0}).collect()
    assert Counter(again) == Counter(got)
    assert [r.doc_id for r in got[:50]] != sorted(r.doc_id for r in got[:50])
    assert mixture.mix_sources(docs, {"small": 2.0}).filter("source = 'big'").count() == 0


def test_a_rare_source_may_be_repeated_very_often(spark):
    docs = spark.range(60).selectExpr("id doc_id", "'x' text", "if(id = 0, 'rare', 'common') source").unionByName(
        spark.range(60, 40_000).selectExpr("id doc_id", "'x' text", "'common' source")
    )
    copies = mixture.mix_sources(docs, {"rare": 1.0}).count()
    assert abs(copies - 40_000) < 6 * 200


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = mixture.mix_sources(docs)
    assert sorted(got.columns) == sorted(docs.columns) and dict(got.dtypes)["copy"] == "int"
    assert {r.doc_id for r in got.collect()} <= {r.doc_id for r in docs.collect()}
    assert mixture.mix_sources(no_documents(spark)).count() == 0


def test_shards_fit_and_only_large_ones_split(spark, scratch_dir):
    rows = [(i, "x" * (i % 50)) for i in range(3000)] + [(9999, "y" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shards.assign_shards(docs, 2000)
    found = defaultdict(list)
    for r in got.collect():
        found[r.shard].append(r)
    size = {s: sum(len(r.text) for r in rs) for s, rs in found.items()}
    assert sum(map(len, found.values())) == 3001
    assert all(rs[0].shard_bytes == size[s] for s, rs in found.items())
    assert [s for s in found if size[s] > 2000] == [s for s, rs in found.items() if rs[0].doc_id == 9999 and len(rs) == 1]
    # A shard's parent holds all shards with its prefix, and would not have fitted.
    assert all(sum(n for t, n in size.items() if t.startswith(s[:-1])) > 2000 for s in found)
    shards.write_shards(got, f"{scratch_dir}/shards")
    again = spark.read.parquet(f"{scratch_dir}/shards")
    assert again.count() == 3001 and again.filter("shard = ''").count() == 0


def test_shards_of_odd_rows(spark):
    docs = odd_documents(spark)
    for limit in (300, 1 << 26):
        got = shards.assign_shards(docs, limit)
        assert got.count() == docs.count() and set(got.columns) == set(docs.columns)
    assert {r.shard for r in got.collect()} == {""}
    assert shards.assign_shards(no_documents(spark), 100).count() == 0


ODD_TEXTS = [r"Don't STOP!! 12.5% ΟΔΟΣ İstanbul", "été  \tx", "<|endoftext|>a", "a\x1cb c 'll's", "", "\n \n"]


IDS, PLAIN = WordIds(TOKENIZER), Tokenizer.from_file(TOKENIZER)


def same_ids(text):
    return np.frombuffer(IDS.encode([text])[0], "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


@given(st.text(max_size=60))
def test_word_ids_are_those_of_the_whole_text(text):
    assert same_ids(text)


def test_word_ids_of_odd_texts():
    assert all(same_ids(text) for text in [*ODD_TEXTS, prose(1, 500)])


def test_packing_places_every_token_once(spark):
    docs = odd_documents(spark).unionByName(odd_documents(spark)).coalesce(2)
    pieces = packing.pack_documents(docs, TOKENIZER, sequence_tokens=256).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0 and p.start + p.length <= p.doc_tokens
        sequences[p.sequence_id].append(p)
        documents[p.doc_id] += p.length
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
        assert sum(p.length for p in parts) <= 256
    want = defaultdict(int)
    for r in docs.select("doc_id", "text").collect():
        want[r.doc_id] += len(PLAIN.encode(r.text or "", add_special_tokens=False).ids) + 1
    assert documents == want
    assert sum(want.values()) > 256 * (len(sequences) - 2)
    assert packing.pack_documents(no_documents(spark), TOKENIZER).count() == 0


def test_packing_balances_cost():
    rng = random.Random(2)
    docs = [(i, bytes(4 * rng.randint(1, 600))) for i in range(400)]
    _, packed = packing.pack_window(docs, 2048, 1 / 2048, 0)
    cost = Counter()
    for s, n in zip(packed["sequence_id"].to_pylist(), packed["length"].to_pylist()):
        cost[s] += n + n * n / 2048
    assert max(cost.values()) < 1.25 * np.mean(list(cost.values()))


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_scan_joins_blocks(spark, tmp_path, block):
    files = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 9], "b": [9, 1], "c": [1, 2, 3], "d": [], "e": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_scan.scan_token_files(spark, str(tmp_path), 9, block_tokens=block).collect()
    got = sorted((r.file[-1], r.document, r.start, r.tokens, r.closed) for r in rows)
    closed = [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 6), ("b", 0, 0, 0), ("e", 0, 0, 0)]
    open_ended = [("b", 1, 1, 1), ("c", 0, 0, 3)]
    assert got == sorted([(*r, True) for r in closed] + [(*r, False) for r in open_ended])


@given(st.text(alphabet="<[|]/\\sINST>SYend a", max_size=40))
def test_escaping_is_reversible(text):
    told = chat_windows.escape(text)
    assert chat_windows.unescape(told) == text and "<|" not in told and "[INST]" not in told
    assert chat_windows.read_turns(chat_windows.TURN.format(told, told)) == [(text, text)]


def test_chat_windows_keep_every_turn_once(spark):
    # Made-up conversations: a long one with a system turn, and odd rows.
    talk = [(1, 0, "system", "be kind")]
    talk += [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " + "word " * (i % 30)) for i in range(1, 700)]
    odd = [(2, 0, None, None), (2, 0, None, None), (2, None, "assistant", "<|end|>"), (None, 3, "user", "x"), (3, 1, "assistant", "y " * 5000)]
    df = spark.createDataFrame(talk + odd, "conv_id long, turn long, role string, text string")
    rows = chat_windows.format_windows(df, TOKENIZER, budget=300, history=80).collect()
    found, loss = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r.conv_id), r.window)):
        turns = chat_windows.read_turns(r.text)
        found[r.conv_id] += turns[r.repeated :]
        loss[r.conv_id] += [chat_windows.unescape(r.text[s.start : s.end]) for s in r.loss]
        assert r.tokens <= 300 or len(turns) <= 2
        if r.conv_id == 1:
            assert turns[0] == ("system", "be kind") and (r.repeated > 1 or not r.window)
    assert found[1] == [(t[2], t[3]) for t in talk]
    assert loss[1] == [t[3] for t in talk if t[2] == "assistant"]
    assert sorted(found[2]) == [("", ""), ("", ""), ("assistant", "<|end|>")] and found[None] == [("user", "x")]
    assert chat_windows.format_windows(df.limit(0), TOKENIZER).count() == 0


def test_windows_follow_the_token_budget_alone(spark):
    # A made-up conversation with wide gaps between turn numbers and a late system turn.
    talk = [(1, i * 1000, "system" if i == 300 else "user", f"turn {i} " + "word " * (i % 30)) for i in range(600)]
    rows = chat_windows.format_windows(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string"), TOKENIZER, 300, 80)
    encode, at = WordIds(TOKENIZER).encode, 0
    turns = [chat_windows.TURN.format(t[2], t[3]) for t in talk]
    size = [len(ids) // 4 for ids in encode(turns)]
    for r in rows.orderBy("window").collect():
        back = next(i for i in range(at + 1) if sum(size[i:at]) <= 80)
        front = [300] * (300 < back) + list(range(back, at))
        end = next(e for e in range(at + 1, 601) if e == 600 or sum(size[i] for i in front) + sum(size[at : e + 1]) > 300)
        assert r.text == "".join(turns[i] for i in (*front, *range(at, end))) and r.repeated == len(front)
        at = end
    assert at == 600

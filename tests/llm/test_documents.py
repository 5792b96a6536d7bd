"""Document operators against plain-Python versions, the tokenizer libraries and texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import licenses, mixing, near_duplicates, pieces, token_counts, toxicity
from cohortspark.llm.bpe import ByteLevelCounter, PieceCodec
from cohortspark.llm.components import components
from corpus_pipeline import drop_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "a  b   c ", "<|endoftext|> x", "é漢𝒳 ▁", "x" * 3000]


def make(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited_texts():
    """Invented texts: originals, copies with a few changed words, chains of copies, and odd ones."""
    rng = random.Random(4)
    out = list(ODD_TEXTS)
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 30, 200]))]
        for _ in range(6):
            out.append(" ".join(words))
            words = list(words)
            for _ in range(len(words) // 60):
                words[rng.randrange(len(words))] = f"v{rng.randrange(10**6)}"
    return [*out, *out[9:20]]


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    texts = edited_texts()
    sets, root = [shingles(t, size) for t in texts], list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    found = near_duplicates.near_duplicates(make(spark, texts), words=size).collect()
    assert sorted(tuple(r) for r in found) == [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    # Made-up texts: a repeated row, copies without an id, and an id that bears a copy and a text of its own.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (1, a), (None, a), (2, b), (3, b), (3, c), (None, d), (None, d), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    kept = drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (4, None), (5, "")], key=str)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(edges).collect()} == {(i, 1) for i in range(2, 61)}


def test_counts_match_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    texts = [*ODD_TEXTS, "It's the idea  of it, isn't it?\n\nYes! " * 30]
    found = {r["doc_id"]: r for r in token_counts.count_tokens(make(spark, texts), file, limit=20).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 20)
        assert len(library.encode((text or "")[:found[i]["fitting_chars"]]).ids) <= 20


def test_random_texts_match_both_libraries():
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = ByteLevelCounter(file.read())
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read())
    bpe = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    piece = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rng, signs = random.Random(1), "  \n\tab'sStre llthe1290ß漢𝒳é́▁ .,;!?-_<|>"
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(30)))
        assert counter.measure(text, 5)[0] == len(bpe.encode(text, add_special_tokens=False).ids)
        assert np.frombuffer(codec.encode(text), "<i4").tolist() == piece.encode(text)


def test_pieces_give_back_the_text(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_and_check(make(spark, ODD_TEXTS), file).orderBy("doc_id").collect()
    assert [r["restored"] for r in found] == ["▁" not in (t or "") for t in ODD_TEXTS]
    assert found[0]["piece_ids"] == [] and found[0]["n_pieces"] == 0


def test_pairs_of_terms_are_learnt():
    rng = np.random.default_rng(1)
    present = (rng.random((4000, 40)) < 0.3).astype(float)
    both = present[:, 0] * present[:, 1]
    model = toxicity.fit_machine(present[:2000], both[:2000], np.arange(40))
    assert ((model.logits(present[2000:]) >= 0) == both[2000:]).mean() > 0.99


def test_toxicity_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert scored["score"].between(0, 1).all()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.98


def test_toxicity_without_labels_keeps_all(spark):
    docs = make(spark, ODD_TEXTS).withColumn("toxicity", F.lit("taken"))
    kept = toxicity.without_toxic(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS)


def test_mix_comes_to_its_targets(spark):
    rng = random.Random(2)
    texts = [None, "", *(" ".join(["w"] * rng.randrange(1, 900)) for _ in range(400))]
    sources = [rng.choice(["a", "a", "a", "b", "c", None, "tiny" if i % 40 == 0 else "d"]) for i in range(len(texts))]
    found = mixing.mix_sources(make(spark, texts, sources)).toPandas().set_index("doc_id").sort_index()
    found["source"] = [s or "~" for s in sources]
    assert (found["size"] == [len((t or "").split()) for t in texts]).all() and (found["taken"] <= 3 * found["size"]).all()
    by = found.groupby("source").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by["source_size"]).all() and abs(by["target"].sum() - by["size"].sum()) < 1e-6
    targets, weights, total = {}, dict(zip(sorted(by.index), [5, 2, 1] * 3)), float(by["size"].sum())
    while True:  # share by weight, and again whenever a source is at its limit
        share = {s: w * (total - sum(targets.values())) / sum(v for k, v in weights.items() if k not in targets)
                 for s, w in weights.items() if s not in targets}
        over = {s: 3.0 * by["size"][s] for s in share if share[s] > 3 * by["size"][s]}
        if not over:
            break
        targets |= over
    assert by["target"].to_dict() == pytest.approx(targets | share)
    assert (abs(by["taken"] - by["target"]) <= 0.01 * by["target"] + 64).all()


def test_mix_takes_the_words_in_its_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 64)
    rng = random.Random(3)
    texts = ["", *(" ".join(["w"] * rng.randrange(1, 300)) for _ in range(200))]
    docs = make(spark, texts, [rng.choice(["a", "a", "a", "b", None]) for _ in texts])
    rows = mixing.mix_shards(docs).collect()
    slots, words, first = {}, Counter(), {}
    for r in rows:
        slots.setdefault(r["shard"], {}).setdefault(r["slot"], []).append(r)
        words.update((r["doc_id"], w) for w in range(r["first_word"], r["first_word"] + r["n_words"]))
        first[r["doc_id"]] = min(r["shard"], first.get(r["doc_id"], r["shard"]))
    assert len(slots) > 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    for parts in (p for s in slots.values() for p in s.values()):
        assert len({(p["source"], p["block"]) for p in parts}) == 1 and 0 < sum(p["n_words"] for p in parts) <= mixing.BLOCK_WORDS
    assert len({tuple(sorted(Counter(p[0]["source"] or "~" for p in s.values()).items())) for s in slots.values()}) > 1  # shares are drawn
    assert max(words.values()) <= 3 and all(w < len(texts[d].split()) for d, w in words)
    taken = Counter()
    for (doc, _), n in words.items():
        taken[doc] += n
    for r in mixing.mix_sources(docs).collect():
        assert (r["taken"], r["first_shard"]) == (taken[r["doc_id"]], first.get(r["doc_id"]))


def test_mix_broadcasts_no_table_that_grows_with_the_documents(spark):
    docs = make(spark, ["some words"] * 20)
    for found, joins in ((mixing.mix_sources(docs), 1), (mixing.mix_shards(docs), 1), (mixing.mixed_documents(docs), 2)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin [place") + plan.count("SortMergeJoin [coalesce") >= joins
        assert not re.search(r"BroadcastHashJoin \[[^]]*block", plan)


def test_mix_of_odd_tables(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = make(spark, [None, ""])
    assert [r["taken"] for r in mixing.mix_sources(docs).collect()] == [0, 0]
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_license_scan(spark):
    texts = ["x All rights, reserved. Licensed under CC BY-NC 4.0.", "GNU General Public License, version 3 all rights reserved; ALL RIGHTS reserved",
             "Released under the MIT License.", "mit der Lizenz", None]
    found = [tuple(r)[1:] for r in licenses.scan_licenses(make(spark, texts)).orderBy("doc_id").collect()]
    assert found[0][:6] == (11, 2, 1, 6, "cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert found[1][:5] == (12, 3, 1, 9, "gpl,reserved")
    assert found[2][4:] == ("", "mit", 0.95)
    assert found[3] == (3, 0, None, None, "", "", 0.0) and found[4][0] == 0
    assert len(licenses.rules()) > 200


def test_base_phrases_equal_a_count_over_word_lists(spark):
    # Made-up texts in which no-break, wide and zero-width spaces belong to words.
    rng = random.Random(5)
    parts = ["All", "rights", "reserved", "CC", "BY", "general", "public", "license", "\u00a0", "\u3000", "\u200b", "\u2028", " ", " ", " ", "-", "\n", "é", "2020"]
    texts = ["All rights reserved\u00a02020", *("".join(rng.choices(parts, k=60)) for _ in range(300)),
             *(" ".join(rng.choices(parts[:8], k=60)) for _ in range(300))]
    for r in licenses.scan_licenses(make(spark, texts)).collect():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r["doc_id"]])
        words = "".join(c if c.isdigit() or "a" <= c <= "z" or c > "\x7f" else " " for c in lower).split(" ")
        words = [w for w in words if w]
        places = [i for phrase in licenses.BASE for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(places), min(places, default=None), max(places, default=None))


def example(pattern):
    """A text that the pattern matches: the first choice of each group, and every optional part."""
    pattern = re.sub(r"\.\{\d+,\d+\}\??", "some", pattern.replace("(?<![^ ])", "").replace("(?![^ ])", "").replace(r"\w*", "s"))
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", pattern).replace("?", "")


def test_every_license_rule_is_reached(spark):
    # Made-up notices, each alone in its text.
    texts = ["Released under the GPL v3", "distributed under the MIT terms", "Unauthorized copying of this file is prohibited.",
             *(example(rule.pattern.pattern).replace(" ", ",\n") for rule in licenses.rules())]
    assert all(rule.pattern.search(text.replace(",\n", " ")) for rule, text in zip(licenses.rules(), texts[3:]))
    found = licenses.scan_licenses(make(spark, texts)).orderBy("doc_id").collect()
    assert [r["labels"] for r in found[:3]] == ["gpl-3.0", "mit", "proprietary"]
    assert not [text for text, r in zip(texts, found) if not r["labels"]]

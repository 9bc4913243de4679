"""Text operators on small made-up documents, against plain Python versions."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starweave.llm import hidden_markov
from starweave.llm.duplicates import near_duplicates, registers
from starweave.llm.fingerprints import _BREAKS as fingerprint_breaks
from starweave.llm.fingerprints import edited_fingerprints, fingerprints, within_radius
from starweave.llm.hidden_markov import count_words, fit_markov, score_markov
from starweave.llm.language import codewords, fit_language, identify_language
from starweave.llm.merge_automaton import encode_words
from starweave.llm.packing import pack, packed_sequences, place, tokenized_pieces
from starweave.llm.toxicity import fit_toxicity, score_toxicity
from starweave.llm.words import mix, word_hashes

SCHEMA = "doc_id long, text string, score string, offset string"
LONG = " ".join(f"w{i}" for i in range(30_000))
#: Null, empty, blank, repeated and very long texts, a null id and a repeated id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "!!!"), (6, LONG), (7, LONG), (None, "no id here"), (8, "twice"), (8, "twice"), (9, "漢字 ß 🙂 <|endoftext|> Σ")]


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def documents(spark, rows):
    """Documents with two more columns, whose names clash with results of the operators."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_rows_keep_every_row(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(4, 1), (6, 0), (7, None), (None, 1)], "doc_id long, toxic int")
    toxic = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(toxic) == len(rows) and all(0 <= r["score"] <= 1 for r in toxic)
    language = identify_language(docs, fit_language(docs.withColumn("lang", F.lit("xx")))).collect()
    assert {r["lang_pred"] for r in language if r["doc_id"] in (1, 2, 3, 5)} <= {"und"} and len(language) == len(rows)
    groups = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert len(groups) == len({i for i, _ in rows})
    if rows:
        assert groups[7]["component_id"] == 6 and not groups[7]["kept"] and groups[1]["n_shingles"] == 0 and groups[1]["kept"]
    assert edited_fingerprints(docs).count() == len(rows)
    assert encode_words(docs, tokenizer("word_bpe_49k.json")).count() == len(rows)
    counts = count_words(docs).checkpoint()
    scored = score_markov(docs, counts, fit_markov(docs, counts)).collect()
    assert len(scored) == len(rows) and all(np.isfinite(r["score"]) for r in scored)
    pieces = pack(tokenized_pieces(docs, tokenizer("byte_bpe_50k.json")))
    assert pieces.select("doc_id").distinct().count() == len({i for i, _ in rows})


def test_offending_sentence_is_found_from_document_labels(spark):
    # Invented insults among invented prose.
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu") for b in ("ran", "mel", "tis", "vo", "pek")]
    text = lambda: ". ".join(" ".join(rng.choice(words, 8)) for _ in range(6))
    rows = [(i, text() + (f". you {rng.choice(['zarg', 'blorf'])} there" if i % 4 == 0 else "")) for i in range(400)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 300").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in found)
    assert all("zarg" in s["text"] or "blorf" in s["text"] for r in found for s in r["sentences"])


def test_length_alone_makes_no_text_toxic(spark):
    # Invented insults; the long text is a clean list.
    docs = documents(spark, [(i, f"a plain line {i}" + (". you zarg" if i % 2 else "")) for i in range(40)])
    model = fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    texts = documents(spark, [(1, "plain\n" * 200_000), (2, "plain\n" * 200_000 + "you zarg")])
    clean, toxic = score_toxicity(texts, model).orderBy("doc_id").collect()
    assert clean["score"] == 0 and toxic["score"] >= 0.5 and len(toxic["sentences"]) == 1


def test_language_of_unseen_texts(spark):
    kinds = {"aa": ["bad", "dag", "gab"], "bb": ["xyz", "zyx", "yxz"], "cc": ["mno", "nom", "omn"]}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(kinds[k], 12)), k) for i, k in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs, fit_language(docs.where("doc_id < 90"))).where("doc_id >= 90").collect()
    assert all(r["lang_pred"] == r["lang"] and not r["ambiguous"] for r in found)
    code = codewords(20).astype(int)
    assert (code @ code.T - 2 * code.shape[1] * np.eye(20)).max() < code.shape[1] * 0.6


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = []
    for base in range(12):
        words = [f"v{x}" for x in rng.integers(0, 5000, 150)]
        texts.append(words)
        for edits in range(1, 9):
            copy = list(words)
            for at in rng.integers(0, 150, edits):
                copy[at] = f"new{rng.integers(0, 10 ** 6)}"
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(500, " ".join(texts[0]).upper())]
    sets = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} for i, w in ((i, t.lower().split()) for i, t in rows)}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[b] > component[a]:
                    component[b], changed = component[a], True
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, rows)).collect()}
    assert found == component


def test_sketches_merge_by_maximum():
    x = np.random.default_rng(4).integers(0, 1 << 63, 900, dtype=np.uint64)
    assert (registers(x) == np.maximum(registers(x[:500]), registers(x[400:]))).all()


def test_packing_is_gapless_and_near_the_bound(spark):
    lengths = np.random.default_rng(5).integers(1, 1500, 6000)
    sequence, offset = place(lengths, 2048)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048
    for s in range(0, sequence.max() + 1, 97):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all() and lengths[own].sum() <= 2048


def test_each_piece_goes_where_the_sum_of_squares_is_least():
    capacity = 30
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, capacity, 60)
        sequence, offset = place(lengths, capacity)
        gaps = np.zeros(capacity + 1, dtype=int)
        for at in np.argsort(-lengths, kind="stable"):
            sums = {}
            for gap in range(lengths[at], capacity):
                if gaps[gap]:
                    after = gaps.copy()
                    after[gap] -= 1
                    after[gap - lengths[at]] += 1
                    sums[gap] = (after[1:] ** 2).sum()
            gap = capacity - offset[at]
            assert sums[gap] == min(sums.values()) if sums else gap == capacity
            gaps[gap] -= gap < capacity
            gaps[gap - lengths[at]] += 1


def test_packed_tokens_give_the_texts_back(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer("byte_bpe_50k.json"))
    pieces = pack(tokenized_pieces(documents(spark, ODD), tokenizer("byte_bpe_50k.json"), capacity=512), capacity=512)
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packed_sequences(pieces).collect()}
    own = {}
    for r in pieces.where("doc_id in (6, 9)").orderBy("doc_id", "piece").collect():
        own.setdefault(r["doc_id"], []).extend(sequences[r["sequence_id"]][r["offset"]: r["offset"] + r["length"]].tolist())
    for i in own:
        assert own[i] == [*library.encode(dict(ODD)[i], add_special_tokens=False).ids, 0]


def test_automaton_encodes_like_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer("word_bpe_49k.json"))
    rows = [*((i, t) for i, t in ODD if i), (20, "aaaaa hahahahaha ooooooo !!!!!!! It's DON'T we'll"), (21, "ΣΑΣ é a\x1cb 123½")]
    for r in encode_words(documents(spark, rows), tokenizer("word_bpe_49k.json")).collect():
        want = library.encode(dict(rows)[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want and r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_fingerprints_withstand_edits_and_search_is_complete(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(f"word{x}" for x in rng.integers(0, 9999, 200))) for i in range(60)]
    found = {r["doc_id"]: r for r in edited_fingerprints(documents(spark, rows)).collect()}
    for i, text in rows:
        cut = len(text) // 4
        assert found[i]["edited_sha256"] == sha256((text[: len(text) - cut] + rows[(i + 1) % 60][1][:cut]).encode()).hexdigest()
        assert found[i]["near_edited"] > found[i]["near_next"]
    bits = [int(r["fingerprint"], 16) for r in found.values()]
    near = [b ^ sum(1 << int(k) for k in rng.choice(128, n % 6, replace=False)) for n, b in enumerate(bits)]
    frame = lambda values: spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    got = {(r["query"], r["fingerprint"]) for r in within_radius(frame(bits), frame(near)).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}") for a in bits for b in near if (a ^ b).bit_count() <= 4}


def test_equal_texts_have_equal_fingerprints_wherever_they_lie(spark):
    texts = ["one two-three ", "ab", "ünd 漢字 so, weiter...", "x" * 30 + "\n\n", "", "a b"]
    alone = {t: fingerprints(pa.array([t]))[0] for t in texts}
    rng = np.random.default_rng(9)
    order = [texts[k] for k in rng.integers(0, len(texts), 200)]
    assert fingerprints(pa.array(order)) == [alone[t] for t in order]
    found = edited_fingerprints(documents(spark, list(enumerate(order))).repartition(7)).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {k: alone[t] for k, t in enumerate(order)}


def test_fingerprints_are_signs_of_weighted_votes():
    """Every word and pair of neighbours votes with the bits of its hash."""
    text = "The cat and the old dog, 2 cats"
    words = word_hashes(pa.array([text]), fingerprint_breaks)
    sizes = [min(len(w), 12) ** 2 for w in ("The", "cat", "and", "the", "old", "dog", "2", "cats")]
    terms = list(zip(words.hashes, sizes)) + [
        (mix(words.hashes[k: k + 1] * np.uint64(3) + words.hashes[k + 1: k + 2])[0], sizes[k] + sizes[k + 1]) for k in range(7)]
    votes = np.zeros(128)
    for term, weight in terms:
        bits = np.unpackbits(np.array([mix(np.array([term]) + np.uint64(n))[0] for n in range(2)], dtype=np.uint64).view(np.uint8))
        votes += np.where(bits == 1, weight, -weight)
    assert fingerprints(pa.array([text])) == [np.packbits(votes > 0).tobytes().hex()]


def test_many_near_copies_are_found_once_each(spark):
    base = 0x0123456789ABCDEF0123456789ABCDEF
    near = [base ^ (1 << a) ^ (1 << b) for a in range(0, 128, 5) for b in range(a)]
    frame = lambda values: spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "fingerprint string")
    got = within_radius(frame([base, near[0]]), frame(near + near), radius=3, blocks=4).collect()
    want = {(f"{q:032x}", f"{v:032x}", (q ^ v).bit_count()) for q in (base, near[0]) for v in near if (q ^ v).bit_count() <= 3}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_markov_model_learns_two_languages(spark):
    rng = np.random.default_rng(7)
    rows = [(i, " ".join(f"{'xy'[i % 2]}{a}" for a in rng.integers(0, 40, 60))) for i in range(600)]
    docs = documents(spark, rows)
    counts = count_words(docs.where("doc_id < 500")).checkpoint()
    held = score_markov(docs, counts, fit_markov(docs.where("doc_id < 500"), counts)).where("doc_id >= 500").collect()
    assert sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held) > 0.2
    total, distinct = 500 * 61, 81
    seen = {r["n"]: 1 for r in counts.collect()}
    assert len(seen) <= distinct and sum(r["n"] for r in counts.collect()) == total


def test_markov_model_learns_from_few_documents(spark):
    rng = np.random.default_rng(8)
    docs = documents(spark, [(i, " ".join(f"{'xy'[i % 2]}{a}" for a in rng.integers(0, 40, 2000))) for i in range(12)])
    seen = docs.where("doc_id < 8")
    counts = count_words(seen).checkpoint()
    model = fit_markov(seen, counts)
    assert np.ptp(model.emit, axis=1).max() > 0.01
    held = score_markov(docs, counts, model).where("doc_id >= 8").collect()
    assert sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held) > 0.2


def test_expected_counts_are_those_of_whole_texts(monkeypatch):
    """Against forward and backward recursions over each text, also where texts are cut and joined."""
    rng = np.random.default_rng(6)
    states = 3
    start, move = rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states)
    emit = rng.random((hidden_markov.SYMBOLS, states))
    lengths = [1, 5, 300, 7, 64, 65, 1]
    symbols, bounds = rng.integers(0, 9, sum(lengths)), np.append(0, np.cumsum(lengths))
    begun, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros_like(emit)
    for a, b in zip(bounds, bounds[1:]):
        chance = emit[symbols[a:b]]
        ahead, back = [start * chance[0]], [np.ones(states)]
        for t in range(1, b - a):
            ahead.append(ahead[-1] @ move * chance[t])
            back.insert(0, move @ (chance[b - a - t] * back[0]))
        whole = ahead[-1].sum()
        begun += ahead[0] * back[0] / whole
        for t in range(b - a):
            emitted[symbols[a + t]] += ahead[t] * back[t] / whole
            if t:
                moves += np.outer(ahead[t - 1], chance[t] * back[t]) * move / whole
    for stretch in (1000, 64, 10, 1):
        monkeypatch.setattr(hidden_markov, "STRETCH", stretch)
        for got, want in zip(hidden_markov._forward_backward(symbols, bounds, start, move, emit), (begun, moves, emitted)):
            assert np.allclose(got, want, rtol=1e-9), stretch


def test_long_texts_have_the_likelihood_of_the_plain_recursion(monkeypatch):
    rng = np.random.default_rng(12)
    emit = rng.random((hidden_markov.SYMBOLS, 3)) * 1e-6
    model = hidden_markov.MarkovModel(None, rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), emit, None, 0, 0)
    lengths = [1, 70, 5000, 64, 129, 4096, 2]
    symbols, bounds = rng.integers(0, 50, sum(lengths)), np.append(0, np.cumsum(lengths))
    want = []
    for a, b in zip(bounds, bounds[1:]):
        now, total = model.start, 0.0
        for t, symbol in enumerate(symbols[a:b]):
            now = (now @ model.move if t else now) * emit[symbol]
            total, now = total + np.log(now.sum()), now / now.sum()
        want.append(total)
    for stretch in (1 << 20, 2048, 60, 1, 0):
        monkeypatch.setattr(hidden_markov, "STRETCH", stretch)
        assert np.allclose(hidden_markov._log_likelihood(symbols, bounds, model), want, rtol=1e-12), stretch

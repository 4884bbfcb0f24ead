"""Each operator on small invented rows: nulls, empty and long texts, repeats, an empty table, extra columns."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candela.llm import fingerprints, language, near_duplicates, nearest, packing, passages, pieces, quality, repeats, token_counts
from candela.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, id string, word string"


def words(seed: int, n: int) -> str:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


PASSAGE = words(99, 60)
TEXTS = [
    words(1, 80), words(1, 80), words(2, 40) + " " + PASSAGE + " " + words(3, 40), PASSAGE + " " + words(4, 90),
    None, "", " \n\t", "Hi.", "é" * 300 + "漢字", words(5, 3000), words(1, 78) + " other end",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_languages_are_told_apart(spark, docs, none):
    made_up = {"aa": ["abra kadabra abra " * 9] * 3, "zz": ["zyx wvu zyx tsr " * 9] * 3}
    trees = language.fit_trees({k: [t.encode() for t in v] for k, v in made_up.items()})
    sums = (2.0 ** -trees.bits.astype(float)).reshape(-1, 256, 2).sum(axis=1)
    assert np.allclose(sums, 1, atol=0.02)  # every context shares out all probability
    rows = spark.createDataFrame([(1, "abra kadabra"), (2, "zyx tsr"), (3, "12 3"), (4, None)], "doc_id long, text string")
    found = by_id(language.identify(rows, trees))
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["aa", "zz", "und", "und"]
    assert language.keep_identified(rows, trees).count() == 2
    assert language.identify(docs, language.fit_trees({})).where("lang_pred = 'und'").count() == len(TEXTS)
    assert language.identify(none, trees).count() == 0


def test_quality_learns_from_positives_and_unlabelled():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (2000, 4)), rng.normal(-1, 1, (2000, 4))
    model = quality.fit_risk(good[:1000], np.vstack([good[1000:1500], bad[:500]]), 0.5)
    assert (model.score(good[1500:]) >= 0.5).mean() > 0.9 and (model.score(bad[500:]) < 0.5).mean() > 0.9


def test_quality_scores_every_row(spark, docs, none):
    labels = spark.createDataFrame([(0, 1), (2, 1), (7, 0), (9, None)], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).where("score between 0 and 1").count() == len(TEXTS)
    assert [r["score"] for r in quality.score_quality(docs, quality.fit_quality(none, labels.limit(0))).collect()] == [0.5] * len(TEXTS)


def test_token_counts_equal_the_tokenizer(docs, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for _ in range(2):  # the second time from the cache
        found = by_id(token_counts.count_tokens(docs, path, str(tmp_path / "cache")))
        assert [found[i]["n_tokens"] for i in range(len(TEXTS))] == [len(tokenizer.encode(t or "").ids) for t in TEXTS]
    assert token_counts.count_tokens(none, path, str(tmp_path / "cache")).count() == 0
    odd = ["a  b", "a   b ", " x", "<|endoftext|> a", "a　 b", "\n \n", ""]
    assert token_counts.token_counter(tokenizer.to_str())(pa.array(odd, pa.large_string())).tolist() == [len(tokenizer.encode(t).ids) for t in odd]


def test_boundaries_waste_least():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 8, 9, 15]), np.array([5, 1, 7, 2, 2, 1])
    waste = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))
    best = min(waste((*c, 15)) for c in combinations(lengths[:-1].tolist(), 2))
    assert waste(packing.optimal_boundaries(lengths, counts, 3)) == best


def test_packing_covers_every_token_within_budget(docs, none):
    rows = packing.pack(docs, longest=512, buckets=4, budget=2048).collect()
    for i, t in enumerate(TEXTS):
        assert sum(r["n_tokens"] for r in rows if r["doc_id"] == i) == len((t or "").encode())
    used = {}
    for r in rows:
        if r["bucket"]:
            used.setdefault((r["bucket"], r["batch"]), []).append(r["slot"])
    assert all(b * len(s) <= 2048 and sorted(s) == list(range(len(s))) for (b, _), s in used.items())
    assert packing.pack(none).count() == 0


def test_passage_stays_once(docs, none, tmp_path):
    kept = by_id(passages.remove_repeats(docs, str(tmp_path / "a")))
    assert kept[2]["text"] == TEXTS[2] and kept[1]["text"] == "" and kept[4]["text"] is None and kept[9]["text"] == TEXTS[9]
    assert len(kept[3]["text"]) < len(TEXTS[3]) - len(PASSAGE) // 2 and kept[3]["word"] == "y"
    assert passages.remove_repeats(none, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("phrase", ["a", "-=", "tick ", "漢字", "buy now and save ", words(30, 7) + "\n", words(31, 12) + " "])
def test_repeated_phrase_is_cut(spark, tmp_path, phrase):
    run = phrase * (2000 // len(phrase.encode()))
    texts = [words(32, 50) + " " + run + words(33, 50), words(34, 47) + " " + run[len(phrase) // 2 :] + words(35, 50)]
    kept = by_id(passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "a")))
    size = lambda t: len(t.encode())
    for i, most in ((0, 300), (1, 200)):  # the first document keeps one repetition, the second none but its edges
        assert size(texts[i]) - size(run) - 100 < size(kept[i]["text"]) < size(texts[i]) - size(run) + most
        assert kept[i]["text"].startswith(texts[i][:100]) and kept[i]["text"].endswith(texts[i][-100:])


def test_repeated_strings_go_to_the_byte(docs, none, tmp_path):
    raw = [(t or "").encode() for t in TEXTS]
    seen: dict[bytes, int] = {}
    for b in raw:
        for p in range(len(b) - 199):
            seen[b[p : p + 200]] = seen.get(b[p : p + 200], 0) + 1
    found = by_id(repeats.remove_repeated_strings(docs, str(tmp_path / "a")))
    for i, b in enumerate(raw):
        gone = {q for p in range(len(b) - 199) if seen[b[p : p + 200]] > 1 for q in range(p, p + 200)}
        assert bytes(found[i]["kept"]) == bytes(c for q, c in enumerate(b) if q not in gone)
    assert repeats.remove_repeated_strings(none, str(tmp_path / "b")).count() == 0


def test_near_duplicates_equal_all_pairs(docs, none, tmp_path):
    found = by_id(near_duplicates.near_duplicates(docs, str(tmp_path / "a")))
    sets = []
    for t in TEXTS:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    assert [found[i]["n_shingles"] for i in range(len(TEXTS))] == [len(s) for s in sets]
    linked = {(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert linked == {(1, 0), (10, 0), (10, 1)}
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == [0, 0, 2, 3, 4, 5, 6, 7, 8, 9, 0]
    assert near_duplicates.near_duplicates(none, str(tmp_path / "b")).count() == 0
    assert len(shingle_sets(np.frombuffer(b"A b c d e A B c d e", np.uint8), np.array([0, 19]))[0]) == 5


def test_one_of_each_keeps_rows_without_id_and_one_row_per_id(spark):
    import corpus_pipeline

    rows = [(1, words(40, 50)), (1, words(40, 50)), (2, words(40, 50)), (3, words(41, 50)), (None, words(42, 50)), (None, words(43, 50)), (4, None)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "made-up-folder")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], *rows[3:]]))


def test_near_duplicate_prefixes_cover_every_partner():
    hashes = np.array([0, 1, (1 << 48) - 1], np.uint64)
    assert near_duplicates.unpack_hashes(near_duplicates.pack_hashes(hashes)).tolist() == hashes.tolist()
    for counts in ([2] * 9, [2, 2, 3, 50, 900], [7]):
        for need in range(1, len(counts) + 1):
            length, asked = near_duplicates.choose_prefix(np.array(counts), need)
            assert 1 <= asked <= need and length - asked == len(counts) - need


def test_fingerprints_estimate_likeness(docs, none, tmp_path):
    found = by_id(fingerprints.fingerprint(docs, str(tmp_path / "a")))
    assert len(found) == len(TEXTS) and found[0]["fingerprint"] == found[1]["fingerprint"] != found[9]["fingerprint"]
    assert found[1]["near_next"] == 1.0 and found[9]["near_next"] < 0.2 and 0.1 < found[9]["near_edited"] < 0.7
    assert fingerprints.fingerprint(none, str(tmp_path / "b")).count() == 0


def test_fingerprints_count_repeated_words(spark, tmp_path):
    from collections import Counter

    line = words(20, 6) + " "
    texts = [line * 40 + words(21, 60), words(22, 60) + " " + line * 40, line * 10 + words(23, 200), "tick " * 90 + "tock " * 10, "tick " * 10 + "tock " * 90]
    found = by_id(fingerprints.fingerprint(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "a")))

    def likeness(a: str, b: str) -> float:
        x, y = ({w: n * len(w) for w, n in Counter(t.lower().split()).items()} for t in (a, b))
        return sum(min(x.get(w, 0), y.get(w, 0)) for w in x | y) / sum(max(x.get(w, 0), y.get(w, 0)) for w in x | y)

    for i, t in enumerate(texts):
        after = texts[i - 1]
        half = len(t) // 2
        assert abs(found[i]["near_next"] - likeness(t, after)) < 0.3
        assert abs(found[i]["near_edited"] - likeness(t, t[: len(t) - half] + after[:half])) < 0.3
    assert found[4]["near_next"] < 0.5  # the same two words, but in other numbers


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 24)))]
    rows += [(600, None), (601, [0.0] * 24), (602, [float("nan")] * 24), (603, [None] * 24), (604, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = np.array([v for _, v in rows[:600]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = sum(r["vec_id"] in np.argsort(-(unit @ unit[r["query_id"]]))[:6] or r["vec_id"] == 604 for r in found)
    assert len(found) == 60 and hits >= 54 and (0, 1, 604) in {(r["query_id"], r["rank"], r["vec_id"]) for r in found}
    few = table.where("vec_id in (0, 1, 2)")
    assert nearest.nearest(few, few).count() == 6 and nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_pieces_decode_to_the_text(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert pieces.encode_pieces(docs, path).where("restored").count() == len(TEXTS)
    assert pieces.encode_pieces(none, path).count() == 0
    with open(path, "rb") as f:
        codec = pieces.PieceCodec(f.read())
    run = words(6, 200).replace(" ", "")
    assert codec.decode(list(codec.stream(pieces.SPACE + run))) == run


def test_piece_ids_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = by_id(pieces.encode_pieces(docs, path))
    assert [found[i]["ids"] for i in range(len(TEXTS))] == [library.encode(t or "") for t in TEXTS]
    with open(path, "rb") as f:
        codec = pieces.PieceCodec(f.read())
    odd = ["transportation of goods", "  a   b ", " ", "x\ty\n\nz", "<s> a</s>", "aaaaaaaaaaaaa", "日本語😀", words(6, 900).replace(" ", "")]
    assert [codec.encode(t) for t in odd] == [library.encode(t) for t in odd]


def test_unigram_pieces_have_the_largest_sum():
    import io

    from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

    model = io.BytesIO()
    lines = [words(n, 12) for n in range(300)]
    SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_writer=model, vocab_size=400, model_type="unigram", byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2,
    )
    codec, library = pieces.PieceCodec(model.getvalue()), SentencePieceProcessor(model_proto=model.getvalue())
    score = lambda ids: sum(library.get_score(i) for i in ids)
    for line in lines[:50]:
        assert codec.decode(codec.encode(line)) == line and score(codec.encode(line)) == pytest.approx(score(library.encode(line)), abs=1e-3)


def test_blocks_find_every_linked_component():
    draws = np.random.default_rng(3)
    base = np.arange(40)
    sets = [np.sort(draws.choice(base, draws.integers(25, 41), replace=False)) for _ in range(60)]
    guests, hosts = sets[:30], sets[30:]
    like = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
    sizes = lambda x: np.array([len(s) for s in x])
    comps, host_comps = np.arange(30) % 7, np.arange(30) % 5
    a, b = near_duplicates.first_links(np.arange(30), sizes(guests), comps, guests, np.arange(30), sizes(hosts), host_comps, hosts, 75)
    expected = {(i, host_comps[j]) for i, g in enumerate(guests) for j, h in enumerate(hosts) if comps[i] != host_comps[j] and like(g, h)}
    assert len(a) == len(expected) > 0 and {(i, host_comps[j]) for i, j in zip(a, b)} == expected
    assert all(like(guests[i], hosts[j]) for i, j in zip(a, b))


@pytest.mark.parametrize("entry_cost", [8, 10**9])
def test_documents_visit_only_blocks_that_may_hold_a_partner(spark, tmp_path, monkeypatch, entry_cost):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 400)
    monkeypatch.setattr(near_duplicates, "_ENTRY", entry_cost)
    rng = random.Random(3)
    pool = [words(100 + i, 40) for i in range(30)]
    parts = [rng.sample(range(30), 5) for _ in range(60)]
    parts += [[*p[:4], p[4], p[0]] for p in parts[:6]]  # made-up near copies: one passage more, which they already hold
    texts = [" ".join(pool[i] for i in p) for p in parts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    expected = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                expected = [min(expected[a], expected[b]) if c in (expected[a], expected[b]) else c for c in expected]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path)))
    assert [found[i]["component_id"] for i in range(len(texts))] == expected != list(range(len(texts)))
    if entry_cost == 8:
        blocks = spark.read.parquet(f"{tmp_path}/blocks").select("block").distinct().count()
        assert blocks > 10 and spark.read.parquet(f"{tmp_path}/visits").count() < len(texts) * blocks / 4


def test_no_component_is_spread_over_places(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 400)
    texts = []
    for g in range(12):  # made-up groups of near copies: pairs of groups share half of their words
        shared, own = words(500 + g // 2, 60), words(600 + g, 60)
        texts += [f"{shared} {own} {words(700 + 20 * g + i, 3)}" for i in range(3 if g % 4 else 12)]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path)))
    assert len({r["component_id"] for r in found.values()}) == 12
    placed = spark.read.parquet(f"{tmp_path}/blocks").join(spark.read.parquet(f"{tmp_path}/labels3"), "id")
    per_component = placed.groupBy("comp").agg(F.countDistinct("place").alias("places"), F.countDistinct("block").alias("blocks")).collect()
    assert {r["places"] for r in per_component} == {1} and max(r["blocks"] for r in per_component) > 1

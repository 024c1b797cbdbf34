"""Operators on documents, against brute force or exact sums, with odd rows among small made-up ones."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelscore.llm.decontamination import find_leaks, passage_distance, without_leaks
from panelscore.llm.mixing import mix, mixing_plan, source_targets
from panelscore.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from panelscore.llm.quality import fit_quality, quality_score
from panelscore.llm.repeats import remove_repeats
from panelscore.llm.sharding import _hypergeometric, communication_row, shuffle_into_shards
from panelscore.llm.text_arrays import distinct_shingles
from panelscore.llm.toxicity import PRIOR, STRONG, TermAutomaton, ToxicityModel, fit_toxicity, toxicity_score
from panelscore.session import run_folder

SCHEMA = "doc_id long, text string, source string, size long, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed=3, count=60):
    """Made-up texts: families of edited copies, exact copies, and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    texts = []
    for _ in range(count // 6):
        base = rng.choices(words, k=rng.choice((3, 6, 12, 40, 150, 400, 1200)))
        for edits in (0, 0, 1, 2, 5, 20):
            own = list(base)
            for _ in range(min(edits, len(own) // 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    return [*texts, None, "", " \t\n", "one", "ONE", "one", "é ü", "x" * 300_000, texts[3].upper() + "\n"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", -1, "clash") for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "one", "s1", 0, None)], SCHEMA)


def _shingles(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(documents):
    rows = [(r.doc_id, _shingles(r.text)) for r in documents.collect() if r.doc_id is not None]
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    got = near_duplicate_groups(documents).collect()
    assert len(got) == len(rows) + 1
    sizes = {i: len(s) for i, s in rows}
    assert all((r.n_shingles, r.component_id) == (sizes[r.doc_id], group[r.doc_id]) for r in got if r.doc_id is not None)
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    left = without_near_duplicates(documents)
    assert left.columns == documents.columns
    kept = [r.doc_id for r in left.collect()]
    assert sorted(k for k in kept if k is not None) == sorted(i for i, g in group.items() if i == g)


def test_short_texts_with_a_word_added_are_linked(spark):
    rng = random.Random(11)
    rows = []
    for pair in range(1500):
        words = [f"w{pair}x{k}" for k in range(rng.randint(8, 13))]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words, "more"]))]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (first, a), (second, b) in zip(rows[::2], rows[1::2]):
        one, two = _shingles(a), _shingles(b)
        similar = 100 * len(one & two) >= 80 * len(one | two)
        assert (got[first], got[second]) == (first, first if similar else second)


def test_shingle_hashes_match_word_runs():
    texts = _texts()
    assert [len(s) for _, s in distinct_shingles(pa.array(texts), 5)] == [len(_shingles(t)) for t in texts]


def test_shards_hold_every_row_once(documents):
    rows = documents.withColumn("Shard", F.lit("old"))
    got = shuffle_into_shards(rows, shards=7, block_rows=4).collect()
    assert sorted(str(r.text) for r in got) == sorted(str(r.text) for r in documents.collect())
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in sizes.values())
    assert max(map(len, sizes.values())) - min(map(len, sizes.values())) <= 1
    assert shuffle_into_shards(documents.limit(0)).count() == 0


def test_stored_rows_are_dealt_without_a_copy(spark, documents):
    path = run_folder(spark, "stored")
    documents.withColumn("slot", F.lit("old")).repartition(3).write.parquet(path)
    got = shuffle_into_shards(spark.read.parquet(path), shards=4, block_rows=5, as_stored=True).collect()
    assert sorted(str(r.text) for r in got) == sorted(str(r.text) for r in documents.collect())
    assert len({(r.shard, r.slot) for r in got}) == len(got)
    sizes = [sum(r.shard == k for r in got) for k in range(4)]
    assert max(sizes) - min(sizes) <= 1 and {r.slot for r in got} == set(range(max(sizes)))
    documents.limit(0).write.mode("overwrite").parquet(path)
    assert shuffle_into_shards(spark.read.parquet(path), as_stored=True).count() == 0


def test_communication_matrix_has_exact_margins():
    parts, blocks = np.array([5, 0, 17, 8]), np.array([10, 10, 5, 5])
    matrix = np.stack([communication_row(k, parts, blocks, seed=2) for k in range(4)])
    assert (matrix.sum(axis=1) == parts).all() and (matrix.sum(axis=0) == blocks).all()


def test_large_urns_draw_near_their_mean():
    rng = np.random.default_rng(1)
    draws = [_hypergeometric(rng, 3 * 10**9, 10**9, 1_000_000) for _ in range(200)]
    assert abs(np.mean(draws) - 750_000) < 150 and 300 < np.std(draws) < 580


def test_source_targets_fill_limits_and_share_the_rest(spark):
    rows = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 890), ("e", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert sum(got.values()) == pytest.approx(3000)
    assert (got["a"], got["c"], got["e"]) == (200, 20, 0)
    assert got[None] == got["b"] == pytest.approx(1390)


def test_mix_repeats_documents_as_planned(documents):
    plan = mixing_plan(documents).select("row.doc_id", "row.text", "size", "copies").collect()
    assert all(r["size"] == len(WORD.findall(r.text or "")) for r in plan)
    assert all(r.copies <= 2 for r in plan)
    mixed = mix(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r.copies for r in plan)
    assert mix(documents.limit(0)).count() == 0


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=n)) for n in (1, 9, 20, 45, 60)]
    clean = [" ".join(rng.choices(words[::-1], k=80)) for _ in range(20)]
    holding = [f"{c} {items[k % 4 + 1].upper()}\n{c}" for k, c in enumerate(clean)]
    holding[3] = holding[3].replace("A", "", 1)
    docs = spark.createDataFrame(list(enumerate([*clean, *holding, None, "", holding[0]])), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items[1:]), (9, None), (10, "")], "item_id int, text string")
    found = find_leaks(docs, bench, per_pass=4)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(20 + k, k % 4) for k in range(20)} | {(42, 0)}
    assert {r.doc_id for r in without_leaks(docs, bench).collect()} == {*range(20), 40, 41}
    assert without_leaks(docs, bench.limit(0)).count() == docs.count()


def test_passage_distance_ignores_the_surroundings():
    assert passage_distance("kitten", "the sitting cat") == 2
    assert passage_distance("abc", "xxabcxx") == 0
    assert passage_distance("abc", "") == 3


def test_automaton_accepts_one_error_in_long_terms():
    automaton = TermAutomaton({"idiot$": STRONG, "bad$": STRONG, "stupid": STRONG})
    words = ["idiot", "idot", "idioot", "idxot", "idiots", "idiotic", "bad", "bed", "stupidity", "stupd", "stxpxd", "fine"]
    counts = ToxicityModel(automaton, frozenset(), PRIOR).counts(pa.array(words))
    assert [int(c[1] > 0) + 2 * int(c[3] > 0) for c in counts] == [1, 2, 2, 2, 2, 0, 1, 0, 1, 2, 0, 0]


def test_terms_of_all_scripts_are_told_apart():
    model = ToxicityModel(TermAutomaton({"笨蛋$": STRONG, "바보$": STRONG, "𠮷𠮟$": STRONG, "idiot$": STRONG}), frozenset(), PRIOR)
    texts = ["笨蛋", "你好", "好,笨蛋。", "바보", "안녕", "𠮷𠮟", "𠮟𠮷", "idiot😀😀", "😀idiot", "😀😀"]
    assert [c[1] > 0 for c in model.counts(pa.array(texts))] == [True, False, True, True, False, True, False, True, True, False]


def test_classifiers_on_held_out_labels(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    train, test = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    good = quality_score(fit_quality(documents, train))
    toxic = toxicity_score(fit_toxicity(documents, train))
    rows = documents.join(test, "doc_id").select("quality", "toxic", good("text").alias("good"), toxic("text").alias("bad")).collect()
    assert np.mean([(r.good >= 0.5) == r.quality for r in rows]) > 0.95
    assert np.mean([(r.bad >= 0.5) == r.toxic for r in rows]) > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("\x00",), ("a" * 200_000,)], "text string")
    assert all(0 <= v <= 1 for r in odd.select(good("text"), toxic("text")).collect() for v in r)
    nothing = quality_score(fit_quality(documents, labels.limit(0)))
    assert {r[0] for r in odd.select(nothing("text")).collect()} == {0.5}
    assert odd.select(toxicity_score(fit_toxicity(documents, labels.limit(0)))("text")).count() == 4


def test_repeated_passages_are_removed_byte_by_byte(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdé ", k=300))
    fill = ["".join(rng.choices("efghijk \n", k=200)) for _ in range(30)]
    texts = [fill[k] + passage[k * 5 : k * 5 + 40 + 6 * k] + fill[-k] for k in range(20)]
    texts += [passage, passage, passage[:26], "", None, "z" * 400, "z" * 50, "z" * 49, texts[3]]
    frame = spark.createDataFrame([(k * 3, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, start string")
    seen, want = {}, {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        cover = np.zeros(len(data), dtype=bool)
        for s in range(len(data) - 49):
            if seen.setdefault(data[s : s + 50], k) < k:
                cover[s : s + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~cover])
        spans = int((np.diff(np.concatenate([[0], cover.astype(int)])) == 1).sum())
        want[k * 3] = (len(data), int(cover.sum()), spans, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(frame).collect()}
    assert got == want

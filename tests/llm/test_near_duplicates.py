"""Near-duplicate classes against all pairs compared directly."""

import random

import pytest
from pyspark.sql import functions as F

from cadenza.llm import near_duplicates


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_classes_equal_brute_force(spark, scratch):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60, 300))]
        for changed in (0, 0, 1, 2, 8):
            copy = list(base)
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    label = list(range(len(texts)))
    borderline = 0
    for i, a in enumerate(sets):
        for j in range(i):
            similarity = len(a & sets[j]) / len(a | sets[j])
            borderline += 0.79 < similarity < 0.81
            if similarity >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs, scratch).collect()}
    assert sum(got[i] != label[i] for i in got) <= borderline


def test_a_large_group_of_near_copies_is_one_class(spark, scratch):
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(400)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.duplicate_classes(docs, scratch).where("class_id != 0").isEmpty()


def test_pairs_among_many_texts_of_one_template(spark, scratch):
    rng = random.Random(3)
    template = [f"t{i}" for i in range(170)]
    texts = []
    for i in range(1500):
        own = [f"own{i}x{k}" for k in range(30)]
        texts.append(" ".join(template + own))
        if i % 10 == 0:
            # Half of the own words again: more than 0.8 to its partner, less to all others.
            texts.append(" ".join(template + own[:15] + [f"other{i}x{k}" for k in range(15)]))
    rng.shuffle(texts)
    partner = {}
    for at, text in enumerate(texts):
        partner.setdefault(text.split()[170].removeprefix("own"), []).append(at)
    want = {i: min(ids) for ids in partner.values() for i in ids}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs, scratch).collect()}
    assert sum(got[i] != want[i] for i in got) <= 1


@pytest.mark.parametrize("part", [4096, 16])
def test_last_pass_names_all_similar_pairs(spark, scratch, monkeypatch, part):
    """Without any link made before it: one key for all texts, each a class of its own."""
    monkeypatch.setattr(near_duplicates, "PART", part)
    rng = random.Random(5)
    template = [f"t{i}" for i in range(60)]
    own = [[f"own{i}x{k}" for k in range(12)] for i in range(40)]
    texts = [" ".join(template + words[: rng.choice([4, 8, 12])] + [f"other{i}x{k}" for k in range(rng.choice([0, 2, 6]))]) for i, words in enumerate(own * 3)]
    sets = [_shingles(t) for t in texts]
    similar = {(j, i) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingled = scratch.store(docs.mapInPandas(near_duplicates._shingled, near_duplicates.SETS), "sets")
    members = docs.select("doc_id", F.lit(1).cast("long").alias("key"))
    classes = docs.select("doc_id", F.col("doc_id").alias("class_id"))
    named = near_duplicates._pairs_between_classes(members, shingled, classes, scratch).collect()
    assert similar and similar <= {(r.a, r.b) for r in named}

"""Near-duplicate documents by probability-weighted MinHash, banding and exact verification.

A document is a weighted set of five-word shingles; a shingle's weight is 1 plus the logarithm of its
count. Two documents are linked when the probability Jaccard similarity of their sets is at least
``THRESHOLD`` (without repeated shingles this is the plain Jaccard similarity), and a class is a
connected group of links.

1. Equal texts collapse to the one with the smallest id.
2. Every shingle sends arrivals of a Poisson process, at the rate of its weight, to random signature
   slots; the first arrival takes a slot. Two signatures agree in a slot with a probability equal to
   the similarity. A shingle stops once its next arrival is later than the last slot taken.
3. Bands of slots are keys. Sorted by key, runs of documents are compared by signature in bounded
   blocks, and each document names its nearest partners in other classes.
4. Named pairs are verified on their whole shingle sets and linked. This repeats, with one more partner
   each time, until a round links nothing new. Pairs grow with the documents, not with the square of a
   group, because a class that is linked already names no more pairs within itself.
5. Where a key still holds several classes, all documents of different classes that share a rare shingle are
   compared in bounded blocks, by what lies outside the other text and by longer signatures. Pairs that can
   reach ``THRESHOLD`` are verified, so no link depends on a partner limit.

Defined results: texts of one to four words are one shingle; texts without words (NULL, empty) stand
alone; rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import Scratch, sized_join, small_slices
from cadenza.llm.components import connected_classes

SHINGLE = 5
THRESHOLD = 0.8
SLOTS = 120
BAND = 6
BLOCK = 256
FIRST_PARTNERS = 2
HUBS = 16
# Most texts of a rare shingle that are compared in one piece with as many others.
PART = 4096
# Texts keep this many of the shingles next rarer than a group's: two that share one have met in its group.
RARER = 16
# Signatures of 120 slots scatter by 0.04 around 0.8: a pair this far below is no candidate.
CANDIDATE = 0.7
# Similar pairs fall below this agreement about once in ten million.
SURELY_DIFFERENT = 0.6
# The same for signatures of this many slots, which tell apart texts of one template.
FINE_SLOTS = 960
SURELY_DIFFERENT_FINE = 0.73


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function: equal inputs give equal, otherwise unrelated, outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, sorted, with their weights."""
    for part in small_slices(texts):
        words = [t.split() if t else [] for t in part]
        hashes = pd.util.hash_array(np.array([w for ws in words for w in ws] or [""], dtype=object), categorize=False)
        start = 0
        for n_words in map(len, words):
            own = hashes[start : start + n_words]
            start += n_words
            width = min(SHINGLE, n_words)
            n = n_words - width + 1 if n_words else 0
            rolled = np.zeros(n, np.uint64)
            for k in range(width):
                rolled = _mix(rolled + own[k : k + n] + np.uint64(k + 1))
            found, counts = np.unique(rolled, return_counts=True)
            yield found, 1 + np.log(counts)


def signature(shingles: np.ndarray, weights: np.ndarray, n_slots: int = SLOTS) -> np.ndarray:
    """For each slot, the shingle whose arrival came first; none may be empty.

    Arrivals are drawn several at a time. All slots are usually taken by ``n_slots * (log(n_slots) + 2)``
    arrivals, and the shingles whose last one came before the last slot was taken draw on.
    """
    firsts, taken = np.full(n_slots, np.inf), np.zeros(n_slots, np.uint64)
    times, active, rates, step = np.zeros(len(shingles)), shingles, weights, 0
    at_once = 1 + int(n_slots * (np.log(n_slots) + 2) / len(shingles))
    while len(active):
        steps = np.arange(step + 1, step + at_once + 1, dtype=np.uint64)[:, None]
        step += at_once
        draws = _mix(active + steps * np.uint64(0x9E3779B97F4A7C15))
        arrivals = times - np.cumsum(np.log(((draws >> np.uint64(11)).astype(float) + 1) / 2**53) / rates, axis=0)
        times = arrivals[-1]
        slots = (_mix(draws) % np.uint64(n_slots)).astype(int).ravel()
        late_first = np.argsort(-arrivals, axis=None)
        best, who = np.full(n_slots, np.inf), np.zeros(n_slots, np.uint64)
        best[slots[late_first]] = arrivals.ravel()[late_first]
        who[slots[late_first]] = np.broadcast_to(active, draws.shape).ravel()[late_first]
        earlier = best < firsts
        firsts[earlier], taken[earlier] = best[earlier], who[earlier]
        alive = times < firsts.max()
        times, active, rates = times[alive], active[alive], rates[alive]
    return taken


def _slot_bytes(taken: np.ndarray) -> bytes:
    return (_mix(taken) & np.uint64(255)).astype(np.uint8).tobytes()


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A byte for each slot of the signature, and a key for each band; no keys for texts without words."""
    offsets = np.arange(SLOTS // BAND, dtype=np.uint64)
    for batch in batches:
        slots, keys = [], []
        for shingles, weights in shingle_sets(batch["text"]):
            if not len(shingles):
                slots.append(b"")
                keys.append([])
                continue
            taken = signature(shingles, weights)
            slots.append(_slot_bytes(taken))
            key = offsets
            for slot in taken.reshape(-1, BAND).T:
                key = _mix(key + slot)
            keys.append(key.astype(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "slots": slots, "keys": keys})


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots for all rows of a against all of b, less chance agreement of bytes."""
    if len(a) * len(b) <= 1024:
        equal = (a[:, None] == b[None]).sum(2)
    else:
        equal = np.zeros((len(a), len(b)), np.int16)
        for k in range(SLOTS):
            equal += a[:, k, None] == b[None, :, k]
    return (equal / SLOTS - 1 / 256) / (1 - 1 / 256)


def _nearest(ids: np.ndarray, classes: np.ndarray, slots: np.ndarray, partners: int) -> tuple[list, np.ndarray]:
    """Each document's nearest candidates of other classes, as pairs; and the places of the hubs."""
    near = _agreement(slots, slots)
    hubs = np.argsort(-near.sum(1), kind="stable")[:HUBS]
    near[classes[:, None] == classes[None, :]] = 0
    best = np.argsort(-near, axis=1, kind="stable")[:, :partners]
    at, which = np.nonzero(np.take_along_axis(near, best, 1) >= CANDIDATE)
    a, b = ids[at], ids[best[at, which]]
    return list(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), strict=True)), hubs


def _named_pairs(partners: int):
    """Pairs named within blocks of documents that share a key; rows arrive sorted by key.

    Each block is compared with itself and with the hubs of the blocks before it: the documents
    closest to all others of their key, which most members of a large group are linked to.
    """

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, carried = None, None
        for batch in batches:
            keys, ids, classes = (batch[c].to_numpy() for c in ("key", "doc_id", "class_id"))
            slots = np.frombuffer(b"".join(batch["slots"]), np.uint8).reshape(-1, SLOTS)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            found: set = set()
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                if keys[start] != last_key:
                    last_key, carried = keys[start], None
                for at in range(start, end, BLOCK):
                    block = [x[at : min(end, at + BLOCK)] for x in (ids, classes, slots)]
                    if carried is not None:
                        block = [np.concatenate(x) for x in zip(carried, block, strict=True)]
                    pairs, hubs = _nearest(*block, partners)
                    found.update(pairs)
                    carried = [x[hubs] for x in block]
            yield pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return name


SETS = "doc_id long, shingles array<long>, weights array<float>, total double"


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [(s.astype(np.int64), w.astype(np.float32)) for s, w in shingle_sets(batch["text"])]
        columns = {"shingles": [s for s, _ in sets], "weights": [w for _, w in sets], "total": [float(w.sum(dtype=float)) for _, w in sets]}
        yield pd.DataFrame({"doc_id": batch["doc_id"], **columns})


def probability_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Chance that weighted sampling picks the same element from both sets."""
    every, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[places[: len(a)]], y[places[len(a) :]] = wa, wb
    shared = (x > 0) & (y > 0)
    ratios, counts = np.unique(np.stack([x[shared], y[shared]]), axis=1, return_counts=True)
    return float(sum(n / np.maximum(x / p, y / q).sum() for (p, q), n in zip(ratios.T, counts, strict=True)))


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        similar = [
            probability_jaccard(*map(np.asarray, row)) >= THRESHOLD - 1e-9
            for row in zip(batch["shingles_a"], batch["weights_a"], batch["shingles_b"], batch["weights_b"], strict=True)
        ]
        yield batch.loc[similar, ["a", "b"]]


def _can_be_similar(a: Column | np.ndarray, b: Column | np.ndarray) -> Column | np.ndarray:
    """Whether texts with these shares of their weight outside the other text can reach ``THRESHOLD``.

    Probability Jaccard similarity is at most (1 - a)(1 - b) / (1 - ab).
    """
    return (1 - a) * (1 - b) >= THRESHOLD * (1 - a * b) - 1e-5


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``group``, cut only between groups."""
    rest = None
    for batch in batches:
        if batch.empty:
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["group"] == rows["group"].iloc[-1]
        yield rows[~last]
        rest = rows[last]
    if rest is not None:
        yield rest


def _finely_signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = zip(batch["shingles"], batch["weights"], strict=True)
        slots = [_slot_bytes(signature(s.astype(np.uint64), w.astype(float), FINE_SLOTS)) for s, w in pairs]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "slots": slots})


def _agree_finely(slots: np.ndarray, rarer: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows a and b may be similar by their fine signatures, and share no rarer shingle; pair by pair."""
    agree = np.zeros(len(a), bool)
    for at in range(0, len(a), BLOCK):
        x, y = a[at : at + BLOCK], b[at : at + BLOCK]
        met = ((rarer[x, :, None] == rarer[y, None, :]) & (rarer[x, :, None] != 0)).any(axis=(1, 2))
        agree[at : at + BLOCK] = ~met & ((slots[x] == slots[y]).mean(axis=1) >= SURELY_DIFFERENT_FINE)
    return agree


def _alike_in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of different classes in a group that may be similar by their bounds and signatures.

    All pairs of a group are compared in memory, a bounded number at a time, and only those found leave the task.
    """
    for rows in _whole_groups(batches):
        groups, ids, classes, before = (rows[c].to_numpy() for c in ("group", "doc_id", "class_id", "before"))
        fine = np.frombuffer(b"".join(rows["slots"]), np.uint8).reshape(-1, FINE_SLOTS)
        slots = np.ascontiguousarray(fine[:, :SLOTS])
        rarer = np.array([[*shingles, *[0] * (RARER - len(shingles))] for shingles in rows["rarer"]], np.int64).reshape(-1, RARER)
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        found: set = set()
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(groups)], strict=True):
            for at in range(start, end, BLOCK):
                x, y = slice(at, min(end, at + BLOCK)), slice(at, end)
                near = (classes[x, None] != classes[None, y]) & _can_be_similar(before[x, None], before[None, y])
                if near.any():
                    near &= _agreement(slots[x], slots[y]) >= SURELY_DIFFERENT
                    i, j = np.nonzero(near)
                    alike = _agree_finely(fine, rarer, at + i, at + j)
                    a, b = ids[x][i[alike]], ids[y][j[alike]]
                    found.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), strict=True))
        yield pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")


def _pairs_between_classes(members: DataFrame, sets: DataFrame, classes: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs (a, b) of different classes that may be similar, among documents whose keys hold several classes.

    Shingles are ordered from rare to common. What precedes the first shingle that two texts share lies
    outside the other text, and bounds their similarity. So two similar texts share one of the rare shingles
    that each starts with. The texts of such a shingle are a group. A group of many texts is cut into parts,
    and every two parts are compared in a task of their own.
    """
    several = F.min("class_id") != F.max("class_id")
    mixed = scratch.store(
        sized_join(members, classes, "doc_id").groupBy("key").agg(several.alias("mixed")).where("mixed").select("key"), "mixed-keys"
    )
    unsettled = scratch.store(
        sized_join(sized_join(members, mixed, "key").select("doc_id").distinct(), classes, "doc_id"), "unsettled"
    )
    shares = (
        sized_join(sets, unsettled, "doc_id")
        .select("doc_id", "class_id", "total", F.explode(F.arrays_zip("shingles", "weights")).alias("s"))
        .select("doc_id", "class_id", F.col("s.shingles").alias("shingle"), (F.col("s.weights") / F.col("total")).alias("share"))
    )
    # Shingles of a single class come first in the order: they are in no pair looked for.
    shared = scratch.store(
        shares.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), several.alias("mixed")).where("mixed").drop("mixed"),
        "shared-shingles",
    )
    from_common = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("shingle"))
    share_left = F.sum("share").over(from_common.rowsBetween(Window.unboundedPreceding, 0))
    rare = scratch.store(
        sized_join(shares, shared, "shingle")
        .withColumn("before", F.greatest(F.lit(0.0), 1 - share_left))
        .withColumn("rarer", F.collect_list("shingle").over(from_common.rowsBetween(1, RARER)))
        .where(_can_be_similar(F.col("before"), F.lit(0.0)))
        .select("shingle", "doc_id", "class_id", "before", "rarer"),
        "rare-shingles",
    )
    # Of two similar texts, one has at most this share outside the other.
    smaller = F.min("before") <= (1 - THRESHOLD) / (1 + THRESHOLD) + 1e-5
    parts = F.ceil(F.count(F.lit(1)) / PART).cast("int")
    sizes = scratch.store(rare.groupBy("shingle").agg(parts.alias("parts"), (several & smaller).alias("open")).where("open").drop("open"), "group-sizes")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: (part != own) | (F.col("parts") == 1))
    grouped = (
        sized_join(rare, sizes, "shingle")
        .withColumn("other", F.explode(others))
        .withColumn("group", F.xxhash64("shingle", F.least(own, "other"), F.greatest(own, "other")))
        .select("group", "doc_id", "class_id", "before", "rarer")
    )
    compared = scratch.store(sized_join(rare, sizes, "shingle").select("doc_id").distinct(), "compared")
    fine = scratch.store(sized_join(sets, compared, "doc_id", "left_semi").mapInPandas(_finely_signed, "doc_id long, slots binary"), "fine")
    return (
        grouped.join(fine, "doc_id")
        .repartition("group")
        .sortWithinPartitions("group")
        .select("group", "doc_id", "class_id", "before", "rarer", "slots")
        .mapInPandas(_alike_in_groups, "a long, b long")
        .distinct()
    )


def duplicate_classes(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, class_id) for every document; the class is the smallest doc_id of its group."""
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    with_words = texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    digests = scratch.store(
        with_words.select("doc_id", F.unhex(F.md5("text")).alias("digest")).groupBy("doc_id").agg(F.min("digest").alias("digest")),
        "digests",
    )
    copied = scratch.store(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "copied",
    )
    copies = scratch.store(
        sized_join(digests, copied, "digest").where("doc_id != first").select("doc_id", F.col("first").alias("class_id")), "copies"
    )
    distinct = sized_join(with_words, copies.select("doc_id"), "doc_id", "left_anti")
    signed = scratch.store(distinct.mapInPandas(_signed, "doc_id long, slots binary, keys array<long>"), "signed")

    keyed = signed.select("doc_id", F.explode("keys").alias("key"))
    shared = scratch.store(keyed.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    members = scratch.store(sized_join(keyed, shared, "key"), "members")
    candidates = scratch.store(members.select("doc_id").distinct(), "candidates")
    placed = scratch.store(members.join(sized_join(signed.drop("keys"), candidates, "doc_id"), "doc_id"), "placed")
    sets = scratch.store(
        sized_join(with_words, candidates, "doc_id", "left_semi").mapInPandas(_shingled, SETS),
        "sets",
    )

    def verified(pairs: DataFrame, step: str) -> DataFrame:
        side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"shingles_{s}"), F.col("weights").alias(f"weights_{s}"))
        return scratch.store(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_verified, "a long, b long"), f"links-{step}")

    def linked(classes: DataFrame, links: DataFrame, step: str) -> DataFrame:
        label = lambda s: classes.select(F.col("doc_id").alias(s), F.col("class_id").alias(f"class_{s}"))
        merged = connected_classes(
            links.join(label("a"), "a").join(label("b"), "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b")),
            scratch,
            f"merged-{step}",
        ).select(F.col("id").alias("class_id"), F.col("class_id").alias("merged"))
        return scratch.store(
            sized_join(classes, merged, "class_id", "left").select("doc_id", F.coalesce("merged", "class_id").alias("class_id")),
            f"classes-{step}",
        )

    classes = candidates.select("doc_id", F.col("doc_id").alias("class_id"))
    tested, step = None, 0
    while True:
        named = (
            sized_join(placed, classes, "doc_id")
            .repartitionByRange("key", F.xxhash64("key", "doc_id"))
            .sortWithinPartitions("key", F.xxhash64("key", "doc_id"))
            .select("key", "doc_id", "class_id", "slots")
            .mapInPandas(_named_pairs(FIRST_PARTNERS + step), "a long, b long")
            .distinct()
        )
        pairs = scratch.store(named if tested is None else named.join(tested, ["a", "b"], "left_anti"), f"pairs-{step}")
        if pairs.isEmpty():
            break
        tested = pairs if tested is None else tested.union(pairs)
        links = verified(pairs, str(step))
        if links.isEmpty():
            break
        classes = linked(classes, links, str(step))
        step += 1
    remaining = _pairs_between_classes(members, sets, classes, scratch)
    if tested is not None:
        remaining = remaining.join(tested, ["a", "b"], "left_anti")
    links = verified(scratch.store(remaining, "pairs-last"), "last")
    if not links.isEmpty():
        classes = linked(classes, links, "last")

    # A copy takes the class of the document it equals.
    moved = classes.where("doc_id != class_id").select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("merged"))
    found = scratch.store(
        sized_join(copies, scratch.store(moved, "moved"), "class_id", "left")
        .select("doc_id", F.coalesce("merged", "class_id").alias("class_id"))
        .union(moved.select(F.col("class_id").alias("doc_id"), F.col("merged").alias("class_id"))),
        "found",
    )
    ids = texts.select("doc_id").distinct()
    return sized_join(ids, found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_first_of_each_class(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents, all columns unchanged, without those that repeat one with a smaller doc_id."""
    repeats = scratch.store(duplicate_classes(docs, scratch).where("doc_id != class_id").select("doc_id"), "repeats")
    return sized_join(docs, repeats, "doc_id", "left_anti").select(*docs.columns)

"""The highest-scoring documents for each of many queries, exactly, by buckets of vectors of like length.

A document is a vector with an impact for each term, a query one with the terms' weights; the score is their
inner product. The impact grows with a term's occurrences, less so in long documents, and rare terms weigh more.

1. One pass over the texts counts the terms that queries hold. Weights and impacts follow from the counts.
2. Vectors are stored by falling length, each entry taken times the root of its term's weight, and cut
   into a few buckets.
3. Buckets are searched from the longest vectors on. A query skips a block whose longest vector, by the
   Cauchy-Schwarz inequality, can't reach the query's worst result so far; the search ends when that
   holds for all queries and all vectors left.
4. Inside a block, the query's heaviest coordinates are multiplied, and the inequality bounds the rest.
   The documents that can still reach the worst result get their exact score in whole numbers.

Queries are taken in groups of bounded size, so what tasks hold does not grow with their number.

Defined results: texts that are NULL or hold no term are never found; equal scores go by document id; rows
that repeat a document id are ranked each; rows without an id count in the statistics but are never found; query
rows with one id are one query; queries without an id, or whose terms no document holds, give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import Scratch

# Terms of all queries that are searched at once.
MAX_GROUP_TERMS = 500_000
# Buckets end after these shares of the vectors, longest first.
BUCKETS = (1 / 64, 1 / 16, 1 / 4)
# A query's heaviest coordinates are those that hold this share of its squared length.
HEAVY_SHARE = 0.8
# Bounds are widened by this much for rounding.
SLACK = 1 + 1e-9

# Terms are runs of ASCII letters and digits and of all bytes beyond ASCII; only A-Z change to lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def _query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        terms = [sorted(set(terms_of(text))) for text in batch["text"]]
        yield pd.DataFrame({"query": batch["query"], "term": terms}).explode("term").dropna(subset=["term"])


def _counts(places: dict[bytes, int]):
    """(id, n, terms, counts) of each document: its length in terms, and the places and counts of query terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                terms = terms_of(text)
                held = Counter(map(places.get, terms))
                held.pop(None, None)
                lengths.append(len(terms))
                found.append(held)
            yield pd.DataFrame({"id": batch["id"], "n": lengths, "terms": [[*f] for f in found], "counts": [[*f.values()] for f in found]})

    return count


def _with_lengths(weights: np.ndarray):
    """Adds each vector's length; its entries are impacts times the root of the term's weight."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = [math.sqrt((weights[t] * i.astype(float) ** 2).sum()) for t, i in zip(batch["terms"], batch["impacts"], strict=True)]
            yield batch.assign(length=lengths)

    return measure


class _Best:
    """The best results of one query so far, in order: score falling, then id."""

    def __init__(self, least: int, size: int):
        self.least, self._size = least, size
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort([ids, -scores])[: self._size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self._size:
            self.least = max(self.least, int(self.scores[-1]))


def _searched(queries: list[np.ndarray], weights: np.ndarray, least: np.ndarray, size: int):
    """(query, id, score) of the best documents of each task; ``least`` holds the scores to reach."""
    plans = []
    for terms in queries:
        terms = terms[np.argsort(-weights[terms], kind="stable")]
        squares = np.cumsum(weights[terms])
        heavy = 1 + int(np.searchsorted(squares, HEAVY_SHARE * squares[-1])) if len(terms) else 0
        total = float(squares[-1]) if len(terms) else 0.0
        plans.append((terms, heavy, math.sqrt(total), math.sqrt(max(0.0, total - float(squares[heavy - 1]))) if heavy else 0.0))
    norms = np.array([plan[2] for plan in plans])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [_Best(int(score), size) for score in least]
        for batch in batches:
            if batch.empty:
                continue
            ids, lengths = batch["id"].to_numpy(), batch["length"].to_numpy()
            rows = np.repeat(np.arange(len(ids)), batch["terms"].map(len))
            terms, impacts = np.concatenate(batch["terms"].to_numpy()), np.concatenate(batch["impacts"].to_numpy())
            order = np.argsort(terms, kind="stable")
            rows, impacts = rows[order], impacts[order]
            starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

            def entries(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                """Rows, weights and impacts of all documents of the block that hold the wanted terms."""
                spans = [slice(starts[t], starts[t + 1]) for t in wanted]
                sizes = starts[wanted + 1] - starts[wanted]
                return np.concatenate([rows[s] for s in spans]), np.repeat(weights[wanted], sizes), np.concatenate([impacts[s] for s in spans])

            reach = norms * lengths.max() * SLACK
            for at in np.flatnonzero((norms > 0) & (reach >= [b.least for b in best])):
                query_terms, heavy, _, rest = plans[at]
                row, weight, impact = entries(query_terms[:heavy])
                product = np.bincount(row, weight * impact, len(ids))
                square = np.bincount(row, weight * impact.astype(float) ** 2, len(ids))
                bound = product + rest * np.sqrt(np.maximum(0, lengths**2 * SLACK - square))
                survives = bound * SLACK >= best[at].least
                row, weight, impact = entries(query_terms)
                exact, kept = np.zeros(len(ids), np.int64), survives[row]
                np.add.at(exact, row[kept], weight[kept] * impact[kept])
                found = exact >= best[at].least
                best[at].add(exact[found], ids[found])
        found = [(at, i, s) for at, b in enumerate(best) for i, s in zip(b.ids.tolist(), b.scores.tolist(), strict=True)]
        yield pd.DataFrame(found, columns=["query", "id", "score"], dtype="int64")

    return search


def _search_group(docs: DataFrame, held: DataFrame, scratch: Scratch, size: int) -> DataFrame:
    """(query, rank, id, score) for a bounded number of pairs (query, term)."""
    pairs = held.toPandas().sort_values("query")
    names, starts = np.unique(pairs["query"].to_numpy(), return_index=True)
    vocabulary, places = np.unique(pairs["term"].map(bytes).to_numpy(), return_inverse=True)
    queries = np.split(places, starts[1:])
    place_of = {term: at for at, term in enumerate(vocabulary.tolist())}
    counted = scratch.store(docs.mapInPandas(_counts(place_of), "id long, n long, terms array<int>, counts array<long>"), "counts")

    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    long_text = F.expr(f"50 + (50 * n * {n_documents}L) div {max(n_terms, 1)}L")
    impacts = F.expr("transform(counts, c -> (1000000000L * c) div (1000L * c + 20L * m))")
    vectors = (
        counted.where(F.col("id").isNotNull() & (F.size("terms") > 0))
        .withColumn("m", long_text)
        .select("id", "terms", impacts.alias("impacts"))
        .mapInPandas(_with_lengths(weights), "id long, terms array<int>, impacts array<long>, length double")
    )
    by_length = [F.desc("length"), F.xxhash64("id")]
    ordered = scratch.store(vectors.repartitionByRange(*by_length).sortWithinPartitions(*by_length), "vectors")

    norms = np.array([math.sqrt(weights[terms].sum()) for terms in queries])
    least = np.ones(len(queries), np.int64)
    cuts = ordered.approxQuantile("length", [1 - share for share in BUCKETS], 0.001)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    results = None
    for step, (high, low) in enumerate(zip([math.inf, *cuts], [*cuts, 0.0], strict=True) if cuts else []):
        needed = float((least / np.maximum(norms, 1e-9)).min()) / SLACK
        if needed >= high:
            break
        bucket = ordered.where((F.col("length") < high) & (F.col("length") >= max(low, needed)))
        found = bucket.select("id", "terms", "impacts", "length").mapInPandas(
            _searched(queries, weights, least, size), "query int, id long, score long"
        )
        every = found if results is None else results.drop("rank").union(found)
        results = scratch.store(every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select("query", "id", "score", "rank"), f"best-{step}")
        for query, score in results.where(F.col("rank") == size).select("query", "score").collect():
            least[query] = max(least[query], score)
    named = docs.sparkSession.createDataFrame(list(enumerate(names.tolist())), "query int, name long")
    if results is None:
        return named.select(F.col("name").alias("query"), F.lit(0).alias("rank"), F.col("name").alias("id"), F.col("name").alias("score")).limit(0)
    return results.join(F.broadcast(named), "query").select(F.col("name").alias("query"), "rank", "id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, scratch: Scratch, size: int = 50) -> DataFrame:
    """(query, rank, id, score): the ``size`` best of ``docs(id, text)`` for each of ``queries(query, text)``."""
    held = scratch.store(
        queries.where(F.col("query").isNotNull()).select("query", "text").mapInPandas(_query_terms, "query long, term binary").distinct(), "held"
    )
    groups = max(1, math.ceil(held.count() / MAX_GROUP_TERMS))
    found = docs.sparkSession.createDataFrame([], "query long, rank int, id long, score long")
    for group in range(groups):
        part = held.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group)
        if not part.isEmpty():
            found = found.union(_search_group(docs.select("id", "text"), part, scratch.part(f"group-{group}"), size))
    return found

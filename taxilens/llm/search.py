"""Rank documents for each of a set of query texts by a frequency-ordered tree of their terms.

Only terms of the queries matter.  Each document keeps its counts of these,
frequent terms first, and documents that begin with the same terms share a path
in a tree.  Every subtree knows the highest count of each term and the lowest
length factor in it.  Together they bound the score of all its documents, so a
depth-first search leaves out subtrees that can't reach a query's best ranks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.terms import WORD_TERMS, term_lists
from taxilens.llm.words import text_slices

BEST = 20
QUERIES_AT_ONCE = 1000
TREE_DOCUMENTS = 4096
TREE_CELLS = 1 << 24
LEAF_DOCUMENTS = 64
MERGE_GROUPS = 1000
SCALE = 1_000_000_000


class Query(NamedTuple):
    """Terms of one query by their place in the order of frequency, and the weight of each, repeats included."""

    terms: np.ndarray
    weights: np.ndarray


class Searcher(NamedTuple):
    """What every task needs: each term's place, the queries, and the size of the corpus."""

    places: dict[bytes, int]
    queries: list[Query]
    documents: int
    all_terms: int


def _contribution(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Score of a term per unit of weight; grows with its count ``tf`` and falls with ``m``."""
    return (SCALE * tf) // (1000 * tf + 12 * m)


class DocumentTree:
    """Documents by the paths of their terms, with bounds for every subtree.

    ``paths`` holds each document's distinct terms in the order of frequency,
    ``counts`` how often each occurs.  Documents are kept in path order, so a
    subtree is a run of them.  Runs of up to ``LEAF_DOCUMENTS`` are leaves.
    """

    def __init__(self, paths: list[list[int]], counts: list[list[int]], m: list[int], n_terms: int):
        keys = [np.array(path, ">u4").tobytes() for path in paths]
        self.order = np.array(sorted(range(len(paths)), key=keys.__getitem__))
        lengths = np.array([len(path) for path in paths])[self.order]
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.path = np.array([t for i in self.order for t in paths[i]], np.int64)
        tf = np.array([n for i in self.order for n in counts[i]], np.int64)
        m = np.array(m, np.int64)[self.order]
        docs = np.repeat(np.arange(len(paths)), lengths)
        self.gains = np.zeros((len(paths), n_terms), np.int32)
        self.gains[docs, self.path] = _contribution(tf, m[docs])
        self._build()
        self._bound(docs, tf, m, n_terms)

    def _build(self) -> None:
        self.begin, self.end, self.parent = [], [], []
        waiting = [(0, len(self.order), 0, -1)]
        while waiting:
            a, b, depth, parent = waiting.pop()
            runs = [(a, b, depth)]
            while len(runs) == 1 and b - a > LEAF_DOCUMENTS and depth < (self.ends - self.starts)[a:b].max():
                runs = self._children(a, b, depth)
                depth += 1
            node = len(self.begin)
            self.begin.append(a)
            self.end.append(b)
            self.parent.append(parent)
            if len(runs) > 1:
                waiting += [(*run, node) for run in runs]
        self.children = [[] for _ in self.begin]
        for node, parent in enumerate(self.parent[1:], 1):
            self.children[parent].append(node)

    def _children(self, a: int, b: int, depth: int) -> list[tuple[int, int, int]]:
        """Runs of documents that share their term at ``depth``; small neighbours stay together."""
        at = self.starts[a:b] + depth
        step = np.where(at < self.ends[a:b], self.path[np.minimum(at, len(self.path) - 1)], -1)
        cuts = [a, *(a + 1 + np.flatnonzero(np.diff(step))).tolist(), b]
        runs: list[tuple[int, int, int]] = []
        for begin, end in zip(cuts, cuts[1:]):
            if runs and end - runs[-1][0] <= LEAF_DOCUMENTS:
                runs[-1] = (runs[-1][0], end, depth)
            else:
                runs.append((begin, end, depth + 1))
        return runs

    def _bound(self, docs: np.ndarray, tf: np.ndarray, m: np.ndarray, n_terms: int) -> None:
        """Bounds of every node from the highest counts and the lowest length factor below it."""
        leaf_of = np.zeros(len(self.order), np.int64)
        most = np.zeros((len(self.begin), n_terms), np.int64)
        least = np.full(len(self.begin), np.iinfo(np.int64).max // 12)
        for node, below in enumerate(self.children):
            if not below:
                leaf_of[self.begin[node] : self.end[node]] = node
        np.maximum.at(most, (leaf_of[docs], self.path), tf)
        np.minimum.at(least, leaf_of, m)
        for node in range(len(self.begin) - 1, 0, -1):
            parent = self.parent[node]
            np.maximum(most[parent], most[node], out=most[parent])
            least[parent] = min(least[parent], least[node])
        self.bounds = _contribution(most, least[:, None])

    def best(self, query: Query, ranks: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``BEST`` highest scores of ``floor`` or more; lower ``ranks`` win ties."""
        bounds = self.bounds[:, query.terms] @ query.weights
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] < floor:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            a, b = self.begin[node], self.end[node]
            found = self.gains[a:b, query.terms] @ query.weights
            new = np.flatnonzero(found >= floor)
            if len(new):
                docs, scores = np.append(docs, self.order[a + new]), np.append(scores, found[new])
                if len(docs) > BEST:
                    kept = np.lexsort((ranks[docs], -scores))[:BEST]
                    docs, scores = docs[kept], scores[kept]
                if len(docs) == BEST:
                    floor = max(floor, int(scores.min()))
        return docs, scores


def _count_terms(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents that have a term, all terms with repeats, and in how many documents each of ``terms`` occurs."""
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = known.value
        vocabulary, found, documents, length = places.keys(), Counter(), 0, 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                for text in rows.column("text").cast(pa.binary()).to_pylist():
                    here, n = set(), 0
                    for words in term_lists(text, WORD_TERMS):
                        here |= vocabulary & set(words)
                        n += len(words)
                    found.update(here)
                    documents += n > 0
                    length += n
        place = [-1, -2, *map(places.get, found)]
        yield pa.RecordBatch.from_pydict({"place": place, "n": [documents, length, *found.values()]}, schema)

    schema = pa.schema([("place", pa.int64()), ("n", pa.int64())])
    counts = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    total = dict(map(tuple, counts))
    return total.pop(-1, 0), total.pop(-2, 0), {terms[place]: n for place, n in total.items()}


def _searcher(docs: DataFrame, texts: list[str | None]) -> Searcher:
    wanted = [Counter(t for words in term_lists((text or "").encode(), WORD_TERMS) for t in words) for text in texts]
    documents, length, frequency = _count_terms(docs, sorted(set().union(*wanted)))
    ordered = sorted(frequency, key=lambda term: (-frequency[term], term))
    places = {term: place for place, term in enumerate(ordered)}
    weight = {term: int(1000 * log((2 * documents + 2) / (2 * n + 1))) for term, n in frequency.items()}
    queries = []
    for terms in wanted:
        found = [(places[t], weight[t] * n) for t, n in terms.items() if t in places]
        queries.append(Query(*np.array(found, np.int64).reshape(-1, 2).T))
    return Searcher(places, queries, documents, length)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``BEST`` documents for every query, by how often they hold its rarer terms for their length.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal
    scores rank by ascending id, and a score of 0 isn't listed.  Null and empty
    texts have no terms: such documents are never found, such queries find
    nothing.  Rows with equal ids count as separate documents or queries.
    Queries are taken ``QUERIES_AT_ONCE`` at a time; each such set reads the
    documents twice, once to count terms and once to search.
    """
    documents = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    id_type = asked.schema["query_id"].dataType.simpleString()
    rows = asked.toLocalIterator()
    found = None
    while (block := list(islice(rows, QUERIES_AT_ONCE))) or found is None:
        numbered = [(i, row["query_id"]) for i, row in enumerate(block)]
        names = docs.sparkSession.createDataFrame(numbered, f"query long, query_id {id_type}")
        ranked = _ranked(documents, _searcher(documents, [row["text"] for row in block]))
        part = ranked.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found


def _ranked(documents: DataFrame, searcher: Searcher) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(searcher)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        floors = np.ones(len(known.queries), np.int64)
        group = TaskContext.get().partitionId() % MERGE_GROUPS
        held = max(1, min(TREE_DOCUMENTS, TREE_CELLS // max(1, len(known.places))))
        ids, paths, counts, m = [], [], [], []
        for batch in batches:
            for rows in text_slices(batch, "text"):
                for at, text in enumerate(rows.column("text").cast(pa.binary()).to_pylist()):
                    tf, n = Counter(), 0
                    for words in term_lists(text, WORD_TERMS):
                        tf.update(map(known.places.get, words))
                        n += len(words)
                    tf.pop(None, None)
                    if tf:
                        ids.append(rows.column("doc_id").slice(at, 1))
                        paths.append(sorted(tf))
                        counts.append([tf[term] for term in paths[-1]])
                        m.append(75 + 25 * n * known.documents // known.all_terms)
                    if len(ids) == held:
                        yield _search_tree(known, ids, paths, counts, m, floors, group)
                        ids, paths, counts, m = [], [], [], []
        if ids:
            yield _search_tree(known, ids, paths, counts, m, floors, group)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = documents.mapInArrow(search, f"query long, doc_id {id_type}, score long, task_group long")
    best_first = (F.desc("score"), F.asc("doc_id"))
    # Many tasks find candidates for one query, so these are thinned out in groups first.
    for groups in (["query", "task_group"], ["query"]):
        window = Window.partitionBy(*groups).orderBy(*best_first)
        found = found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= BEST)
    return found


def _search_tree(known: Searcher, ids: list, paths: list, counts: list, m: list, floors: np.ndarray, group: int) -> pa.RecordBatch:
    """Best documents of one tree for every query; raises the ``floors`` that later trees must reach."""
    tree = DocumentTree(paths, counts, m, len(known.places))
    column = pa.concat_arrays(ids)
    ranks = np.empty(len(column), np.int64)
    ranks[pc.sort_indices(column, null_placement="at_start").to_numpy()] = np.arange(len(column))
    queries, docs, scores = [], [], []
    for number, query in enumerate(known.queries):
        found, values = tree.best(query, ranks, int(floors[number]))
        if len(found) == BEST:
            floors[number] = values.min()
        queries.append(np.full(len(found), number))
        docs.append(found)
        scores.append(values)
    docs = np.concatenate(docs)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(queries)), column.take(pa.array(docs)), pa.array(np.concatenate(scores)), pa.array(np.full(len(docs), group))],
        ["query", "doc_id", "score", "task_group"],
    )

"""Finding the best documents for many queries in a tree of documents that share their frequent terms.

A document is the list of its terms that queries use, the most frequent term first. Documents whose lists
begin alike share that part of their path through the tree, so sorting the lists lays the tree out: a
branch is a range of documents. Each branch knows the highest count of every term below it and the
smallest length factor. Together they bound the score of all its documents, for every query. The search
goes depth first and leaves a branch for those queries whose k-th best score the bound can't reach.
"""

from __future__ import annotations

import heapq

import numpy as np

# Branches of fewer documents are scored one by one.
LEAF_DOCUMENTS = 64


def gain(counts: np.ndarray, factor: np.ndarray | int) -> np.ndarray:
    """Saturated term frequency, in millionths: it grows with the count and falls with the length factor."""
    return (1_000_000_000 * counts) // (1000 * counts + 12 * factor)


class TermTree:
    """Documents given as rows ``offsets`` of (term, count) entries; terms are numbered by falling frequency."""

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, factors: np.ndarray, n_terms: int):
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        order = np.argsort(owner * np.int64(n_terms) + terms)
        terms, counts = terms[order], counts[order]
        paths = terms.astype(">u4").tobytes()
        ends = (4 * offsets).tolist()
        lists = [paths[a:b] for a, b in zip(ends, ends[1:])]
        self.documents = np.array(sorted(range(len(lists)), key=lists.__getitem__), np.int64)
        sizes = np.diff(offsets)[self.documents]
        self.offsets = np.r_[0, np.cumsum(sizes)]
        take = np.arange(len(terms)) + np.repeat(offsets[self.documents] - self.offsets[:-1], sizes)
        self.terms, self.counts, self.factors = terms[take], counts[take], factors[self.documents]
        self.gains = gain(self.counts, np.repeat(self.factors, sizes))
        self.n_terms = n_terms

    def term_at(self, depth: int, start: int, stop: int) -> np.ndarray:
        """The term at a depth of each document's path, -1 where the path has ended."""
        at = self.offsets[start:stop] + depth
        there = at < self.offsets[start + 1 : stop + 1]
        return np.where(there, self.terms[np.minimum(at, len(self.terms) - 1)], -1)

    def branches(self, depth: int, start: int, stop: int) -> tuple[int, list[tuple[int, int]]]:
        """(depth, ranges) of the branches at the first place where the paths of a range part."""
        while True:
            terms = self.term_at(depth, start, stop)
            cuts = np.flatnonzero(terms[1:] != terms[:-1]) + start + 1
            if len(cuts) or terms[0] < 0:
                bounds = [start, *cuts.tolist(), stop]
                return depth + 1, list(zip(bounds, bounds[1:]))
            depth += 1

    def highest(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """(terms below a branch, a gain that no document there exceeds for each of them)."""
        entries = slice(self.offsets[start], self.offsets[stop])
        counts = np.zeros(self.n_terms, np.int64)
        np.maximum.at(counts, self.terms[entries], self.counts[entries])
        used = np.flatnonzero(counts)
        return used, gain(counts[used], self.factors[start:stop].min())

    def search(self, weights: np.ndarray, k: int, least: np.ndarray, ids: np.ndarray) -> list[list[tuple[int, int]]]:
        """(score, document) of the k best documents for each query, in no order.

        ``weights`` has a row for each term and a column for each query. Scores below ``least`` (by query)
        and those of 0 are left out; ``least`` rises with the k-th best score. Of equal scores the one with
        the smaller of ``ids`` (by document) is better.
        """
        best: list[list[tuple[int, int, int]]] = [[] for _ in range(weights.shape[1])]
        np.maximum(least, 1, out=least)
        row = np.zeros(self.n_terms, np.int64)
        everything = len(self.documents)
        stack = [(0, 0, everything, 2 * everything, np.arange(weights.shape[1]))] if everything else []
        while stack:
            depth, start, stop, bounded, queries = stack.pop()
            ranges = []
            if stop - start > LEAF_DOCUMENTS:
                depth, ranges = self.branches(depth, start, stop)
            # A branch with most of the documents of one above it has hardly a lower bound.
            if len(ranges) < 2 or 2 * (stop - start) <= bounded:
                used, gains = self.highest(start, stop)
                own = weights[np.ix_(used, queries)]
                reach = gains @ own >= least[queries]
                queries, bounded = queries[reach], stop - start
                if not len(queries):
                    continue
            if len(ranges) > 1:
                stack += [(depth, a, b, bounded, queries) for a, b in joined(ranges)]
                continue
            own = np.ascontiguousarray(own[:, reach])
            row[used] = np.arange(len(used))
            for place in range(start, stop):
                entries = slice(self.offsets[place], self.offsets[place + 1])
                scores = self.gains[entries] @ own[row[self.terms[entries]]]
                document = int(self.documents[place])
                for i in np.flatnonzero(scores >= least[queries]).tolist():
                    found = (int(scores[i]), -int(ids[document]), document)
                    top = best[queries[i]]
                    if len(top) < k:
                        heapq.heappush(top, found)
                    else:
                        heapq.heappushpop(top, found)
                    if len(top) == k:
                        least[queries[i]] = max(least[queries[i]], top[0][0])
        return [[(score, document) for score, _, document in found] for found in best]


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Neighbouring small branches taken together, up to the size of a leaf."""
    out = [ranges[0]]
    for a, b in ranges[1:]:
        if b - out[-1][0] <= LEAF_DOCUMENTS:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out

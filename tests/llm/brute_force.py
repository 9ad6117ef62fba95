"""Brute-force Python reference implementations of the corpus operators, kept easy to verify."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations
from operator import mul

END = None


def words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, length: int) -> set[tuple]:
    """Return all ``length``-word shingles. A shorter, non-empty text yields a single shingle."""
    tokens = words(text)
    starts = range(max(len(tokens) - length, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + length]) for start in starts}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(
    texts: Mapping[int, str | None], length: int, threshold_pct: int
) -> list[dict]:
    """Group near-duplicate documents by all-pairs Jaccard similarity of their shingles."""
    sets = {
        doc_id: set(map(hash, shingles(text, length))) for doc_id, text in texts.items()
    }

    def are_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [(a, b) for a, b in combinations(sets, 2) if are_similar(sets[a], sets[b])]
    roots = components(sets, edges)
    return [
        {
            "doc_id": key,
            "n_shingles": len(sets[key]),
            "component_id": root,
            "kept": key == root,
        }
        for key, root in roots.items()
    ]


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the closest substring's edit distance and end offset, using the full DP table."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = previous[row] + (pattern_symbol != text_symbol)
            column.append(min(substitution_cost, previous[row + 1] + 1, column[-1] + 1))
        best = min(best, (column[-1], end))
    return best


def url_verdict(url: str | None, rules: Iterable[tuple[str, str, str]]) -> dict:
    """Check the URL against every rule and apply the longest match, defaulting to allow."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    domains = [host, *(host[dot + 1 :] for dot, char in enumerate(host) if char == ".")]

    def compile_wildcard(pattern: str) -> re.Pattern:
        return re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)

    matching_rules = [
        (len(domain + prefix), verdict == "block", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if any(map(compile_wildcard(domain).fullmatch, domains))
        and compile_wildcard(prefix).match(path)
    ]
    *_, rule, verdict = max(matching_rules, default=(None, "allow"))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def top_k(queries: Iterable[tuple], vectors: Sequence[tuple], k: int) -> list[dict]:
    """Return each query's exact top ``k`` neighbours by dot product. Vectors must be complete."""
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), key)
            for key, vector in vectors
            if key != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            results.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            )
    return results


class SuffixModel:
    """Reference probabilistic suffix tree, stored in dictionaries keyed by word tuples."""

    def __init__(
        self, texts: Iterable[str | None], depth: int, min_count: int, discount: float
    ):
        self.depth, self.discount = depth, discount
        next_token_counts: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for history, token in self._predictions(text):
                for start in range(len(history) + 1):
                    next_token_counts[history[start:]][token] += 1
        self.counts = next_token_counts.pop((), Counter())
        self.total = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.listed = {}
        self.unlisted_ratio = {}
        self.retained = {()}
        for context, counts in sorted(
            next_token_counts.items(), key=lambda item: len(item[0])
        ):
            self._add(context, counts, min_count)

    def _add(self, context: tuple, counts: Counter, min_count: int) -> None:
        total = counts.total()
        probs = {
            token: (n - self.discount) / total
            for token, n in counts.items()
            if n >= min_count
        }
        parent_probs = {token: self.probability(context[1:], token) for token in probs}
        backoff_mass = 1 - sum(probs.values())
        self.listed[context], self.unlisted_ratio[context] = probs, backoff_mass / (
            1 - sum(parent_probs.values())
        )
        divergence = sum(
            p * math.log(p / parent_probs[token]) for token, p in probs.items()
        )
        divergence += backoff_mass * math.log(self.unlisted_ratio[context])
        if total * divergence > 0.5 * len(probs) * math.log(total):
            self.retained.update(context[start:] for start in range(len(context)))

    def _predictions(self, text: str | None) -> list[tuple[tuple, bytes | None]]:
        tokens = (END, *words(text), END)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def _state(self, history: tuple) -> tuple:
        return history if history in self.retained else self._state(history[1:])

    def probability(self, context: tuple, token: bytes | None) -> float:
        """Return the smoothed probability of a token given its context."""
        if not context:
            return (self.counts[token] + 0.5) / self.total
        if token in self.listed[context]:
            return self.listed[context][token]
        return self.unlisted_ratio[context] * self.probability(context[1:], token)

    def score(self, text: str | None) -> dict:
        """Return the column values that scoring adds to a row with this text."""
        states = [
            (self._state(history), token) for history, token in self._predictions(text)
        ]
        return {
            "n_tokens": len(states),
            "n_known": sum(token in self.counts for _, token in states),
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in states
            ),
            "score": sum(math.log10(self.probability(*state)) for state in states),
            "context_words": sum(len(context) for context, _ in states) / len(states),
        }

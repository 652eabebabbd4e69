"""Byte-pair merging from left to right: a streaming search, and the transducer compiled from it.

Byte-pair encoding is defined by repeated merging, which needs the whole word. It has an
equivalent local form: a sequence of tokens is the encoding of its text exactly when every two
neighbours are, alone, the encoding of their joined text. Each prefix of a text then has one valid
last token, so a search from left to right with one backpointer for each position finds it.

Only positions from which a longer token can still reach ahead stay alive. They lie within the
length of the longest token.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import zip_longest

MAX_STATES = 300_000
MAX_PAIRS = 400_000


class Merges:
    """The merge rules of a vocabulary.

    ``rank(left, right)`` is the priority of merging two neighbours (lower first, equal ones from
    the left) or None; ``tokens`` are all tokens of two or more symbols. A single symbol is always
    a token.
    """

    def __init__(self, tokens: set[str], rank: Callable[[str, str], int | None]):
        self.rank, self.pairs = rank, {}
        self.last: dict[str, tuple[float, str, str]] = {}  # the merge that makes each token
        self.tokens = {token for token in tokens if self.learn(token)}
        # Tokens whose merges do not come in the order of their ranks; most vocabularies have few.
        self.unordered: set[str] = set()
        for token in sorted(self.last, key=len):
            rank, *parts = self.last[token]
            if any(p in self.unordered or (p in self.last and self.last[p][0] >= rank) for p in parts):
                self.unordered.add(token)

    @cached_property
    def prefixes(self) -> set[str]:
        return {token[:n] for token in self.tokens for n in range(1, len(token))}

    @cached_property
    def tree(self) -> dict[str, tuple]:
        """All tokens by their symbols: each leads to the token that ends there, if any, and to the
        symbols that can follow."""
        tree: dict[str, tuple] = {}
        for token in sorted(self.tokens, key=len, reverse=True):
            level = tree
            for n, symbol in enumerate(token, 1):
                ends, deeper = level.get(symbol, (symbol if n == 1 else None, {}))
                level[symbol] = (token if n == len(token) else ends, deeper)
                level = deeper
        return tree

    def learn(self, token: str) -> bool:
        """Whether merging the symbols of ``token`` ends in one token; if so, note its last merge."""
        parts = self.merged(token, 2)
        rank = self.rank(*parts) if len(parts) == 2 else None
        if rank is not None:
            self.last[token] = (rank, *parts)
        return rank is not None

    def merged(self, text: str, down_to: int = 1) -> list[str]:
        """The tokens of a short text by repeated merging, as the encoding is defined."""
        parts = list(text)
        while len(parts) > down_to:
            ranks = [self.rank(a, b) for a, b in zip(parts, parts[1:], strict=False)]
            known = [rank for rank in ranks if rank is not None]
            if not known:
                break
            at = ranks.index(min(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens are the encoding of their joined text."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > MAX_PAIRS:
                self.pairs.clear()
            if left in self.unordered or right in self.unordered:
                known = self.merged(left + right) == [left, right]
            else:
                known = not self.crossed(left, right)
            self.pairs[left, right] = known
        return known

    def crossed(self, left: str, right: str) -> bool:
        """Whether a merge across the border of two tokens comes before those that make them.

        Takes back, latest first, the merges that made the tokens next to the border. Of equal
        ranks the one further left is earlier.
        """
        last, until, also_equal = self.last, float("inf"), False
        while True:
            rank = self.rank(left, right)
            if rank is not None and (rank < until or (also_equal and rank == until)):
                return True
            a, b = last.get(left), last.get(right)
            if a and (not b or a[0] > b[0]):
                until, _, left = a
                also_equal = False
            elif b:
                until, right, _ = b
                also_equal = True
            else:
                return False

    def encode(self, text: str) -> list[str]:
        """The tokens of ``text``, each emitted as soon as no surviving path can change it.

        A path is a pair of the path before it and its last token. ``alive`` has, for each position
        that a token can still reach from, the symbols that can follow and the path up to there.
        When one position is left, all paths have converged on it and its tokens are certain.
        """
        tokens: list[str] = []
        pairs, tree = self.pairs, self.tree
        before = ""  # the last certain token
        alive: list[tuple[dict, tuple | None]] = [(tree, None)]
        for symbol, coming in zip_longest(text, text[1:]):
            best, following = None, []
            for level, path in alive:
                token, deeper = level.get(symbol, (symbol, ()))  # a symbol that no token starts with
                if token and not best:
                    last = path[1] if path else before
                    fits = not last or pairs.get((last, token))
                    if fits or (fits is None and self.fits(last, token)):
                        best = (path, token)
                if coming in deeper:
                    following.append((deeper, path))
            if following:
                following.append((tree, best))
                alive = following
            else:
                certain = []
                while best:
                    best, token = best
                    certain.append(token)
                tokens += reversed(certain)
                before, alive = tokens[-1], [(tree, None)]
        return tokens


class CountTransducer:
    """A deterministic transducer that counts the tokens of a text.

    A state is the set of positions alive in the search, each with the text since then, the token
    before it, and how many tokens fewer the text has up to there. A transition carries how many
    tokens the encoding grows by, so the count of a text is a sum along its path. Transitions are
    compiled when first met; one that is known costs a dictionary lookup.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.start = self.state((("", "", 0),))

    def state(self, alive: tuple[tuple[str, str, int], ...]) -> dict:
        """The transitions of a state, by symbol; the state itself stands under None."""
        return self.states.setdefault(alive, {None: alive})

    def compile(self, state: dict, symbol: str) -> tuple[dict, int]:
        merges, following, best, growth = self.merges, [], None, 0
        for since, last, fewer in state[None]:
            token = since + symbol
            if best is None and (not since or token in merges.tokens):
                if not last or merges.fits(last, token):
                    best, growth = token, 1 - fewer
            if token in merges.prefixes:
                following.append((token, last, fewer))
        alive = tuple((token, last, fewer + growth) for token, last, fewer in following)
        state[symbol] = found = (self.state((*alive, ("", best, 0))), growth)
        return found

    def count(self, text: str) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        state, total = self.start, 0
        for symbol in text:
            state, growth = state.get(symbol) or self.compile(state, symbol)
            total += growth
        return total

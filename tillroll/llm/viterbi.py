"""Streaming Viterbi segmentation of text into vocabulary pieces (subword tokens).

Each character boundary stores the last piece of its best path as a backpointer. No piece is longer than the
window, so only boundaries inside it can be extended. Older boundaries are pruned unless a surviving path passes
through them. Once all surviving paths share a boundary, the pieces before it are final.
See Šrámek et al., "On-line Viterbi Algorithm for Analysis of Long Biological Sequences" (2007).
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

from tillroll.llm.tasks import BoundedCache

# Maps each boundary to the last piece and the score of its best path.
Paths = dict[int, tuple[str, float]]

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class Lattice:
    """Viterbi search shared by unigram and BPE models. Subclasses select the best path to each boundary."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.window = max(map(len, scores))
        prefixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        # Map each prefix to its suffixes that are multi-character pieces, longest first.
        self._endings = {
            prefix: tuple(
                prefix[i:] for i in range(len(prefix) - 1) if prefix[i:] in scores
            )
            for prefix in prefixes
        }

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece as soon as it is final. Out-of-vocabulary characters are yielded individually."""
        suffix_pieces = self._endings
        window = self.window
        best_step = self._best_step
        paths: Paths = {0: ("", 0.0)}
        successors: dict[int, set[int]] = {}
        suffix, committed, end = "", 0, 0
        for end, character in enumerate(characters, 1):
            suffix += character
            while suffix not in suffix_pieces:
                suffix = suffix[1:]
            paths[end] = best_step(paths, end, suffix_pieces[suffix], character)
            if end >= window:
                _prune_paths(paths, successors, end - window, end)
                while len(successors.get(committed, ())) == 1:
                    del paths[committed]
                    (committed,) = successors.pop(committed)
                    yield paths[committed][0]
        remaining_pieces = []
        while end > committed:
            remaining_pieces.append(paths[end][0])
            end -= len(remaining_pieces[-1])
        yield from reversed(remaining_pieces)

    def _best_step(
        self, paths: Paths, end: int, pieces: tuple[str, ...], character: str
    ) -> tuple[str, float]:
        raise NotImplementedError


class UnigramLattice(Lattice):
    """Selects the path with the highest total log probability, breaking ties by the longest last piece."""

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def _best_step(
        self, paths: Paths, end: int, pieces: tuple[str, ...], character: str
    ) -> tuple[str, float]:
        path_scores = {
            piece: paths[end - len(piece)][1] + self.scores[piece] for piece in pieces
        }
        path_scores[character] = paths[end - 1][1] + self.scores.get(
            character, self._unknown
        )
        return max(path_scores.items(), key=lambda item: item[1])


class MergeLattice(Lattice):
    """Lattice for BPE models, whose scores are merge priorities and cannot be summed.

    A path matches the BPE output if and only if re-encoding each pair of adjacent pieces in isolation yields the
    same pair. All other transitions are invalid, which leaves one path to each boundary. See Berglund
    and van der Merwe, "Formalizing BPE Tokenization" (2023).
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self._may_adjoin = BoundedCache(
            lambda pair: self._merged("".join(pair))
            == [piece for piece in pair if piece]
        )

    def _best_step(
        self, paths: Paths, end: int, pieces: tuple[str, ...], character: str
    ) -> tuple[str, float]:
        for piece in pieces:
            if self._may_adjoin[paths[end - len(piece)][0], piece]:
                return piece, 0.0
        return character, 0.0

    def _merged(self, text: str) -> list[str]:
        pieces = list(text)
        while True:
            merge_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(pieces)
            ]
            if max(merge_scores, default=-math.inf) == -math.inf:
                return pieces
            index = merge_scores.index(max(merge_scores))
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]


def _prune_paths(
    paths: Paths, successors: dict[int, set[int]], boundary: int, end: int
) -> None:
    """Record a boundary's successors. If it has none, prune it and any ancestors left without successors."""
    candidates = range(boundary + 1, end + 1)
    successors[boundary] = {
        position
        for position in candidates
        if position - len(paths[position][0]) == boundary
    }
    while not successors[boundary]:
        del successors[boundary]
        predecessor = boundary - len(paths.pop(boundary)[0])
        successors[predecessor].remove(boundary)
        boundary = predecessor

"""Find the maximal scoring segments of a sequence and estimate their statistical significance.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999), and Karlin and
Altschul, "Methods for Assessing the Statistical Significance of Molecular Sequence Features" (1990).
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment, with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest earlier candidate with a smaller ``before``, or -1 if there is none.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find all maximal scoring segments in linear time, ordered by position. End indices are exclusive."""
    candidates: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        total_before, total = total, total + score
        if score <= 0:
            continue
        start = position
        while True:
            lower_index = len(candidates) - 1
            while lower_index >= 0 and candidates[lower_index].before >= total_before:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].after >= total:
                break
            start = candidates[lower_index].start
            total_before = candidates[lower_index].before
            del candidates[lower_index:]
        candidates.append(
            _Candidate(start, position + 1, total_before, total, lower_index)
        )
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in candidates
    ]


@dataclass(frozen=True)
class SegmentNullDistribution:
    """The extreme-value distribution of segment scores in background text.

    Among n tokens, ``n * rate * exp(-decay * (score - floor))`` segments are expected to reach a given score. A text's
    maximum score therefore follows a Gumbel distribution whose location grows with the logarithm of the text length.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: Sequence[float], n_tokens: int, floor: float) -> Self:
        """Fit to scores of at least ``floor``. The prior is one pseudo-observation with decay 1, as for true log-odds."""
        excess = [score - floor for score in scores if score >= floor]
        return cls(
            floor,
            (len(excess) + 1) / (n_tokens + 1),
            (len(excess) + 1) / (math.fsum(excess) + 1),
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return ``-log(E)``, where E is the expected number of chance segments reaching ``score`` in ``n_tokens``."""
        return self.decay * (score - self.floor) - math.log(self.rate * n_tokens)

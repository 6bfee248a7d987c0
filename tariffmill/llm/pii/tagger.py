"""Neural sequence tagging for texts of any length: decode overlapping windows and merge their predictions."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

from tariffmill.llm.pii import network
from tariffmill.llm.pii.crf import viterbi_decode, may_have_tags
from tariffmill.llm.pii.patterns import Span

# Each character group maps to one input symbol. All other characters share one additional symbol.
_SYMBOL_GROUPS = [
    " \t",
    "\n\r",
    string.digits,
    *"@.-+_%/,:;=()[]{}<>",
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    string.punctuation,
]
_CODE_POINT_TO_SYMBOL = np.array(
    [
        next(
            (index for index, group in enumerate(_SYMBOL_GROUPS) if chr(code) in group),
            len(_SYMBOL_GROUPS),
        )
        for code in range(129)
    ],
    np.uint8,
)
# Texts are padded with newlines on both sides.
_PAD_CHAR = "\n"
_WINDOWS_PER_BATCH = 512

Example = tuple[str, Sequence[Span]]


class _SpanCandidate(NamedTuple):
    start: int
    end: int
    kind: str
    evidence: float


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. Each step trains on ``batch`` windows of ``window`` characters."""

    hidden: int = 12
    embedding: int = 7
    steps: int = 500
    batch: int = 48
    window: int = 80
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    """A trained sequence tagger that detects spans of the given ``kinds``.

    Inference uses sliding windows of ``window`` characters. The ``margin`` characters at each end are context: a span
    is kept only if it overlaps the window's central region. Together, the central regions cover the whole text.
    """

    kinds: tuple[str, ...]
    weights: network.Weights
    window: int = 512
    margin: int = 32

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return sorted, non-overlapping spans for each text."""
        candidates_by_text: list[list[_SpanCandidate]] = [[] for _ in texts]
        scored_windows = self._scored_windows(texts)
        while batch := list(islice(scored_windows, _WINDOWS_PER_BATCH)):
            paths = viterbi_decode(
                np.stack([scores for *_, scores in batch], axis=2),
                self.weights.transitions,
            )
            for (text_index, offset, scores), path in zip(batch, paths.T):
                candidates_by_text[text_index] += self._sightings(
                    path, scores, offset, len(texts[text_index])
                )
        return [
            _merge_overlapping_candidates(candidates)
            for candidates in candidates_by_text
        ]

    def _scored_windows(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Score all windows and yield ``(text_index, offset, scores)`` for those that may contain a span."""
        stride = self.window - 2 * self.margin
        locations = [
            (text_index, start - self.margin)
            for text_index, text in enumerate(texts)
            for start in range(0, len(text), stride)
        ]
        for batch_start in range(0, len(locations), _WINDOWS_PER_BATCH):
            batch = locations[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = [
                _extract_padded_window(texts[text_index], offset, self.window)
                for text_index, offset in batch
            ]
            scores = network.compute_tag_scores(self.weights, _encode_windows(windows))
            for index in np.flatnonzero(
                may_have_tags(scores, self.weights.transitions)
            ):
                yield *batch[index], scores[:, :, index].copy()

    def _sightings(
        self, path: np.ndarray, scores: np.ndarray, offset: int, text_length: int
    ) -> Iterator[_SpanCandidate]:
        """Yield runs of one tag in ``path`` as candidates, with text offsets and scores relative to the outside tag."""
        for run_start, run_end in pairwise(
            np.flatnonzero(np.diff(path, prepend=0, append=0)).tolist()
        ):
            tag = path[run_start]
            start = max(offset + run_start, 0)
            end = min(offset + run_end, text_length)
            if (
                tag
                and start < end
                and run_end > self.margin
                and run_start < self.window - self.margin
            ):
                score = (
                    scores[run_start:run_end, tag] - scores[run_start:run_end, 0]
                ).sum()
                yield _SpanCandidate(start, end, self.kinds[tag - 1], float(score))


def fit_tagger(
    examples: Sequence[Example], config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on fully labelled texts, sampling 75% of the windows around a labelled span."""
    labelled_spans = [(example, span) for example in examples for span in example[1]]
    if not labelled_spans:
        raise ValueError("there is no labelled span to learn from")
    kinds = tuple(sorted({span.kind for _, span in labelled_spans}))
    rng = np.random.default_rng(config.seed)

    def sample_window() -> tuple[str, np.ndarray]:
        if rng.random() < 0.75:
            (text, spans), anchor = labelled_spans[rng.integers(len(labelled_spans))]
            offset = int(
                rng.integers(
                    *sorted((anchor.end + 1 - config.window, anchor.start - 1)),
                    endpoint=True,
                )
            )
        else:
            text, spans = examples[rng.integers(len(examples))]
            offset = int(rng.integers(len(text) + 1)) - config.window // 2
        tags = np.zeros(config.window, np.int8)
        for kind, start, end in spans:
            tags[max(start - offset, 0) : max(end - offset, 0)] = kinds.index(kind) + 1
        return _extract_padded_window(text, offset, config.window), tags

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            windows, tags = zip(*(sample_window() for _ in range(config.batch)))
            yield _encode_windows(windows), np.stack(tags, axis=1)

    weights = network.init_weights(
        len(_SYMBOL_GROUPS) + 1, len(kinds) + 1, config.hidden, config.embedding, rng
    )
    return Tagger(
        kinds, network.fit(weights, generate_batches(), config.steps, config.rate)
    )


def _extract_padded_window(text: str, start: int, length: int) -> str:
    return (_PAD_CHAR * -start + text[max(start, 0) : start + length]).ljust(
        length, _PAD_CHAR
    )


def _encode_windows(windows: Sequence[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    return (
        _CODE_POINT_TO_SYMBOL.take(code_points, mode="clip")
        .reshape(len(windows), -1)
        .T.copy()
    )


def _merge_overlapping_candidates(candidates: list[_SpanCandidate]) -> list[Span]:
    """Merge overlapping candidates across windows, giving each span the kind with the highest total score."""
    merged: list[tuple[int, int, dict[str, float]]] = []
    for start, end, kind, score in sorted(candidates):
        kind_scores: dict[str, float] = {}
        if merged and start < merged[-1][1]:
            start, previous_end, kind_scores = merged.pop()
            end = max(end, previous_end)
        kind_scores[kind] = kind_scores.get(kind, 0.0) + score
        merged.append((start, end, kind_scores))
    return [
        Span(max(kind_scores, key=kind_scores.get), start, end)
        for start, end, kind_scores in merged
    ]

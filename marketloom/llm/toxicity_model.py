"""The toxicity model and its training on a bounded sample of labelled texts.

Training uses multiple-instance learning: each sentence is represented by its *witness*, the word with the highest
SVM margin (Andrews, Tsochantaridis and Hofmann, 2002). Labels usually apply to whole texts: every sentence of a
clean text is clean, and ``_estimate_word_attribution`` is used to find the toxic sentences of a toxic text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.shingles import shingle_hashes
from marketloom.llm.string_kernel import FEATURE_BITS, fit_svm, compute_margins
from marketloom.operators.arrays import run_starts

# Longer words, as in scripts without spaces, are split into overlapping windows.
_WINDOW_LETTERS = 24
_WINDOW_PATTERN = re.compile(
    f"(?=(.{{1,{_WINDOW_LETTERS}}})).{{1,{_WINDOW_LETTERS // 2}}}"
)
_STEM_LETTERS = 5
_ATTRIBUTION_STEPS = 30
_MIN_ATTRIBUTION = 0.15
_NON_TOXIC_MARGIN = -0.7
# A word must be at least this many times as frequent in toxic texts as in clean ones to be a toxic witness.
_MIN_FREQUENCY_RATIO = 5
# A text is scored on two features: the mean margins of its top two words and of this top fraction of its words.
_WORST_SHARE = 0.02
# L2 penalties for those two features and the intercept. The second gains weight only if the labels support it.
_CALIBRATION_PENALTIES = (0.05, 1.0, 0.05)
_SENTENCES_PER_TEXT = 6
_FOLDS = 4
_ROUNDS = 3
# Class weights: clean witnesses far outnumber toxic ones, so false negatives cost more.
_TOXIC_COST, _CLEAN_COST = 15.0, 3.0
_NEGATIVES_PER_ROUND = 500


@dataclass(frozen=True)
class ToxicityModel:
    """SVM weights, and the logistic calibration coefficients that map a text's margins to a probability."""

    weights: np.ndarray
    curve: np.ndarray

    def word_margins(self, words: list[str]) -> np.ndarray:
        """Compute each word's margin. A long word gets the maximum margin over its windows."""
        is_single_window = np.array(
            [len(word) <= _WINDOW_LETTERS and word.isalnum() for word in words], bool
        )
        margins = np.empty(len(words), np.float32)
        svm_weights = [self.weights]
        margins[is_single_window] = compute_margins(
            list(compress(words, is_single_window)), svm_weights
        )[0]
        margins[~is_single_window] = [
            compute_margins(_windows(word), svm_weights).max(initial=-1)
            for word in compress(words, ~is_single_window)
        ]
        return margins

    def probability(self, word_margins: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability that each text is toxic, given its word margins."""
        return 1 / (
            1
            + np.exp(
                -(_build_calibration_features(word_margins) * self.curve).sum(axis=1)
            )
        )


def _windows(text: str) -> list[str]:
    """Split a text into words, breaking long words into overlapping windows."""
    windows_by_word = (
        [word] if len(word) <= _WINDOW_LETTERS else _WINDOW_PATTERN.findall(word)
        for word in text.split()
    )
    return [window for windows in windows_by_word for window in windows]


def _build_calibration_features(word_margins: Sequence[np.ndarray]) -> np.ndarray:
    """Build the feature matrix for logistic calibration, with one row per text."""
    features = np.tile([-1.0, -1.0, 1.0], (len(word_margins), 1))
    for row, margins in zip(features, word_margins):
        if len(margins):
            top_margins = np.sort(margins)[
                -max(2, int(len(margins) * _WORST_SHARE)) :
            ].clip(-1, 1)
            row[:2] = top_margins[-2:].mean(), top_margins.mean()
    return features


class _TrainingSample:
    """Labelled texts stored as parallel arrays of word, sentence and text IDs, with one entry per token."""

    def __init__(self, texts: Iterable[Sequence[str]], is_toxic: np.ndarray):
        word_to_id: dict[str, int] = {}
        sentences = (
            (text_id, sentence)
            for text_id, split_text in enumerate(texts)
            for sentence in split_text
        )
        tokens = (
            (word_to_id.setdefault(window, len(word_to_id)), sentence_id, text_id)
            for sentence_id, (text_id, sentence) in enumerate(sentences)
            for window in _windows(sentence)
        )
        self.words, self.sentences, self.texts = np.fromiter(tokens, (np.int32, 3)).T
        self.vocabulary = np.array(list(word_to_id), object)
        self.is_toxic = is_toxic
        self.in_toxic_text = is_toxic[self.texts]

    @cached_property
    def causes_of_word(self) -> np.ndarray:
        """Attribution feature IDs, with one column per word: row 0 for the word and row 1 for its stem."""
        terminated_words = pa.array(self.vocabulary + " ", pa.string())
        words_and_stems = pa.concat_arrays(
            [
                terminated_words,
                pc.utf8_slice_codeunits(terminated_words, 0, _STEM_LETTERS),
            ]
        )
        return (
            words_and_stems.dictionary_encode()
            .indices.to_numpy()
            .reshape(-1, len(terminated_words))
        )

    @cached_property
    def causes_in_texts(self) -> list[np.ndarray]:
        """The distinct word and stem feature IDs in each text."""
        return [
            np.unique(self.causes_of_word[:, word_ids])
            for word_ids in self.by_text(self.words)
        ]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(
            values, np.searchsorted(self.texts, np.arange(1, len(self.is_toxic)))
        )


def fit_model(
    texts: Iterable[Sequence[str]],
    is_toxic: np.ndarray,
    toxic_share: float,
    num_landmarks: int,
) -> ToxicityModel:
    """Fit one SVM per fold, calibrate on the out-of-fold margins, and average the SVM weights."""
    deduplicated = list(_deduplicate_texts(texts, is_toxic))
    is_toxic = np.array([label for _, label in deduplicated], bool)
    sample = _TrainingSample((sentences for sentences, _ in deduplicated), is_toxic)
    if sample.in_toxic_text.all() or not sample.in_toxic_text.any():
        odds = (toxic_share + 1e-9) / (1 - toxic_share + 1e-9)
        return ToxicityModel(
            np.zeros(1 << FEATURE_BITS, np.float32), np.array([0, 0, np.log(odds)])
        )
    folds = np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % _FOLDS
    trainers = [
        _Trainer(sample, folds != fold, num_landmarks) for fold in range(_FOLDS)
    ]
    fold_margins = [
        np.where(trainer.blame > _MIN_ATTRIBUTION, trainer.blame, trainer.blame - 1)
        for trainer in trainers
    ]
    for _ in range(_ROUNDS):
        svm_weights = [
            trainer.refit(word_margins)
            for trainer, word_margins in zip(trainers, fold_margins)
        ]
        fold_margins = compute_margins(sample.vocabulary, svm_weights)
    margins_by_text = sample.by_text(fold_margins[folds[sample.texts], sample.words])
    return ToxicityModel(
        np.mean(svm_weights, axis=0),
        _fit_platt_scaling(
            _build_calibration_features(margins_by_text), is_toxic, toxic_share
        ),
    )


def _deduplicate_texts(
    texts: Iterable[Sequence[str]], is_toxic: np.ndarray
) -> Iterator[tuple[Sequence[str], bool]]:
    """Drop texts that share at least half of their smallest shingle hashes with earlier texts of the same label.

    Otherwise, many copies of one toxic text would make every word in it look toxic.
    """
    seen = set()
    for sentences, label in zip(texts, is_toxic):
        sketch = {
            (label, shingle_hash)
            for shingle_hash in shingle_hashes(" ".join(sentences).encode(), 3)[
                :16
            ].tolist()
        }
        if not sketch or 2 * len(sketch & seen) < len(sketch):
            yield sentences, label
        seen |= sketch


class _Trainer:
    """Trains one SVM on the sentences of a fold's training texts."""

    def __init__(
        self, sample: _TrainingSample, train_mask: np.ndarray, num_landmarks: int
    ):
        self.vocabulary = sample.vocabulary
        self.landmarks = num_landmarks
        self.blame = _estimate_word_attribution(sample, train_mask)
        toxic_mask, clean_mask = (
            (train_mask & (sample.is_toxic == label))[sample.texts]
            for label in (True, False)
        )
        toxic_counts = np.bincount(
            sample.words[toxic_mask], minlength=len(self.vocabulary)
        )
        self.clean_counts = np.bincount(
            sample.words[clean_mask], minlength=len(self.vocabulary)
        )
        self.clean_witnesses = np.zeros(0, np.int64)
        # Exclude common words: once selected as a witness, one would be selected in more sentences every round.
        meets_frequency_ratio = (
            toxic_counts * clean_mask.sum()
            >= _MIN_FREQUENCY_RATIO * self.clean_counts * toxic_mask.sum()
        )
        is_candidate = toxic_mask & meets_frequency_ratio[sample.words]
        self.words = sample.words[is_candidate]
        self.sentences = sample.sentences[is_candidate]
        self.texts = sample.texts[is_candidate]

    def toxic_witnesses(self, word_margins: np.ndarray) -> np.ndarray:
        """Infer sentence labels within the toxic texts, and return the witnesses of the toxic sentences.

        A sentence is toxic if it has a word with attribution above ``_MIN_ATTRIBUTION``, ranks first in its text
        with a margin above ``_NON_TOXIC_MARGIN``, or ranks in the top ``_SENTENCES_PER_TEXT`` with a positive margin.
        """
        has_high_attribution = self.blame > _MIN_ATTRIBUTION
        scores = np.where(has_high_attribution, 10 + self.blame, 0) + word_margins
        token_indices = np.lexsort((-scores[self.words], self.sentences))[
            run_starts(self.sentences)
        ]
        token_indices = token_indices[
            np.lexsort((-scores[self.words[token_indices]], self.texts[token_indices]))
        ]
        witnesses = self.words[token_indices]
        text_ids = self.texts[token_indices]
        rank_in_text = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        thresholds = np.select(
            [rank_in_text == 0, rank_in_text < _SENTENCES_PER_TEXT],
            [_NON_TOXIC_MARGIN, 0],
            np.inf,
        )
        return witnesses[
            has_high_attribution[witnesses] | (word_margins[witnesses] > thresholds)
        ]

    def refit(self, word_margins: np.ndarray) -> np.ndarray:
        """Refit on the witnesses selected by these margins. Hard negatives accumulate across rounds, highest margin first."""
        toxic_ids, counts = np.unique(
            self.toxic_witnesses(word_margins), return_counts=True
        )
        if not len(toxic_ids):
            return np.zeros(1 << FEATURE_BITS, np.float32)
        unused_negatives = np.setdiff1d(
            np.flatnonzero(self.clean_counts), self.clean_witnesses, assume_unique=True
        )
        hard_negatives = unused_negatives[
            np.argsort(-word_margins[unused_negatives], kind="stable")[
                :_NEGATIVES_PER_ROUND
            ]
        ]
        clean_ids = self.clean_witnesses = np.concatenate(
            [self.clean_witnesses, hard_negatives]
        )

        toxic_landmarks = toxic_ids[
            np.argsort(-counts, kind="stable")[: self.landmarks // 2]
        ]
        clean_landmarks = clean_ids[
            np.argsort(-word_margins[clean_ids], kind="stable")[
                : self.landmarks - len(toxic_landmarks)
            ]
        ]
        return fit_svm(
            self.vocabulary[np.concatenate([toxic_ids, clean_ids])],
            np.repeat([1, -1], [len(toxic_ids), len(clean_ids)]),
            np.concatenate(
                [
                    _TOXIC_COST * np.sqrt(counts),
                    _CLEAN_COST * np.sqrt(self.clean_counts[clean_ids]),
                ]
            ),
            self.vocabulary[np.concatenate([toxic_landmarks, clean_landmarks])],
        )


def _estimate_word_attribution(
    sample: _TrainingSample, train_mask: np.ndarray, pseudocount: float = 2.0
) -> np.ndarray:
    """Estimate the probability that each word, or its stem, makes a text toxic.

    Uses a noisy-OR model, in which any word or stem can independently make a text toxic. Expectation
    maximisation shifts attribution to the features that explain the toxic texts and do not appear in clean ones.
    """
    num_features = int(sample.causes_of_word.max()) + 1
    smoothed_counts = np.full(num_features, pseudocount)
    for feature_ids in compress(sample.causes_in_texts, train_mask):
        smoothed_counts[feature_ids] += 1
    toxic_text_features = list(
        compress(sample.causes_in_texts, train_mask & sample.is_toxic)
    )
    feature_ids = np.concatenate([np.zeros(0, np.int32), *toxic_text_features])
    text_ids = np.repeat(
        np.arange(len(toxic_text_features)), list(map(len, toxic_text_features))
    )
    toxic_counts = np.bincount(feature_ids, minlength=num_features)
    feature_probs = (toxic_counts / smoothed_counts) ** 4
    for _ in range(_ATTRIBUTION_STEPS):
        text_probs = -np.expm1(
            np.bincount(text_ids, np.log1p(-feature_probs)[feature_ids])
        )
        feature_probs *= (
            np.bincount(feature_ids, 1 / text_probs[text_ids], num_features)
            / smoothed_counts
        )

    # EM misses insults that always co-occur with others, so also flag features found only in toxic texts beyond chance.
    toxic_share = toxic_counts.sum() / max((smoothed_counts - pseudocount).sum(), 1)
    is_significant = (toxic_counts + pseudocount == smoothed_counts) & (
        toxic_share**toxic_counts * num_features < 1
    )
    return 1 - np.prod(
        1 - np.maximum(feature_probs, is_significant / 2)[sample.causes_of_word], axis=0
    )


def _fit_platt_scaling(
    features: np.ndarray, is_toxic: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Fit Platt scaling coefficients, reweighting the classes to match their proportions in the full label set."""
    sample_weights = np.where(
        is_toxic,
        toxic_share / is_toxic.mean(),
        (1 - toxic_share) / (1 - is_toxic.mean()),
    )
    penalty = np.diag(_CALIBRATION_PENALTIES)
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + penalty
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (probs - is_toxic)) + penalty @ coefficients,
        )
        # Full Newton steps can overshoot when the classes are nearly separable.
        coefficients -= step / max(np.linalg.norm(step), 1)
    return coefficients

"""A sentence-level support vector machine with a string kernel and Nyström landmarks.

The kernel of two sentences is the subsequence kernel summed over pairs of their distinct words.
A sentence's margin is therefore a bias plus one weight per token, which can be cached.

Training uses multiple-instance learning (Andrews et al., 2002), as a labelled text may contain
many sentences. All sentences of a clean text are negatives. The positive sentences of a toxic text
are chosen heuristically at first and re-estimated after each fit.
"""

import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa

from feedwarden.llm.sentences import (
    MAX_WORD_LENGTH,
    TokenWords,
    Sentences,
    split_tokens,
)
from feedwarden.llm.string_kernel import Landmarks, SubsequenceKernel
from feedwarden.llm.words import WordCache, to_list

# The margin of an empty sentence. It is fixed so that only words can make a sentence toxic.
_BIAS = -1.1
# Margin thresholds for a possibly toxic sentence, an insulting word and maximum confidence.
_SUSPICIOUS, _INSULTING, _CERTAIN = -0.5, 0.5, 1.5
# Positive class weight: the cost of a false negative relative to a false positive.
_TOXIC_WEIGHT = 3
# The prior calibration weights use only a text's maximum sentence margin.
_PRIOR_CALIBRATION = np.array([0.0, 3.0, 0.0, 0.0])

_STEM_LENGTHS = (5, 6, 7, MAX_WORD_LENGTH)
_CANDIDATES_PER_TEXT = 3
_FIT_ITERATIONS = 4
_CLEAN_SENTENCES_PER_FIT = 2000
_AUGMENTATIONS_PER_FIT = 500
_SENTENCES_PER_STEP = 1000


@dataclass(frozen=True)
class SentenceSvm:
    """A trained classifier. Its size is bounded by the number of landmarks."""

    landmarks: Landmarks
    dual: np.ndarray
    calibration: np.ndarray

    def probabilities(self, blocks: Iterable[Sequence[bytes]]) -> Iterator[np.ndarray]:
        """Yield per-text toxicity probabilities for each block of UTF-8 texts."""
        cache = WordCache(self._describe)
        for texts in blocks:
            tokens = split_tokens(texts)
            weights, word_ids, is_sentence_end = map(
                np.asarray, cache.lookup(tokens.values).flatten()
            )
            sentences = Sentences(word_ids, is_sentence_end, tokens.borders)
            yield _sigmoid(
                _build_calibration_features(sentences, sentences.sums(weights) + _BIAS)
                @ self.calibration
            )

    def _describe(self, tokens: list[bytes]) -> pa.Array:
        token_words = TokenWords(tokens)
        weights = token_words.token_sums(
            self.landmarks.combine(token_words.words, self.dual)
        )
        hashes = np.array(
            [zlib.crc32(word.encode()) for word in token_words.words], np.uint32
        )
        columns = [weights, hashes[token_words.main_word], token_words.closes_sentence]
        return pa.StructArray.from_arrays(columns, ["weight", "word", "closes"])


def fit_sentence_svm(
    texts: Sequence[bytes],
    labels: Sequence[bool],
    kernel: SubsequenceKernel,
    n_landmarks: int,
    cost: float,
) -> SentenceSvm:
    """Train on UTF-8 texts, labelled True if toxic.

    If either class is missing, the model classifies every text as clean. Three quarters of the
    landmarks are candidate insults, and the rest are similar words from clean texts.
    """
    if all(labels) or not any(labels):
        return SentenceSvm(Landmarks([], kernel), np.zeros(0), _PRIOR_CALIBRATION)
    sample = _TrainingSample(texts, np.array(labels, bool))
    rng = np.random.default_rng(0)
    votes = sample.suspects()
    candidates = [word for word, _ in votes.most_common(n_landmarks * 3 // 4)]
    similar_clean_words = sample.lookalikes(
        Landmarks(candidates, kernel), n_landmarks // 4
    )
    landmarks = Landmarks(candidates + similar_clean_words, kernel)
    whitening = landmarks.whitening().astype(np.float32)

    # Initialise sentences containing a candidate insult as positive, and rank the rest randomly.
    has_candidate = (
        sample.sentence_sums(np.array([word in votes for word in sample.words])) > 0
    )
    margins = np.where(has_candidate, 1, _BIAS - rng.uniform(size=len(has_candidate)))
    negative_pool = np.flatnonzero(~sample.in_toxic_text)
    negative_rows = []
    augmented = []
    for _ in range(_FIT_ITERATIONS):
        # Hard negative mining: only clean sentences near the margin can be support vectors, so
        # each iteration adds the highest-scoring ones.
        negative_pool = negative_pool[
            np.argsort(-margins[negative_pool], kind="stable")
        ]
        hard_negatives, negative_pool = np.split(
            negative_pool, [_CLEAN_SENTENCES_PER_FIT]
        )
        negative_rows.append(sample.kernel_rows(hard_negatives, landmarks))
        positive_rows = sample.kernel_rows(sample.blamed(margins), landmarks)
        features = (
            np.concatenate([positive_rows, landmarks.matrix(augmented), *negative_rows])
            @ whitening
        )
        signs = np.where(
            np.arange(len(features)) < len(positive_rows) + len(augmented), 1, -1
        )

        dual = whitening @ _fit_linear_svm(features, signs, cost).astype(np.float32)
        margins = sample.sentence_sums(landmarks.combine(sample.words, dual)) + _BIAS
        insults = compress(
            candidates, landmarks.combine(candidates, dual) + _BIAS > _INSULTING
        )
        augmented = _augment_insults(
            [word for word in insults for _ in range(votes[word] - 1)], rng
        )

    calibration = _fit_logistic(
        _build_calibration_features(sample.sentences, margins), sample.toxic
    )
    return SentenceSvm(landmarks, dual, calibration)


class _TrainingSample:
    """Labelled texts, dictionary-encoded as indices into their distinct tokens and words."""

    def __init__(self, texts: Sequence[bytes], labels: np.ndarray) -> None:
        tokens = split_tokens(texts)
        encoded = tokens.values.dictionary_encode()
        self.stream = encoded.indices.to_numpy()
        self.readings = TokenWords(to_list(encoded.dictionary))
        self.words = self.readings.words
        self.toxic = labels
        main_word_ids = self.readings.main_word[self.stream]
        self.texts = np.split(main_word_ids, tokens.borders[1:-1])
        is_sentence_end = self.readings.closes_sentence[self.stream]
        self.sentences = Sentences(main_word_ids, is_sentence_end, tokens.borders)
        self.in_toxic_text = np.repeat(labels, self.sentences.per_text)

    def blamed(self, margins: np.ndarray) -> np.ndarray:
        """Return the indices of the sentences to use as positive examples.

        Each toxic text contributes its top-scoring sentence and any with a positive margin. A text
        with no margin above `_SUSPICIOUS` is treated as mislabelled and skipped.
        """
        top_indices = self.sentences.highest(margins)[self.toxic]
        top_indices = top_indices[margins[top_indices] > _SUSPICIOUS]
        return np.union1d(
            top_indices, np.flatnonzero(self.in_toxic_text & (margins > 0))
        )

    def sentence_sums(self, word_values: np.ndarray) -> np.ndarray:
        return self.sentences.sums(self.readings.token_sums(word_values)[self.stream])

    def suspects(self) -> Counter[str]:
        """Count votes for candidate insults.

        Each toxic text votes for those of its words whose stems have the highest toxic-class lift.
        """
        lift = np.zeros(len(self.words))
        odds = self.toxic.mean() / (1 - self.toxic.mean())
        for length in _STEM_LENGTHS:
            stem_to_id = defaultdict(count().__next__)
            stem_ids = np.array([stem_to_id[word[:length]] for word in self.words])
            doc_freq = np.zeros((2, len(stem_to_id)))
            for word_ids, is_toxic in zip(self.texts, self.toxic):
                doc_freq[int(is_toxic), stem_ids[word_ids]] += 1
            expected = doc_freq[0] * odds
            lift = np.maximum(
                lift, ((doc_freq[1] - expected) / (expected + 1))[stem_ids]
            )
        votes = Counter()
        for word_ids in map(np.unique, compress(self.texts, self.toxic)):
            top_ids = word_ids[
                np.argsort(-lift[word_ids], kind="stable")[:_CANDIDATES_PER_TEXT]
            ]
            votes.update(
                self.words[i]
                for i in top_ids
                if lift[i] >= max(lift[top_ids[0]], 1) / 2
            )
        del votes[""]
        return votes

    def lookalikes(self, landmarks: Landmarks, limit: int) -> list[str]:
        """Return up to `limit` words from clean texts that are most similar to the landmarks."""
        clean_word_ids = np.unique(np.concatenate([*compress(self.texts, ~self.toxic)]))
        words = sorted({self.words[i] for i in clean_word_ids} - {*landmarks.words})
        similarity = landmarks.combine(words, np.ones(len(landmarks.words)))
        return [words[i] for i in np.argsort(-similarity, kind="stable")[:limit]]

    def kernel_rows(self, sentence_ids: np.ndarray, landmarks: Landmarks) -> np.ndarray:
        """Compute the kernel matrix between the given sentences and the landmarks."""
        rows = np.zeros((len(sentence_ids), len(landmarks.words)), np.float32)
        spans = map(
            slice,
            self.sentences.starts[sentence_ids],
            self.sentences.ends[sentence_ids],
        )
        sentence_tokens = [
            self.stream[span][self.sentences.is_first_use[span]] for span in spans
        ]
        for start in range(0, len(sentence_tokens), _SENTENCES_PER_STEP):
            word_to_row = defaultdict(count().__next__)
            batch = [
                [
                    word_to_row[i]
                    for token_id in token_ids
                    for i in self.readings.of_token[token_id]
                ]
                for token_ids in sentence_tokens[start : start + _SENTENCES_PER_STEP]
            ]
            word_kernel = landmarks.matrix([self.words[i] for i in word_to_row])
            rows[start : start + len(batch)] = [
                word_kernel[word_rows].sum(axis=0) for word_rows in batch
            ]
        return rows


def _augment_insults(insults: Sequence[str], rng: np.random.Generator) -> list[str]:
    """Generate extra positive examples by inserting one random letter into sampled insults."""
    augmented = []
    for word in rng.choice(insults, _AUGMENTATIONS_PER_FIT).tolist() if insults else []:
        position = rng.integers(len(word) + 1)
        letter = rng.choice([*string.ascii_lowercase])
        augmented.append(word[:position] + letter + word[position:])
    return augmented


def _build_calibration_features(
    sentences: Sentences, margins: np.ndarray
) -> np.ndarray:
    """Build the per-text features for probability calibration.

    The columns are an intercept, the maximum margin, log1p of the total margin in excess of
    `_SUSPICIOUS`, and an interaction between that excess and the log sentence count.
    """
    margins = np.clip(margins, -1, _CERTAIN)
    max_margin = np.maximum.reduceat(margins, sentences.first)
    excess_margin = np.add.reduceat(
        np.maximum(margins - _SUSPICIOUS, 0), sentences.first
    )
    length_term = np.minimum(excess_margin, 1) * np.log(sentences.per_text)
    return np.column_stack(
        [np.ones(len(max_margin)), max_margin, np.log1p(excess_margin), length_term]
    )


def _fit_linear_svm(features: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the squared hinge loss by Newton steps on the support vectors (Chapelle, 2007)."""
    scales = np.where(signs > 0, _TOXIC_WEIGHT**0.5, 1)
    signed_features = features * (signs * scales)[:, None].astype(np.float32)
    targets = (1 - signs * _BIAS) * scales
    penalty = np.eye(features.shape[1]) / cost

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(targets - signed_features @ weights.astype(np.float32), 0)

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights / cost + np.square(compute_slack(weights)).sum(
            dtype=float
        )

    weights = np.zeros(len(penalty))
    for _ in range(50):
        is_support = compute_slack(weights) > 0
        support = signed_features[is_support]
        newton_weights = np.linalg.solve(
            support.T @ support + penalty, targets[is_support] @ support
        )
        best_weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(6)),
            key=compute_loss,
        )
        if compute_loss(best_weights) > compute_loss(weights) * (1 - 1e-4):
            break
        weights = best_weights
    return weights


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation towards `_PRIOR_CALIBRATION`."""
    prior = _PRIOR_CALIBRATION
    hessian_bound = features.T @ features / 4 + np.eye(len(prior))
    preconditioner = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(2000):
        residuals = labels - _sigmoid(features @ weights)
        weights = weights + preconditioner @ (
            features.T @ residuals - (weights - prior)
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2

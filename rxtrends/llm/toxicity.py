"""Toxicity classifier using a support vector machine (SVM) with a subsequence string kernel.

Training uses multiple-instance learning with sentences as bags of words (Andrews et al., 2002):
each toxic sentence needs one positive word, its *witness*, and every word of a clean sentence must
be negative. A text's score is a weighted average of its two highest word margins, so clean text
cannot dilute an insult. The kernel matches obfuscations such as ``idxiot`` to ``idiot``; embedded
punctuation (``id.iot``) and spaced-out letters (``i d i o t``) are normalized beforehand.

The model has a fixed size. Scoring is one pass with no shuffle, once per distinct word of a shard.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxtrends.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
    is_run_start,
)
from rxtrends.llm.classifier import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    LabelledTexts,
    TextClassifier,
    collect_training_sample,
)
from rxtrends.llm.subsequence_kernel import FEATURE_BITS, NystromMap, SubsequenceKernel
from rxtrends.llm.svm import fit_squared_hinge
from rxtrends.llm.texts import TokenizedTexts, split_words

N_LANDMARKS = 768

_SCORING_SHARD_BYTES = 4 << 20
_MIN_SPELLED_LETTERS = 4
_OVERLAP = 24
# Word margins are clipped to this range. A text without words scores as clean.
_CLEAN, _TOXIC = -1.0, 1.0
# Weight of a text's highest word margin; the second highest gets the remainder.
_TOP_SCORE_RATIO = 0.6

# A word is a toxic candidate if one of its prefixes of these lengths reaches the minimum odds
# ratio. The significance threshold allows about _FALSE_POSITIVE_RATE words to pass by chance.
_STEM_LENGTHS = (4, 5, 7, 24)
_MIN_ODDS_RATIO = 5
_FALSE_POSITIVE_RATE = 0.1
_NEIGHBOUR_PRIME = 1_000_003

_DISGUISED_WITNESSES, _DISGUISE_COST = 100, 0.1
# Training has converged once no clean word outside the working set scores above this margin.
_SETTLED, _MAX_ROUNDS = -0.5, 20
_CLEAN_WORDS_PER_ROUND = 600


def _split_long_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, splitting words of length ``2 * _OVERLAP`` or more into overlapping chunks."""
    words = split_words(texts)
    if (pc.utf8_length(words.vocabulary).to_numpy() < 2 * _OVERLAP).all():
        return words
    return split_words(
        pc.replace_substring_regex(texts, 2 * rf"(\S{{{_OVERLAP}}})", r"\1\2 \2")
    )


def normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase, letter-only words, and join runs of single letters into words."""
    raw = _split_long_words(texts.cast(pa.large_string()))
    normalized = pc.replace_substring_regex(pc.utf8_lower(raw.vocabulary), r"\PL+", "")
    lengths = pc.utf8_length(normalized).to_numpy()
    has_letters = (lengths > 0)[raw.ids]
    ids = raw.ids[has_letters]
    offsets = raw.bounds - np.searchsorted(np.flatnonzero(~has_letters), raw.bounds)

    letter_positions = np.flatnonzero((lengths == 1)[ids])
    text_indices = np.searchsorted(offsets, letter_positions, "right")
    run_ids = np.cumsum(
        is_run_start(letter_positions - np.arange(len(letter_positions)))
        | is_run_start(text_indices)
    )
    is_spelled_out = np.bincount(run_ids)[run_ids] >= _MIN_SPELLED_LETTERS
    letter_positions = letter_positions[is_spelled_out]
    run_starts = np.flatnonzero(is_run_start(run_ids[is_spelled_out]))
    letters = pa.LargeListArray.from_arrays(
        [*run_starts, len(letter_positions)], normalized.take(ids[letter_positions])
    )
    joined = pc.binary_join(letters, pa.scalar("", normalized.type))
    ids[letter_positions[run_starts]] = len(normalized) + np.arange(len(joined))

    encoded = pa.concat_arrays([normalized, joined]).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy()[ids], offsets)


def _max_per_list(
    values: np.ndarray, offsets: np.ndarray, default: float
) -> np.ndarray:
    """Return the maximum of each list, or ``default`` for an empty list."""
    maxima = np.full(len(offsets) - 1, default)
    has_values = np.diff(offsets) > 0
    maxima[has_values] = np.maximum.reduceat(values, offsets[:-1][has_values])
    return maxima


def _count_distinct_contexts(
    words: TokenizedTexts, text_mask: np.ndarray
) -> np.ndarray:
    """Count each word's distinct (previous word, next word) contexts in the selected texts."""
    ids = words.ids[np.repeat(text_mask, np.diff(words.bounds))].astype(np.int64)
    context_hashes = (
        np.roll(ids, 1) * _NEIGHBOUR_PRIME + np.roll(ids, -1)
    ) & 0xFFFFFFFF
    context_word_ids = sorted_distinct(ids << 32 | context_hashes) >> 32
    return np.bincount(context_word_ids, minlength=len(words.vocabulary))


def _estimate_word_toxicity(words: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Return an initial toxicity score for each word as a log-likelihood ratio.

    The score measures how overrepresented the word or its prefix is in toxic texts. Occurrences
    count once per context, so duplicate toxic texts do not inflate the scores of harmless words.
    """
    toxic_counts = _count_distinct_contexts(words, labels)
    clean_counts = _count_distinct_contexts(words, ~labels)
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    scores = np.zeros(len(words.vocabulary))
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        stem_ids = stems.dictionary_encode().indices.to_numpy()
        toxic = np.bincount(stem_ids, toxic_counts) + 1e-9
        clean = np.bincount(stem_ids, clean_counts) + 1e-9
        total = toxic + clean
        llr = toxic * np.log(toxic / total / base_rate) + clean * np.log(
            clean / total / (1 - base_rate)
        )
        is_candidate = toxic / clean >= _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
        scores = np.maximum(scores, (llr * is_candidate)[stem_ids])
    return scores


def derive_sentence_labels(documents: LabelledTexts) -> LabelledTexts:
    """Return distinct sentences with labels inferred from their documents' labels.

    Every sentence of a clean document is clean. In a toxic document, a sentence is toxic if it has
    the top-scoring word or a statistically significant one. The rest are dropped as unlabelled.
    """
    sentence_lists = pc.split_pattern_regex(documents.texts, r"[.!?] |\n")
    sentences = sentence_lists.flatten()
    offsets = sentence_lists.offsets.to_numpy()
    doc_indices = offsets_to_parent_indices(offsets)
    in_toxic_doc = documents.labels[doc_indices]

    words = normalize_words(sentences)
    scores = _max_per_list(
        _estimate_word_toxicity(words, in_toxic_doc)[words.ids], words.bounds, 0.0
    )
    significance_threshold = np.log1p(len(words.vocabulary) / _FALSE_POSITIVE_RATE)
    meets_threshold = (
        scores
        >= np.minimum(_max_per_list(scores, offsets, 0.0), significance_threshold)[
            doc_indices
        ]
    )
    toxic, clean = (
        sentences.filter(mask).unique()
        for mask in (in_toxic_doc & meets_threshold, ~in_toxic_doc)
    )
    labels = np.repeat([True, False], [len(toxic), len(clean)])
    return LabelledTexts(pa.concat_arrays([toxic, clean]), labels)


def _select_top_toxic_words(
    words: TokenizedTexts, labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the IDs and counts of the toxic sentences' top-scoring words, most frequent first."""
    lengths = np.diff(words.bounds)
    ids = words.ids[np.repeat(labels, lengths)]
    sentence_indices = offsets_to_parent_indices(lengths_to_offsets(lengths[labels]))
    score_order = np.lexsort([ids, -scores[ids], sentence_indices])
    witnesses, counts = np.unique(
        ids[score_order][is_run_start(sentence_indices)], return_counts=True
    )
    count_order = np.argsort(-counts, kind="stable")
    return witnesses[count_order], counts[count_order]


def _augment_with_obfuscations(
    witnesses: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Add low-weight variants of the most frequent witnesses, with ``*`` at each inner position."""
    weighted_words = list(zip(witnesses.to_pylist(), counts.tolist(), strict=True))
    weighted_words += [
        (f"{word[:position]}*{word[position:]}", _DISGUISE_COST * count)
        for word, count in weighted_words[:_DISGUISED_WITNESSES]
        for position in range(1, len(word))
    ]
    words, weights = zip(*weighted_words, strict=True)
    return pa.array(words, witnesses.type), np.array(weights)


@dataclass(frozen=True)
class StringKernelSvm:
    kernel: SubsequenceKernel
    direction: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        sentences: LabelledTexts,
        kernel: SubsequenceKernel,
        n_landmarks: int,
        cost: float,
    ) -> "StringKernelSvm":
        """Fit the model by alternating between selecting training words and solving the SVM.

        Each round uses the current witnesses and adds the top-scoring clean words as hard negatives.
        Up to half the landmarks are witnesses; the rest are the clean words nearest the boundary.
        """
        words = normalize_words(sentences.texts)
        labels = sentences.labels
        vocabulary = words.vocabulary
        clean_counts = _count_distinct_contexts(words, ~labels)
        clean_ids = np.flatnonzero(clean_counts)
        # Break score ties in favour of the word that is least frequent in clean sentences.
        witnesses, witness_counts = _select_top_toxic_words(
            words, labels, _estimate_word_toxicity(words, labels) - clean_counts / 2**32
        )
        if not len(witnesses):
            return cls(kernel, np.zeros(1 << FEATURE_BITS, np.float32), _CLEAN)

        negatives = clean_ids[np.argsort(-clean_counts[clean_ids], kind="stable")][
            : n_landmarks // 4
        ]
        for _ in range(_MAX_ROUNDS):
            landmarks = np.concatenate(
                [witnesses[: (n_landmarks + 1) // 2], negatives]
            )[:n_landmarks]
            nystrom = NystromMap(kernel, vocabulary.take(landmarks))
            toxic_words, toxic_weights = _augment_with_obfuscations(
                vocabulary.take(witnesses), witness_counts
            )
            vectors = nystrom.embed(
                pa.concat_arrays([toxic_words, vocabulary.take(negatives)])
            )
            weights, bias = fit_squared_hinge(
                vectors,
                np.arange(len(vectors)) < len(toxic_words),
                cost * np.concatenate([toxic_weights, clean_counts[negatives]]),
            )
            model = cls(kernel, nystrom.direction(weights), bias)
            scores = model.word_margins(vocabulary)
            if not (
                scores[np.setdiff1d(clean_ids, negatives, assume_unique=True)]
                > _SETTLED
            ).any():
                return model
            witnesses, witness_counts = _select_top_toxic_words(words, labels, scores)
            hard_negative_indices = np.argsort(-scores[clean_ids], kind="stable")[
                :_CLEAN_WORDS_PER_ROUND
            ]
            negatives = np.union1d(negatives, clean_ids[hard_negative_indices])
            negatives = negatives[np.argsort(-scores[negatives], kind="stable")]
        logging.getLogger(__name__).warning(
            "Training has not settled after %d rounds", _MAX_ROUNDS
        )
        return model

    def word_margins(self, vocabulary: pa.Array) -> np.ndarray:
        return self.kernel.project(vocabulary, self.direction) + self.bias

    def margins(self, texts: pa.Array) -> np.ndarray:
        words = normalize_words(texts)
        margins = np.clip(self.word_margins(words.vocabulary), _CLEAN, _TOXIC)[
            words.ids
        ]
        max_margins = _max_per_list(margins, words.bounds, _CLEAN)
        text_indices = offsets_to_parent_indices(words.bounds)
        max_positions = np.flatnonzero(margins == max_margins[text_indices])
        margins[max_positions[is_run_start(text_indices[max_positions])]] = _CLEAN
        return _TOP_SCORE_RATIO * max_margins + (1 - _TOP_SCORE_RATIO) * _max_per_list(
            margins, words.bounds, _CLEAN
        )


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    kernel: SubsequenceKernel | None = None,
    n_landmarks: int = N_LANDMARKS,
    cost: float = 4.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TextClassifier:
    """Train on ``documents(doc_id, text)`` and ``labels(doc_id, label)``, where 1 is toxic.

    A document may be a single sentence; for longer ones see :func:`derive_sentence_labels`.
    ``max_rows`` and ``max_bytes`` limit the sample; see :func:`collect_training_sample` for null
    and duplicate handling. Scores depend only on the text, and text that is null or has no letters
    scores as clean. If there are no labelled documents, every score is 0.
    """
    kernel = kernel or SubsequenceKernel()
    return TextClassifier.train(
        lambda sample: StringKernelSvm.fit(
            derive_sentence_labels(sample), kernel, n_landmarks, cost
        ),
        collect_training_sample(documents, labels, max_rows, max_bytes),
        score_if_unlabelled=0.0,
        shard_bytes=_SCORING_SHARD_BYTES,
    )

"""Sentence-level SVM classifier with a string kernel and Nystrom approximation.

The kernel between two sentences is the sum of the subsequence kernels between their distinct words.
After projection onto landmark words, the SVM is linear and is solved in the primal. A sentence's
margin is a sum over its words, so scoring evaluates the kernel once per distinct word in a block.

A labelled text may contain one or more sentences. All sentences in a clean text are labelled clean.
A sentence in a toxic text is labelled toxic if it contains an indicative word, meaning one that is
much more likely to occur in toxic texts.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.blocks import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_words,
    iter_text_blocks,
    window_hashes,
)
from ordermart.llm.string_kernel import LandmarkIndex

SPLIT_CHUNK_BYTES = 2 << 20

# Longer sentences and words are split into chunks of this size rather than truncated.
MAX_SENTENCE_WORDS = 32
MAX_WORD_LETTERS = 32

SPACED_LETTERS_PATTERN = r"(?:^|\s)\pL(?: \pL){3,}(?:\PL|$)"

# A word is indicative if a character n-gram of this length reaches these toxic-to-clean odds.
INDICATIVE_RUN_LENGTH = 5
INDICATIVE_ODDS = 15.0

COST = 10.0
ALLOWANCES = np.linspace(0, 1, 21)

# The bias is fixed so that sentences unlike any training data are classified as clean.
BIAS = -1.0


class SentenceBudget(NamedTuple):
    """Limits on the number of sampled sentences used to train the SVM.

    Toxic sentences are sampled round-robin by trigger word (their most indicative word), up to
    `per_culprit` per trigger and `toxic` in total. Each trigger gets at least one sentence, even if
    that exceeds `toxic`. Clean sentences start as a random sample of `clean_per_pass`, and each of
    the `mining_passes` adds up to that many hard negatives. All four fields must be at least 1.
    """

    toxic: int = 2_000
    per_culprit: int = 6
    clean_per_pass: int = 1_500
    mining_passes: int = 2


class Sentences(NamedTuple):
    """Sentence `i` is in text `rows[i]` and has distinct words `codes[bounds[i]:bounds[i + 1]]`."""

    words: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values within each sentence."""
        return np.add.reduceat(
            word_values[self.codes].astype(np.float64), self.bounds[:-1]
        )


class SentenceSVM(NamedTuple):
    """A trained sentence-level SVM.

    A sentence's margin is `BIAS` plus the dot product of `coefficients` and its kernel values
    against `landmarks`. A text's margin is the sum of its positive sentence margins (or the maximum
    if none is positive), minus `allowance` times the log of its sentence count. This length penalty
    is 0 unless the labels show that long clean texts occasionally contain an offensive word.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    allowance: float = 0.0


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into lowercase sentences, stripping punctuation and joining spaced letters."""
    has_spaced_letters = pc.match_substring_regex(texts, SPACED_LETTERS_PATTERN)
    collapsed = [
        _collapse_spaced_letters(text)
        for text in texts.filter(has_spaced_letters).to_pylist()
    ]
    texts = pc.replace_with_mask(
        texts, has_spaced_letters, pa.array(collapsed, texts.type)
    )
    tokens = split_words(
        pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_LETTERS}}}", r"\0 ")
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"\PL+", ""
    ).dictionary_encode()
    is_end = pc.match_substring_regex(tokens.distinct, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )

    is_start = np.ones(len(tokens.rows), bool)
    is_start[1:] = is_end[tokens.codes[:-1]] | (tokens.rows[1:] != tokens.rows[:-1])
    positions = np.arange(len(is_start), dtype=np.int32)
    is_start = (
        positions - np.maximum.accumulate(positions * is_start)
    ) % MAX_SENTENCE_WORDS == 0
    entries = np.sort(
        np.cumsum(is_start) << 32 | normalized.indices.to_numpy()[tokens.codes]
    )
    entries = entries[run_starts(entries)]
    offsets = np.append(run_starts(entries >> 32), len(entries))
    words = normalized.dictionary.to_numpy(zero_copy_only=False)
    return Sentences(words, entries.astype(np.int32), offsets, tokens.rows[is_start])


def compute_text_margins(
    texts: pa.Array, model: SentenceSVM, landmarks: LandmarkIndex
) -> np.ndarray:
    """Return the SVM margin of each text. An empty text's margin equals the bias.

    Sentence splitting is done in chunks because its peak memory far exceeds the size of its output.
    The kernel is then evaluated once over the combined vocabulary.
    """
    chunks, vocabularies = [], []
    for chunk in iter_text_blocks(
        [pa.record_batch({"text": texts})], SPLIT_CHUNK_BYTES
    ):
        sentences = split_sentences(chunk["text"])
        vocabularies.append(pa.array(sentences.words, pa.string()))
        chunks.append((sentences._replace(words=None), len(chunk)))
    words = pa.concat_arrays(vocabularies).dictionary_encode()
    scores = landmarks.weigh(
        words.dictionary.to_numpy(zero_copy_only=False), model.coefficients
    )
    scores_by_chunk = np.split(
        scores[words.indices.to_numpy()], np.cumsum(list(map(len, vocabularies)))
    )
    margins = []
    for (sentences, n_texts), word_scores in zip(chunks, scores_by_chunk):
        text_scores, log_counts = _pool_sentence_scores(
            sentences.rows, sentences.sums(word_scores), n_texts
        )
        margins.append(text_scores - model.allowance * log_counts)
    return np.concatenate(margins)


def train(
    texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int, budget: SentenceBudget
) -> SentenceSVM:
    """Train the SVM. If either class has no sentences, the model always predicts clean."""
    sentences = split_sentences(texts)
    in_toxic_text = is_toxic[sentences.rows]
    if in_toxic_text.all() or not in_toxic_text.any():
        return SentenceSVM([], np.empty(0, np.float32))
    rng = np.random.default_rng(0)
    positives, triggers, ranked_triggers = _sample_toxic_sentences(
        sentences, is_toxic, budget
    )
    clean_indices = np.flatnonzero(~in_toxic_text)

    # Half the landmarks are the most frequent trigger words; the rest are similar clean words.
    toxic_landmarks = LandmarkIndex(
        sentences.words[ranked_triggers[: n_landmarks // 2]]
    )
    similarity = np.concatenate(
        [k.max(axis=1) for k in toxic_landmarks.kernel_blocks(sentences.words)]
    )
    clean_codes = np.setdiff1d(
        sentences.codes[_word_indices(sentences, clean_indices)], ranked_triggers
    )
    similar_codes = _top_k_indices(
        clean_codes, similarity, n_landmarks - len(toxic_landmarks.words)
    )
    landmarks = LandmarkIndex([*toxic_landmarks.words, *sentences.words[similar_codes]])
    projection = _nystrom_projection(landmarks.kernel(landmarks.words))

    obfuscated_kernel = landmarks.kernel(
        [_obfuscate_word(word, rng) for word in sentences.words[triggers]]
    )
    toxic_features = (
        np.vstack(
            [
                _landmark_kernel_matrix(sentences, positives, landmarks),
                obfuscated_kernel,
            ]
        )
        @ projection
    )
    negatives = rng.permutation(clean_indices)[: budget.clean_per_pass]
    sentence_scores = np.maximum.reduceat(
        similarity[sentences.codes], sentences.bounds[:-1]
    )
    for _ in range(budget.mining_passes):
        negatives = np.union1d(
            negatives,
            _top_k_indices(clean_indices, sentence_scores, budget.clean_per_pass),
        )
        weights = _fit_svm_weights(
            toxic_features,
            _landmark_kernel_matrix(sentences, negatives, landmarks) @ projection,
        )
        coefficients = (projection @ weights).astype(np.float32)
        sentence_scores = sentences.sums(landmarks.weigh(sentences.words, coefficients))

    text_scores, log_counts = _pool_sentence_scores(
        sentences.rows, sentence_scores, len(texts)
    )
    errors = [
        np.sum((text_scores >= allowance * log_counts) != is_toxic)
        for allowance in ALLOWANCES
    ]
    best_allowances = ALLOWANCES[errors == min(errors)]
    return SentenceSVM(
        landmarks.words,
        coefficients,
        float(np.median(best_allowances)) if best_allowances[0] else 0.0,
    )


def _pool_sentence_scores(
    rows: np.ndarray, scores: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the pooled sentence margin and the log sentence count for each text."""
    max_scores = np.zeros(n_texts)
    np.maximum.at(max_scores, rows, scores)
    positive_sums = np.bincount(rows, np.maximum(scores + BIAS, 0), n_texts)
    log_counts = np.log(np.maximum(np.bincount(rows, minlength=n_texts), 1))
    return np.where(positive_sums > 0, positive_sums, max_scores + BIAS), log_counts


def _sample_toxic_sentences(
    sentences: Sentences, is_toxic: np.ndarray, budget: SentenceBudget
) -> tuple[np.ndarray, ...]:
    """Sample toxic sentences, stratified by trigger word.

    Return the sampled indices, the trigger of each, and all triggers by descending frequency.
    """
    odds = _word_toxicity_odds(sentences, is_toxic)[sentences.codes]
    starts = sentences.bounds[:-1]
    lengths = np.diff(sentences.bounds)
    max_odds = np.maximum.reduceat(odds, starts)
    triggers = np.maximum.reduceat(
        sentences.codes * (odds == np.repeat(max_odds, lengths)), starts
    )
    text_max_odds = np.zeros(len(is_toxic), max_odds.dtype)
    np.maximum.at(text_max_odds, sentences.rows, max_odds)
    # Small samples may have no word that reaches INDICATIVE_ODDS; fall back to each text's maximum.
    odds_floor = np.median(text_max_odds[is_toxic]) / 2
    thresholds = np.minimum(np.maximum(text_max_odds, odds_floor), INDICATIVE_ODDS)
    thresholds[np.bincount(sentences.rows, minlength=len(is_toxic)) == 1] = 0
    candidates = np.flatnonzero(
        is_toxic[sentences.rows] & (max_odds >= thresholds[sentences.rows])
    )
    candidates = candidates[np.argsort(triggers[candidates], kind="stable")]
    group_starts = run_starts(triggers[candidates])
    counts = np.diff(group_starts, append=len(candidates))
    frequency_order = np.argsort(-counts, kind="stable")
    quotas = np.minimum(counts[frequency_order], budget.per_culprit)
    ranks = concat_ranges(np.zeros_like(quotas), quotas)
    selected = np.sort(
        np.argsort(ranks, kind="stable")[: max(budget.toxic, len(group_starts))]
    )
    sampled = candidates[concat_ranges(group_starts[frequency_order], quotas)[selected]]
    return (
        sampled,
        triggers[sampled],
        triggers[candidates[group_starts[frequency_order]]],
    )


def _word_toxicity_odds(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return the highest smoothed toxic-to-clean odds among each word and its character n-grams."""
    rows = np.repeat(sentences.rows.astype(np.int64), np.diff(sentences.bounds))
    text_word_pairs = np.sort(rows << 32 | sentences.codes)
    text_word_pairs = text_word_pairs[run_starts(text_word_pairs)]
    word_codes = text_word_pairs.astype(np.int32)
    in_toxic_text = is_toxic[text_word_pairs >> 32]
    n_toxic = np.bincount(word_codes[in_toxic_text], minlength=len(sentences.words))
    n_clean = np.bincount(word_codes[~in_toxic_text], minlength=len(sentences.words))
    prior_odds = n_toxic.sum() / n_clean.sum()

    def compute_odds(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        return ((toxic_counts / prior_odds + 3) / (clean_counts + 3)).astype(np.float32)

    delimited = "".join(f"^{word}$" for word in sentences.words).encode("utf-32-le")
    ngrams = window_hashes(np.frombuffer(delimited, np.uint32), INDICATIVE_RUN_LENGTH)
    word_ids = np.repeat(
        np.arange(len(n_toxic)), [len(word) + 2 for word in sentences.words]
    )
    within_word = word_ids[: len(ngrams)] == word_ids[INDICATIVE_RUN_LENGTH - 1 :]
    word_ids, ngrams = (
        word_ids[: len(ngrams)][within_word],
        np.unique(ngrams[within_word], return_inverse=True)[1],
    )
    # Cap each word's count at 3, so only n-grams shared by many words (e.g. stems) are indicative.
    weights = 3 / np.maximum(n_toxic + n_clean, 3)
    ngram_odds = compute_odds(
        *(np.bincount(ngrams, (n * weights)[word_ids]) for n in (n_toxic, n_clean))
    )
    word_odds = compute_odds(n_toxic, n_clean)
    np.maximum.at(word_odds, word_ids, ngram_odds[ngrams])
    return word_odds


def _landmark_kernel_matrix(
    sentences: Sentences, indices: np.ndarray, landmarks: LandmarkIndex
) -> np.ndarray:
    """Compute the kernel matrix between the selected sentences and the landmarks."""
    kernel_rows = []
    for batch in np.split(indices, range(64, len(indices), 64)):
        word_kernel = landmarks.kernel(
            sentences.words[sentences.codes[_word_indices(sentences, batch)]]
        )
        starts = lengths_to_offsets(
            sentences.bounds[batch + 1] - sentences.bounds[batch]
        )[1:-1]
        kernel_rows += [
            word_rows.sum(axis=0) for word_rows in np.split(word_kernel, starts)
        ]
    return np.vstack(kernel_rows)


def _nystrom_projection(gram: np.ndarray) -> np.ndarray:
    """Return the Nystrom map: the square root of the pseudo-inverse of the landmark Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    above_cutoff = eigenvalues > 1e-4
    return (eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])).astype(
        np.float32
    )


def _fit_svm_weights(
    toxic_features: np.ndarray, clean_features: np.ndarray
) -> np.ndarray:
    """Fit weights with squared hinge loss using Newton's method (Keerthi and DeCoste 2005)."""
    signed_features = np.vstack([toxic_features, -clean_features])
    target_margins = np.repeat(
        np.float32([1 - BIAS, 1 + BIAS]), [len(toxic_features), len(clean_features)]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + COST
            * np.square(np.maximum(target_margins - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1], np.float32)
    for _ in range(50):
        is_active = signed_features @ weights <= target_margins
        support_vectors = signed_features[is_active]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / COST
        step = (
            np.linalg.solve(
                hessian, target_margins[is_active] @ support_vectors
            ).astype(np.float32)
            - weights
        )
        previous_loss, weights = loss(weights), min(
            (weights + step / 2**k for k in range(8)), key=loss
        )
        if loss(weights) > 0.999 * previous_loss:
            break
    return weights


def _word_indices(sentences: Sentences, sentence_indices: np.ndarray) -> np.ndarray:
    starts = sentences.bounds[sentence_indices]
    return concat_ranges(starts, sentences.bounds[sentence_indices + 1] - starts)


def _top_k_indices(candidates: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    """Insert an underscore at a random position so training also covers obfuscated spellings."""
    position = rng.integers(1, max(len(word), 2))
    return f"{word[:position]}_{word[position:]}"


def _collapse_spaced_letters(text: str) -> str:
    return re.sub(
        r"\b[^\W\d_](?: [^\W\d_]){3,}\b", lambda match: match[0].replace(" ", ""), text
    )

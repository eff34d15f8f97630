"""Language classifier using averaged hashed subword embeddings and a linear softmax layer.

Implements the model from Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Subwords are byte n-grams of lowercased words padded with boundary markers. The model is trained by
stochastic gradient descent on passages of one to a few dozen words, so it handles both short and
long texts. Its confidence is then calibrated on held-out documents.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnlight.llm import arrays

UNDETERMINED = "und"
BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 5
EMBEDDING_DIM = 16
MAX_PASSAGE_WORDS = 32
PASSAGES_PER_STEP = 64
CALIBRATION_PASSAGES = 4_000
# Hold out every nth document of each language for calibration.
CALIBRATION_STRIDE = 8
# Batch size for subword extraction, in bytes of word data.
WORD_BYTES_PER_STEP = 1 << 18
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps non-letter ASCII characters to a space and leaves all other bytes unchanged.
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Always predicts ``und`` if it has no languages."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    is_familiar: np.ndarray
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive of plain arrays, so loading executes no code."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> LanguageModel:
        with np.load(io.BytesIO(content)) as archive:
            fields = {
                name: value if value.ndim else value.item()
                for name, value in archive.items()
            }
        return cls(tuple(fields.pop("languages").tolist()), **fields)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``rejected`` per text. Texts must be non-null."""
        logits, familiarity = self.assess(_tokenize(texts))
        probabilities = _softmax(logits)
        has_letter = arrays.column_to_numpy(pc.match_substring_regex(texts, r"\pL"))
        is_classifiable = has_letter & bool(self.languages)
        label_idx = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        score = np.where(is_classifiable, probabilities.max(axis=1), 0.0)
        rejected = (
            ~is_classifiable
            | (score < self.min_score)
            | (familiarity < self.min_familiarity)
        )
        fields = [
            pa.array([*self.languages, UNDETERMINED]).take(label_idx),
            score,
            rejected,
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    def assess(self, word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word list's logits and the fraction of its subwords seen in training."""
        words = word_lists.flatten().dictionary_encode()
        sums = np.zeros((len(self.embeddings) + 2, len(words.dictionary)))
        for span in arrays.iter_text_slices(words.dictionary, WORD_BYTES_PER_STEP):
            batch = words.dictionary[span]
            for word_idx, bucket in _hash_subwords(batch):
                features = [
                    None,
                    self.is_familiar[bucket],
                    *self.embeddings.take(bucket, axis=1),
                ]
                sums[:, span] += [
                    np.bincount(word_idx, feature, len(batch)) for feature in features
                ]
        text_idx = arrays.lengths_to_parent_indices(arrays.list_lengths(word_lists))
        vocab_idx = arrays.column_to_numpy(words.indices).astype(np.intp)
        totals = np.array(
            [np.bincount(text_idx, row[vocab_idx], len(word_lists)) for row in sums]
        )
        means = totals[1:] / np.maximum(totals[0], 1)
        return means[1:].T @ self.weights, means[0]


def train(
    texts: pa.Array,
    labels: Sequence[str],
    precision: float = 0.95,
    steps: int = 800,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Fit and calibrate a model on labelled texts, weighting all languages equally.

    The softmax temperature is fitted on passages from held-out documents. A text is rejected if it
    scores below 0.5, or below the lowest threshold at which the accepted passages reach the target
    ``precision``. It is also rejected if its fraction of known subwords is less than half the first
    percentile for those passages, as happens with an unseen script.
    """
    word_lists = _tokenize(texts)
    rng = np.random.default_rng(seed)
    has_words = arrays.list_lengths(word_lists) > 0
    labels = np.array(labels, object)[has_words]
    word_lists = word_lists.filter(has_words)
    languages = tuple(sorted(set(labels)))
    embeddings = np.zeros((EMBEDDING_DIM, 1 << BUCKET_BITS), np.float32)
    weights = rng.normal(0, 1, (EMBEDDING_DIM, max(1, len(languages))))
    is_familiar = np.zeros(1 << BUCKET_BITS, bool)
    if not languages:
        return LanguageModel(languages, embeddings[:1], weights[:1], is_familiar)

    docs_by_lang = [np.flatnonzero(labels == language) for language in languages]
    holdout_docs = [
        docs[1::CALIBRATION_STRIDE] if len(docs) > 1 else docs for docs in docs_by_lang
    ]
    train_docs = [
        np.delete(docs, np.s_[1::CALIBRATION_STRIDE]) for docs in docs_by_lang
    ]
    for step in range(steps):
        passages, targets = _sample_passages(
            word_lists, train_docs, PASSAGES_PER_STEP, rng
        )
        buckets = _apply_gradient_step(
            embeddings, weights, passages, targets, learning_rate * (1 - step / steps)
        )
        is_familiar[buckets] = True

    # With fewer languages than dimensions, a lower-dimensional basis gives identical logits.
    basis, weights = np.linalg.qr(weights)
    model = LanguageModel(
        languages, basis.T.astype(np.float32) @ embeddings, weights, is_familiar
    )
    passages, targets = _sample_passages(
        word_lists, holdout_docs, CALIBRATION_PASSAGES, rng
    )
    return _calibrate(model, passages, targets, precision)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    data, offsets = arrays.to_utf8_buffers(pc.utf8_lower(texts))
    normalized = arrays.binary_column(_LETTERS_ONLY[data], offsets).view(
        pa.large_string()
    )
    return arrays.split_words(normalized)


def _hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of the subwords of each length."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = arrays.to_utf8_buffers(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    word_idx = arrays.lengths_to_parent_indices(np.diff(offsets))
    ngrams = np.zeros(len(data) + 1, np.uint64)
    for length in range(1, min(MAX_SUBWORD_LENGTH, len(data)) + 1):
        ngrams = ngrams[:-1] << np.uint64(8) | data[length - 1 :]
        in_word = (
            word_idx[: len(ngrams)] == word_idx[length - 1 :]
            if length > 1
            else data != ord(" ")
        )
        buckets = ngrams[in_word] * HASH_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)
        yield word_idx[: len(ngrams)][in_word], buckets.view(np.int64)


def _sample_passages(
    word_lists: pa.ListArray,
    docs_by_lang: list[np.ndarray],
    n_passages: int,
    rng: np.random.Generator,
) -> tuple[pa.ListArray, np.ndarray]:
    """Sample contiguous word spans uniformly across languages, with their language indices."""
    targets = rng.integers(len(docs_by_lang), size=n_passages)
    lang_offsets = arrays.lengths_to_offsets([len(docs) for docs in docs_by_lang])
    doc_idx = np.concatenate(docs_by_lang)[
        rng.integers(lang_offsets[targets], lang_offsets[targets + 1])
    ]
    offsets = word_lists.offsets.to_numpy()
    lengths = (MAX_PASSAGE_WORDS ** rng.random(n_passages)).round().astype(np.int64)
    lengths = np.minimum(lengths, offsets[doc_idx + 1] - offsets[doc_idx])
    starts = rng.integers(offsets[doc_idx], offsets[doc_idx + 1] - lengths + 1)
    words = word_lists.values.take(arrays.concat_ranges(starts, lengths))
    return arrays.list_column(words, arrays.lengths_to_offsets(lengths)), targets


def _apply_gradient_step(
    embeddings: np.ndarray,
    weights: np.ndarray,
    passages: pa.Array,
    targets: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Apply one in-place SGD step on the cross-entropy loss and return the updated buckets."""
    word_idx, bucket = map(np.concatenate, zip(*_hash_subwords(passages.flatten())))
    passage_idx = arrays.lengths_to_parent_indices(arrays.list_lengths(passages))[
        word_idx
    ]
    buckets, bucket_idx = np.unique(bucket, return_inverse=True)
    frequencies = np.zeros((len(passages), len(buckets)), np.float32)
    np.add.at(
        frequencies.ravel(), passage_idx * len(buckets) + bucket_idx, np.float32(1)
    )
    frequencies /= frequencies.sum(axis=1, keepdims=True)

    hidden = frequencies @ embeddings[:, buckets].T
    error = _softmax(hidden @ weights)
    error[np.arange(len(targets)), targets] -= 1
    embeddings[:, buckets] -= (learning_rate * weights @ error.T).astype(
        np.float32
    ) @ frequencies
    weights -= learning_rate * hidden.T @ error / len(targets)
    return buckets


def _calibrate(
    model: LanguageModel, passages: pa.ListArray, targets: np.ndarray, precision: float
) -> LanguageModel:
    logits, familiarity = model.assess(passages)

    def log_loss(scale: float) -> float:
        return -np.log(
            _softmax(scale * logits)[np.arange(len(targets)), targets] + 1e-9
        ).mean()

    scale = min(np.geomspace(1 / 8, 8, 49), key=log_loss)
    probabilities = _softmax(scale * logits)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == targets
    order = np.argsort(-scores)
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    # If the full set of passages meets the target precision, no precision cutoff is needed.
    threshold = (
        0.0 if meets_precision[-1] else scores[order][meets_precision].min(initial=1.0)
    )
    return replace(
        model,
        weights=scale * model.weights,
        min_score=max(0.5, float(threshold)),
        min_familiarity=float(np.quantile(familiarity, 0.01)) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

"""Score documents by masked pseudo-likelihood, using a small neural network trained on the corpus itself.

Each word is masked in turn and predicted from the three words on either side; the log-probabilities are summed
(Salazar et al., 2020). The prediction has three factors. A first softmax predicts the word's class: very frequent words
each have their own class, and the others are grouped by suffix. A second softmax chooses among the most frequent
members of that class and a fallback bucket. Corpus-wide counts give a rarer word's probability within that bucket.
This keeps each softmax small while supporting an unbounded vocabulary.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.words import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    mix64,
    slice_batches,
    split_words,
    get_bytes_and_offsets,
)
from tickloom.sources.storage import prepare_checkpoint_dir

# Context window positions, relative to the masked word.
CONTEXT_OFFSETS = np.array([-3, -2, -1, 1, 2, 3])

# Input symbols: the most frequent words, then suffix hash buckets for all other words, then document padding.
_INPUT_WORDS, _ENDINGS = 1023, 2048
_PAD_SYMBOL = _INPUT_WORDS + _ENDINGS

# Output classes: the most frequent words, then the suffix classes.
_OUTPUT_WORDS, _ENDING_CLASSES = 48, 48
NUM_CLASSES = _OUTPUT_WORDS + _ENDING_CLASSES

# An output ID is class * MEMBERS + member. Member 0 is the class's fallback bucket; the others are individual words
# drawn from the _VOCABULARY most frequent ones.
MEMBERS, _VOCABULARY = 48, 4096

_EMBEDDING, _HIDDEN, _BATCH = 16, 48, 512
_LAYER_SHAPES = [
    (_PAD_SYMBOL + 1, _EMBEDDING),
    (len(CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    (_HIDDEN,),
    (NUM_CLASSES, _HIDDEN),
    (NUM_CLASSES, 1),
]
_LAYER_SHAPES += [(_ENDING_CLASSES, MEMBERS, _HIDDEN), (_ENDING_CLASSES, MEMBERS, 1)]
_LAYER_END_OFFSETS = np.cumsum([np.prod(shape) for shape in _LAYER_SHAPES]).tolist()
_EMBEDDING_PAIR_INDICES = np.arange(_LAYER_END_OFFSETS[0] // 2).reshape(
    -1, _EMBEDDING // 2
)

# Scoring and Adam updates run in chunks that fit in the CPU cache. The Adam chunk boundaries also separate the member
# layers from the other weights.
_SCORING_BATCH_SIZE = 1024
_ADAM_CHUNK_BOUNDARIES = sorted(
    {
        *range(0, _LAYER_END_OFFSETS[-1], 1 << 15),
        _LAYER_END_OFFSETS[-3],
        _LAYER_END_OFFSETS[-1],
    }
)

# Number of examples shuffled together. An example is a masked word's context symbols followed by its output ID.
_SHUFFLE_BUFFER_ROWS = 64 * _BATCH

# _SHARD_EXAMPLES * n**2 examples are split into n shards, so shard size and shard count grow together.
_SHARD_EXAMPLES = 100_000

# Model replicas are averaged in this many blocks, so that no task has to hold every replica in full.
_AVERAGING_BLOCKS = 64

# One in this many masked words is held out from training and used for early stopping.
_HOLDOUT_MODULUS = 32

# Each member layer sees only a few examples per batch, so it uses a lower learning rate than the rest of the network.
_MEMBER_LR_SCALE = 0.2


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained masked language model and its corpus statistics.

    Attributes:
        weights: all network parameters, as a flat vector.
        word_counts: ``word`` (a hash) and ``count`` for every word in the corpus.
        common_words: the most frequent word hashes, by descending count; tasks look them up without a join.
        common_counts: the count of each word in ``common_words``.
        vocabulary: the words eligible for a dedicated input symbol or output ID, most frequent first.
        word_outputs: the output ID of each word in ``vocabulary``.
        output_counts: the number of word occurrences in the corpus for each class and member.
        held_out_losses: the held-out loss after each merge, starting at the end of the first epoch.
    """

    weights: np.ndarray
    word_counts: DataFrame
    common_words: np.ndarray
    common_counts: np.ndarray
    vocabulary: np.ndarray
    word_outputs: np.ndarray
    output_counts: np.ndarray
    held_out_losses: list[float]


def _split_punctuated_words(texts: pa.Array) -> Words:
    """Tokenize on whitespace, attaching standalone punctuation to the preceding word.

    List separators such as bars and dashes are easy to predict, so as separate tokens they would make lists look fluent.
    """
    loads, starts, lengths, offsets = split_words(texts, WHITE_SPACE)
    is_punctuation = np.isin(np.arange(256), list(NON_ALPHANUMERIC))
    ends = starts + lengths
    prefix_bytes = loads[starts].view(np.uint8)
    candidates = np.flatnonzero(is_punctuation[prefix_bytes[::8]])
    is_word_start = np.ones(len(starts) + 1, bool)
    is_word_start[candidates] = ~(
        is_punctuation[prefix_bytes[8 * candidates + 1]]
        & is_punctuation[loads[ends[candidates] - 1].astype(np.uint8)]
    )
    is_word_start[offsets] = True
    bounds = np.flatnonzero(is_word_start)
    return Words(
        loads,
        starts[bounds[:-1]],
        ends[bounds[1:] - 1] - starts[bounds[:-1]],
        np.searchsorted(bounds, offsets),
    )


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word, storing a hash of its suffix (the last three bytes) in the lowest bits."""
    suffix_lengths = np.minimum(words.lengths, 3)
    suffix_hashes = mix64(
        words.loads[words.starts + words.lengths - suffix_lengths]
        << (64 - 8 * suffix_lengths).view(np.uint64)
    )
    return (words.hashes().view(np.int64) & -_ENDINGS) | (
        suffix_hashes.view(np.int64) & (_ENDINGS - 1)
    )


def _fallback_outputs(word_hashes: np.ndarray) -> np.ndarray:
    """Return the suffix-class fallback output IDs, used for words without a dedicated output."""
    return MEMBERS * (_OUTPUT_WORDS + (word_hashes & (_ENDINGS - 1)) % _ENDING_CLASSES)


def _assign_word_outputs(vocabulary: np.ndarray) -> np.ndarray:
    """Assign the top words their own class, and the others a member slot in their suffix class until it is full."""
    fallbacks = _fallback_outputs(vocabulary[_OUTPUT_WORDS:])
    members = pd.Series(fallbacks).groupby(fallbacks).cumcount().to_numpy() + 1
    return np.concatenate(
        [
            MEMBERS * np.arange(len(vocabulary) - len(fallbacks)),
            fallbacks + members * (members < MEMBERS),
        ]
    )


def _encode_symbols(
    words: Words, word_hashes: np.ndarray, ranks: np.ndarray, word_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the input symbols with padding around each text, each word's position in them, and its output ID.

    ``ranks`` holds each word's vocabulary index, or -1 if it is out of vocabulary.
    """
    positions = np.arange(len(word_hashes)) + CONTEXT_OFFSETS.max() * (words.owners + 1)
    symbols = np.full(
        len(word_hashes) + CONTEXT_OFFSETS.max() * len(words.offsets),
        _PAD_SYMBOL,
        np.uint16,
    )
    symbols[positions] = np.where(
        (ranks >= 0) & (ranks < _INPUT_WORDS),
        ranks,
        _INPUT_WORDS + (word_hashes & (_ENDINGS - 1)),
    )
    return (
        symbols,
        positions,
        np.where(
            ranks < 0, _fallback_outputs(word_hashes), np.append(word_outputs, 0)[ranks]
        ),
    )


def _gather_contexts(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return one row of context symbols for each of ``positions``."""
    return np.column_stack(
        [symbols.take(positions + offset) for offset in CONTEXT_OFFSETS]
    )


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    """Return views of the embeddings and of the weights and biases of the hidden, class and member layers."""
    return [
        weights[start:end].reshape(shape)
        for start, end, shape in zip(
            [0, *_LAYER_END_OFFSETS], _LAYER_END_OFFSETS, _LAYER_SHAPES
        )
    ]


def initial_weights(output_counts: np.ndarray, seed: int) -> np.ndarray:
    """Return small random weights, with biases set so that predictions approximate the output frequencies."""
    weights = (
        np.random.default_rng(seed)
        .normal(0, 0.1, _LAYER_END_OFFSETS[-1])
        .astype(np.float32)
    )
    *_, class_bias, member_weights, member_bias = _unpack_layers(weights)
    class_bias[:, 0] = np.log(
        (output_counts.sum(axis=1) + 1) / (output_counts.sum() + NUM_CLASSES)
    )
    member_weights[:], member_bias[:, :, 0] = 0, np.log(
        output_counts[_OUTPUT_WORDS:] + 1
    )
    return weights


def _sort_by_class(
    outputs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Return the indices that sort ``outputs``, the classes and members in that order, and the class boundaries."""
    order = np.argsort(outputs.astype(np.uint16), kind="stable")
    classes, members = np.divmod(outputs.take(order), MEMBERS, dtype=np.int64)
    return (
        order,
        classes,
        members,
        classes.searchsorted(np.arange(NUM_CLASSES + 1)).tolist(),
    )


def _compute_hidden_layer(
    layers: list[np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated input embeddings and the hidden ReLU activations, with one row per context."""
    embeddings, hidden_weights, hidden_bias, *_ = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = inputs @ hidden_weights
    hidden += hidden_bias
    return inputs, np.maximum(hidden, 0, out=hidden)


def approx_exp_inplace(values: np.ndarray) -> np.ndarray:
    """Exponentiate ``values`` in place, accurate to within 0.00001 for inputs from -900 to 0.

    Uses the (2, 2) Padé approximant of exp(x / 32), squared five times. Basic arithmetic is vectorised on every CPU,
    whereas ``np.exp`` is not and would then account for a third of the scoring time.
    """
    denominator = values - 3 * 32
    np.square(denominator, out=denominator)
    denominator += 3 * 32**2
    values *= 12 * 32
    values /= denominator
    values += 1
    for _ in range(5):
        np.square(values, out=values)
    return values


def _log_softmax(
    hidden: np.ndarray, layer_weights: np.ndarray, bias: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability that a softmax layer assigns to the target unit, for each row of ``hidden``."""
    logits = layer_weights @ hidden.T
    logits -= logits.max(axis=0)
    target_logits = logits.take(
        targets * len(targets) + np.arange(len(targets))
    ) + bias.take(targets)
    # Apply the bias as a factor in the sum to avoid an extra pass over the logits.
    return target_logits - np.log(np.exp(bias.ravel()) @ approx_exp_inplace(logits))


def log_probabilities(
    weights: np.ndarray, contexts: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    """Return each output's log-probability given its context: the class term plus, for suffix classes, the member term."""
    *_, class_weights, class_bias, member_weights, member_bias = layers = (
        _unpack_layers(weights)
    )
    log_probs, (order, classes, members, class_bounds) = np.empty(
        len(outputs)
    ), _sort_by_class(outputs)
    contexts = contexts.take(order, axis=0)
    sorted_log_probs = np.empty(len(outputs), weights.dtype)
    for layer_idx, (start, end) in enumerate(
        pairwise([0, *class_bounds[_OUTPUT_WORDS:]]), start=-1
    ):
        for batch_start in range(start, end, _SCORING_BATCH_SIZE):
            rows = slice(batch_start, min(batch_start + _SCORING_BATCH_SIZE, end))
            hidden = _compute_hidden_layer(layers, contexts[rows])[1]
            sorted_log_probs[rows] = _log_softmax(
                hidden, class_weights, class_bias, classes[rows]
            )
            if layer_idx >= 0:
                sorted_log_probs[rows] += _log_softmax(
                    hidden,
                    member_weights[layer_idx],
                    member_bias[layer_idx],
                    members[rows],
                )
    log_probs[order] = sorted_log_probs
    return log_probs


def _softmax_gradient_inplace(
    logits: np.ndarray, targets: np.ndarray, batch_size: int
) -> None:
    """Overwrite each column of ``logits`` with the cross-entropy gradient for its target, divided by ``batch_size``."""
    logits -= logits.max(axis=0)
    logits *= 1 / (
        np.full(len(logits), batch_size, logits.dtype) @ approx_exp_inplace(logits)
    )
    logits[targets, np.arange(len(targets))] -= 1 / batch_size


def compute_gradient(
    weights: np.ndarray, contexts: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean cross-entropy of ``outputs``, in the same layout as ``weights``."""
    gradient, (order, classes, members, class_bounds) = np.empty_like(
        weights
    ), _sort_by_class(outputs)
    _, hidden_weights, _, class_weights, class_bias, member_weights, member_bias = (
        layers
    ) = _unpack_layers(weights)
    (
        grad_embeddings,
        grad_hidden_weights,
        grad_hidden_bias,
        grad_class_weights,
        grad_class_bias,
        grad_member_weights,
        grad_member_bias,
    ) = _unpack_layers(gradient)
    contexts = contexts.take(order, axis=0)
    ones = np.ones(len(outputs), weights.dtype)
    inputs, hidden = _compute_hidden_layer(layers, contexts)

    # Each member layer's examples are contiguous rows, so its small matrix products write directly to the output slices.
    member_errors = np.empty((len(outputs), MEMBERS), weights.dtype)
    grad_hidden = np.zeros_like(hidden)
    class_slices = list(starmap(slice, pairwise(class_bounds[_OUTPUT_WORDS:])))
    class_views = [
        (layer, hidden[rows], member_errors[rows])
        for layer, rows in zip(member_weights, class_slices)
    ]
    for layer, activations, errors in class_views:
        activations.dot(layer.T, errors)
    suffix_rows = slice(class_bounds[_OUTPUT_WORDS], None)
    suffix_classes = classes[suffix_rows] - _OUTPUT_WORDS
    member_errors[suffix_rows] += member_bias[:, :, 0].take(suffix_classes, axis=0)
    _softmax_gradient_inplace(
        member_errors[suffix_rows].T, members[suffix_rows], len(outputs)
    )
    for (layer, activations, errors), grad_layer, rows in zip(
        class_views, grad_member_weights, class_slices
    ):
        errors.T.dot(activations, grad_layer)
        errors.dot(layer, grad_hidden[rows])
    class_one_hot = np.eye(_ENDING_CLASSES, dtype=weights.dtype).take(
        suffix_classes, axis=0
    )
    grad_member_bias[:, :, 0] = class_one_hot.T @ member_errors[suffix_rows]

    class_errors = class_weights @ hidden.T
    class_errors += class_bias
    _softmax_gradient_inplace(class_errors, classes, len(outputs))
    grad_class_weights[:], grad_class_bias[:, 0] = (
        class_errors @ hidden,
        class_errors @ ones,
    )
    grad_hidden += class_errors.T @ class_weights
    grad_hidden *= hidden > 0
    grad_hidden_weights[:], grad_hidden_bias[:] = (
        inputs.T @ grad_hidden,
        ones @ grad_hidden,
    )
    grad_embeddings.fill(0)
    # np.add.at handles one element at a time, so view adjacent floats as one complex number to halve the updates.
    grad_inputs = np.matmul(grad_hidden, hidden_weights.T, out=inputs).ravel()
    complex_dtype = np.result_type(weights, np.complex64)
    np.add.at(
        grad_embeddings.ravel().view(complex_dtype),
        _EMBEDDING_PAIR_INDICES.take(contexts, axis=0).ravel(),
        grad_inputs.view(complex_dtype),
    )
    return gradient


def adam_step(
    weights: np.ndarray, gradient: np.ndarray, moments: np.ndarray, learning_rate: float
) -> None:
    """Apply one Adam update to ``weights`` and ``moments`` in place, overwriting ``gradient``.

    ``moments`` holds exponentially decayed sums of the gradients and their squares. These are 10 and 100 times Adam's
    moving averages, and the factors cancel in the update.
    """
    for start, end in pairwise(_ADAM_CHUNK_BOUNDARIES):
        update = gradient[start:end]
        first_moment = moments[0, start:end]
        second_moment = moments[1, start:end]
        first_moment *= 0.9
        first_moment += update
        second_moment *= 0.99
        second_moment += np.square(update, out=update)
        np.sqrt(second_moment, out=update)
        update += 1e-5
        np.divide(first_moment, update, out=update)
        update *= learning_rate * (
            _MEMBER_LR_SCALE if start >= _LAYER_END_OFFSETS[-3] else 1
        )
        weights[start:end] -= update


def _iter_example_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the ``examples`` column as matrices of up to ``_SHUFFLE_BUFFER_ROWS`` rows, ignoring batch boundaries."""
    buffer = np.zeros((0, len(CONTEXT_OFFSETS) + 1), np.uint16)
    for batch in batches:
        buffer = np.vstack(
            [
                buffer,
                get_bytes_and_offsets(batch["examples"])[0]
                .view(np.uint16)
                .reshape(-1, len(CONTEXT_OFFSETS) + 1),
            ]
        )
        *full_chunks, buffer = np.split(
            buffer, range(_SHUFFLE_BUFFER_ROWS, len(buffer), _SHUFFLE_BUFFER_ROWS)
        )
        yield from full_chunks
    yield buffer


def _average_block(copies: pa.Table) -> pa.Table:
    """Average one block of weights over the shards' ``copies``, weighted by the number of examples each trained on."""
    weights = (
        get_bytes_and_offsets(copies["weights"].combine_chunks())[0]
        .view(np.float32)
        .reshape(copies.num_rows, -1)
    )
    average = np.average(weights, axis=0, weights=copies["seen"].to_numpy()).astype(
        np.float32
    )
    return pa.table({"block": copies["block"][:1], "weights": [average.tobytes()]})


def _mean_loss(examples_df: DataFrame, weights: np.ndarray) -> float:
    """Return the mean cross-entropy per example, or 0 if there are no examples."""

    def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_example_chunks(batches):
            losses = -log_probabilities(weights, chunk[:, :-1], chunk[:, -1])
            yield pa.record_batch({"loss": [losses.sum()], "seen": [len(losses)]})

    losses_df = examples_df.mapInArrow(sum_losses, "loss double, seen long")
    return losses_df.agg(F.try_divide(F.sum("loss"), F.sum("seen"))).first()[0] or 0.0


def train_masked_model(
    docs: DataFrame,
    merges: int = 3,
    mask_share: float = 0.15,
    learning_rate: float = 0.01,
    max_common_words: int = 1 << 22,
    seed: int = 42,
    min_improvement: float = 0.02,
    max_epochs: int = 4,
) -> MaskedLanguageModel:
    """Count the words in ``docs.text`` and train the network on all documents, with early stopping on held-out loss.

    Documents are hash-partitioned into ``merges`` splits, and each split into a number of shards derived from the word
    count. For each split in turn, every shard trains a model replica with Adam, masking ``mask_share`` of the words in
    each document. The replicas are then averaged, weighted by the number of examples they trained on. After the first
    epoch, training continues while each merge lowers the loss per held-out word by at least ``min_improvement``, and
    the best weights are kept.

    Training is deterministic given the rows and ``seed``, regardless of how the input is partitioned. A word is common
    if its share of the corpus exceeds ``1 / max_common_words``, which bounds how many words are collected and
    broadcast.

    Words keep their punctuation, and A-Z is lowercased. Null and blank texts contribute nothing, and duplicate rows are
    counted each time. Empty input gives an untrained model. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    prepare_checkpoint_dir(spark)
    docs = docs.select("doc_id", F.col("text").cast("string"))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=1 << 24):
            word_hashes = [
                _hash_words(_split_punctuated_words(sub_batch["text"]))
                for sub_batch in slice_batches([batch])
            ]
            yield pa.record_batch(
                list(np.unique(np.concatenate(word_hashes), return_counts=True)),
                ["word", "count"],
            )

    word_counts = (
        docs.select("text")
        .mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .checkpoint()
    )
    output_counts = np.zeros(NUM_CLASSES * MEMBERS, np.int64)
    for suffix_hash, count in (
        word_counts.groupBy(F.col("word").bitwiseAND(_ENDINGS - 1))
        .agg(F.sum("count"))
        .collect()
    ):
        output_counts[_fallback_outputs(suffix_hash)] += count
    common_table = word_counts.where(
        F.col("count") > int(output_counts.sum()) // max_common_words
    ).toArrow()
    common_table = common_table.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    vocabulary, vocab_counts = map(
        np.array,
        word_counts.orderBy(F.desc("count"), "word").limit(_VOCABULARY).toArrow(),
    )
    word_outputs = _assign_word_outputs(vocabulary)
    np.subtract.at(output_counts, _fallback_outputs(vocabulary), vocab_counts)
    np.add.at(output_counts, word_outputs, vocab_counts)
    output_counts = output_counts.reshape(NUM_CLASSES, MEMBERS)
    num_shards = max(
        math.ceil(math.sqrt(mask_share * output_counts.sum() / _SHARD_EXAMPLES)), 1
    )

    def mask_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(vocabulary)
        for batch in slice_batches(batches):
            words = _split_punctuated_words(batch["text"])
            word_hashes = _hash_words(words)
            doc_indices = words.owners
            columns = {"lot": batch["lot"]}
            symbols, positions, outputs = _encode_symbols(
                words, word_hashes, vocab_index.get_indexer(word_hashes), word_outputs
            )
            sample_hashes = mix64(
                (
                    (batch["lot"].to_numpy() - words.offsets[:-1])[doc_indices]
                    + np.arange(len(word_hashes))
                ).view(np.uint64)
            )
            masked_indices = np.flatnonzero(sample_hashes <= mask_share * 2.0**64)
            is_held_out = sample_hashes[masked_indices] % _HOLDOUT_MODULUS == 0
            for column, indices in (
                ("examples", masked_indices[~is_held_out]),
                ("held_out", masked_indices[is_held_out]),
            ):
                examples = np.column_stack(
                    [_gather_contexts(symbols, positions[indices]), outputs[indices]]
                ).astype(np.uint16)
                doc_bounds = np.searchsorted(indices, words.offsets).tolist()
                columns[column] = [
                    examples[start:end].tobytes() for start, end in pairwise(doc_bounds)
                ]
            yield pa.record_batch(columns)

    masked_df = (
        docs.select(F.xxhash64("doc_id", "text", F.lit(seed)).alias("lot"), "text")
        .mapInArrow(mask_words, "lot long, examples binary, held_out binary")
        .checkpoint()
    )

    def train_on_split(start_weights: np.ndarray, merge_idx: int) -> np.ndarray:
        epoch, split_idx = divmod(merge_idx, merges)

        def train_replica(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches := filter(len, batches), None)) is None:
                return
            rng = np.random.default_rng(
                [seed, merge_idx, first_batch["shard"][0].as_py()]
            )
            weights = start_weights.copy()
            moments = np.zeros((2, len(start_weights)), start_weights.dtype)
            step = 0
            num_examples = 0
            for chunk in _iter_example_chunks(chain([first_batch], batches)):
                examples = chunk.take(rng.permutation(len(chunk)), axis=0).astype(
                    np.int64
                )
                num_examples = num_examples + len(chunk)
                # Add an epsilon so the moments of unused weights do not decay into denormal floats, which are slow.
                moments += 1e-20
                for batch_start in range(0, len(examples), _BATCH):
                    minibatch = examples[batch_start : batch_start + _BATCH]
                    step = step + 1
                    step_size = (
                        learning_rate
                        * (1 - 0.99**step) ** 0.5
                        / (1 - 0.9**step)
                        / (1 + step / 200) ** 0.5
                    )
                    adam_step(
                        weights,
                        compute_gradient(weights, minibatch[:, :-1], minibatch[:, -1]),
                        moments,
                        step_size / (1 + epoch),
                    )
            if num_examples:
                blocks = [
                    block.tobytes()
                    for block in np.array_split(weights, _AVERAGING_BLOCKS)
                ]
                yield pa.record_batch(
                    {
                        "block": range(len(blocks)),
                        "seen": [num_examples] * len(blocks),
                        "weights": blocks,
                    }
                )

        averaged_blocks = (
            masked_df.select("lot", "examples")
            .where(F.pmod("lot", F.lit(merges)) == split_idx)
            .withColumn(
                "shard", F.pmod(F.xxhash64("lot"), F.lit(num_shards)).cast("int")
            )
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("lot")
            .mapInArrow(train_replica, "block long, seen long, weights binary")
            .groupBy("block")
            .applyInArrow(_average_block, "block long, weights binary")
            .toArrow()
            .sort_by("block")
        )
        return (
            np.frombuffer(b"".join(averaged_blocks["weights"].to_pylist()), np.float32)
            if averaged_blocks.num_rows
            else start_weights
        )

    held_out_df = (
        masked_df.select(F.col("held_out").alias("examples"))
        .hint("rebalance")
        .checkpoint()
    )
    best_weights = weights = initial_weights(output_counts, seed)
    losses = []
    for merge_idx in range(max_epochs * merges):
        weights = train_on_split(weights, merge_idx)
        if merge_idx + 1 >= merges:
            losses.append(_mean_loss(held_out_df, weights))
            best_weights = weights if losses[-1] == min(losses) else best_weights
            if len(losses) > 1 and losses[-2] - losses[-1] < min_improvement:
                break
    return MaskedLanguageModel(
        best_weights,
        word_counts,
        *map(np.array, common_table),
        vocabulary,
        word_outputs,
        output_counts,
        losses,
    )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Score each document by summing the natural log-probability of every word given its left and right context.

    Returns ``doc_id``, ``n_words``, ``log_likelihood``, ``perplexity`` (per word; high for unusual text and low for
    repetitive text) and ``context_gain``: the log-likelihood improvement over a unigram baseline. Words not seen in
    training are given a count of 1.

    Null or blank texts have no words, a log-likelihood of 0 and a null perplexity; long texts are not truncated.
    Rows with null or duplicate IDs are scored separately. Other columns are ignored, and empty input gives no rows.
    """
    spark = docs.sparkSession
    weights = model.weights
    vocabulary = model.vocabulary
    word_outputs = model.word_outputs
    log_output_counts = np.log(model.output_counts.ravel() + 1)
    log_priors = log_output_counts - np.log(model.output_counts.sum() + NUM_CLASSES)
    common_broadcast = spark.sparkContext.broadcast(
        (model.common_words, np.log(np.append(model.common_counts, 1)))
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, log_counts = common_broadcast.value
        # Both arrays have the same sort order, so an index on the longer one gives the ranks for both.
        word_index = pd.Index(max(common_words, vocabulary, key=len))
        for batch in slice_batches(batches):
            words = _split_punctuated_words(batch["text"])
            word_hashes = _hash_words(words)
            doc_indices = words.owners
            ranks = word_index.get_indexer(word_hashes)
            common_ranks, vocab_ranks = (
                np.where(ranks < len(word_list), ranks, -1)
                for word_list in (common_words, vocabulary)
            )
            symbols, positions, outputs = _encode_symbols(
                words, word_hashes, vocab_ranks, word_outputs
            )
            output_log_probs = log_probabilities(
                weights, _gather_contexts(symbols, positions), outputs
            )
            word_log_probs = (
                output_log_probs + log_counts[common_ranks] - log_output_counts[outputs]
            )
            rare_indices = np.flatnonzero(common_ranks < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "known": np.bincount(
                        doc_indices, word_log_probs, batch.num_rows
                    ).astype(float),
                    "context_gain": np.bincount(
                        doc_indices,
                        output_log_probs - log_priors[outputs],
                        batch.num_rows,
                    ).astype(float),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, words.offsets).astype(np.int32),
                        word_hashes[rare_indices],
                    ),
                }
            )

    prepare_checkpoint_dir(spark)
    scored_df = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(
            score_batches,
            "doc_id long, n_words long, known double, context_gain double, rare array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Join in the counts of rare words, which were not broadcast. None of them is frequent enough to skew this join.
    rare_log_counts_df = (
        scored_df.select("row", F.explode("rare").alias("word"))
        .join(model.word_counts.where(F.col("count") > 1), "word")
        .groupBy("row")
        .agg(F.sum(F.log("count")).alias("rest"))
    )
    log_likelihood = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return scored_df.join(rare_log_counts_df, "row", "left").select(
        "doc_id",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, F.col("n_words"))).alias("perplexity"),
        "context_gain",
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the masked language model on all documents and use it to score each one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_pseudo_likelihood(docs, train_masked_model(docs))

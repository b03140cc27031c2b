"""A small network that predicts a token from the tokens on both sides of it.

The context embeddings feed one hidden layer. The output is a softmax over classes of tokens with
similar frequency (Goodman, "Classes for Fast Maximum Entropy Training", 2001), then a softmax over
the groups in the class, then a binary tree over the tokens in the group (Morin and Bengio,
"Hierarchical Probabilistic Neural Network Language Model", 2005). The distribution is exact, and
the cost of a prediction or a training step is logarithmic in the vocabulary size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from layerlake.llm import arrays

Weights = dict[str, np.ndarray]
# Receives a matrix name, unique rows that the batch no longer reads, their values, and their full
# gradient. It may overwrite both arrays. If the rows are a slice, the values are a matrix view.
UpdateFn = Callable[[str, np.ndarray | slice, np.ndarray, np.ndarray], None]

_ALL_ROWS = slice(None)
_SIGNS = np.array([-1, 1], np.float32)

# Up to this magnitude, exponentiated logits and their sums stay well within the float32 range.
_MAX_SAFE_LOGIT = 60

# Number of rows that fit in the CPU cache while being processed.
_CACHE_BLOCK_ROWS = 2400

# BLAS multiplies blocks of this many rows directly, but copies larger ones first.
_MATMUL_BLOCK_ROWS = 416

_CACHE_LINE_BYTES = 64


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that rows span as few cache lines as possible."""
    buffer = np.empty(4 * values.size + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = values
    return aligned


def _split_range(start: int, stop: int, size: int) -> list[slice]:
    """Split a range into the fewest near-equal slices of at most ``size`` elements."""
    num_slices = -((start - stop) // size)
    ends = [start + (stop - start) * i // num_slices for i in range(1, num_slices + 1)]
    return list(map(slice, [start, *ends], ends))


def _blocked_matmul(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray
) -> np.ndarray:
    for block in _split_range(0, len(rows), _MATMUL_BLOCK_ROWS):
        np.matmul(rows[block], matrix, out=out[block])
    return out


@cache
def _ones(size: int) -> np.ndarray:
    return np.ones(size, np.float32)


def _may_overflow(output_weights: np.ndarray) -> bool:
    """Return whether hidden activations in [-1, 1] could produce a logit beyond the safe range."""
    return (
        np.abs(output_weights).dot(_ones(output_weights.shape[1])).max()
        > _MAX_SAFE_LOGIT
    )


class _Softmax:
    """A softmax layer over ``output_weights``, prepared for scoring many rows."""

    def __init__(self, output_weights: np.ndarray):
        self._matrix = output_weights.T.copy()
        self._is_shifted = _may_overflow(output_weights)

    def log_probabilities(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of the target output for each row of ``hidden``."""
        width = self._matrix.shape[1]
        logits = _blocked_matmul(
            hidden, self._matrix, np.empty((len(hidden), width), np.float32)
        )
        if self._is_shifted:
            logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits.take(np.arange(0, logits.size, width) + targets)
        return np.minimum(
            target_logits - np.log(np.exp(logits, out=logits).dot(_ones(width))), 0
        )


def _softmax_gradient(
    output_weights: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted cross-entropy gradient of the logits, with one column per sample."""
    logits = output_weights.dot(hidden.T)
    if _may_overflow(output_weights):
        logits -= logits.max(axis=0)
    exp_sums = _ones(len(logits)).dot(np.exp(logits, out=logits))
    logits *= sample_weights / exp_sums
    logits.ravel()[targets * len(targets) + np.arange(len(targets))] -= sample_weights
    return logits


def _segment_softmax_gradient_inplace(
    logits: np.ndarray,
    sizes: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> None:
    """Like ``_softmax_gradient``, but in place and over variable-length segments of ``logits``."""
    starts = sizes.cumsum() - sizes
    if max(logits.max(), -logits.min()) > _MAX_SAFE_LOGIT:
        logits -= np.maximum.reduceat(logits, starts).repeat(sizes)
    exp_sums = np.add.reduceat(np.exp(logits, out=logits), starts)
    logits *= (sample_weights / exp_sums).repeat(sizes)
    logits[starts + targets] -= sample_weights


def _balanced_split_offsets(values: np.ndarray, max_segments: int) -> np.ndarray:
    """Return the offsets of at most ``max_segments`` segments with roughly equal sums."""
    cumulative = np.cumsum(values, dtype=float)
    ends = (
        np.searchsorted(
            cumulative, cumulative[-1] * np.arange(1, max_segments) / max_segments
        )
        + 1
    )
    return np.unique([0, *ends, len(cumulative)])


def _tree_paths(group_starts: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the leaf index, internal node and branch taken for every ancestor of every leaf.

    Entries are ordered by height above the leaf, and the last array holds the count per height.
    The deepest leaves come first, so the leaves at each height are a prefix of those one below.
    """
    depths = (np.frexp(leaves)[1] - 1).astype(np.int8)
    depth_order = np.argsort(-depths, kind="stable")
    level_sizes = len(leaves) - np.cumsum(np.bincount(depths))[:-1]
    leaf_idx = np.concatenate(
        [depth_order[:size] for size in [0, *level_sizes.tolist()]]
    )
    children = leaves.take(leaf_idx) >> np.arange(len(level_sizes)).repeat(level_sizes)
    return (
        leaf_idx,
        group_starts.take(leaf_idx) + (children >> 1),
        children & 1,
        level_sizes,
    )


def _sort_with_indices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row numbers in ascending order, along with their original positions."""
    # 32-bit keys sort twice as fast.
    index_bits = (len(rows) - 1).bit_length()
    keys = rows.astype(
        np.uint32 if int(rows.max(initial=0)) << index_bits < 2**32 else np.uint64
    )
    keys <<= index_bits
    keys |= np.arange(len(rows), dtype=keys.dtype)
    keys.sort()
    return (keys >> index_bits).astype(np.intp), (keys & (2**index_bits - 1)).astype(
        np.intp
    )


def _find_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deduplicate row numbers.

    Return the unique rows, the positions of their first occurrences, the positions of the
    duplicates, and each duplicate's index into the unique rows.
    """
    rows, order = _sort_with_indices(rows)
    is_first = np.ones(len(rows), bool)
    np.not_equal(rows[1:], rows[:-1], out=is_first[1:])
    (first_idx,), (dup_idx,) = is_first.nonzero(), (~is_first).nonzero()
    dup_to_unique = dup_idx - np.arange(1, len(dup_idx) + 1)
    return (
        rows.take(first_idx),
        order.take(first_idx),
        order.take(dup_idx),
        dup_to_unique,
    )


@cache
def _cells(rows: int, width: int) -> np.ndarray:
    """Return the flat index of each cell of a matrix."""
    return np.arange(rows * width, dtype=np.int32).reshape(rows, width)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``np.add.at(matrix, rows, values)`` using its fast path for flat arrays."""
    # Viewing pairs of floats as complex numbers adds two values per operation.
    dtype = np.float32 if matrix.shape[1] % 2 else np.complex64
    matrix = matrix.view(dtype)
    values = values.view(dtype)
    flat_idx = _cells(2 ** len(matrix).bit_length(), matrix.shape[1]).take(rows, axis=0)
    np.add.at(matrix.ravel(), flat_idx.ravel(), values.ravel())


@cache
def _row_dtype(size: int) -> np.dtype:
    return np.dtype((np.void, size))


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so that each row is copied in one operation."""
    return matrix.view(_row_dtype(matrix.shape[1] * matrix.itemsize))


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values``, copying each row as a single element."""
    _as_row_view(matrix).put(rows, _as_row_view(values))


def _compact_embeddings(
    weights: Weights, windows: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Drop unused embeddings so that the rest fit in cache, and reindex the context tokens."""
    is_used = np.zeros(len(weights["embeddings"]), bool)
    is_used.put(windows, True)
    reindexed = (is_used.cumsum(dtype=np.int32) - 1).take(windows)
    reindexed[:, 0] = windows[:, 0]
    return (
        weights | {"embeddings": weights["embeddings"].compress(is_used, axis=0)},
        reindexed,
    )


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture.

    ``counts`` holds the token frequencies in descending order. One extra token is used for padding.
    """

    counts: np.ndarray
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    classes: int = 48
    groups: int = 2**12

    @cached_property
    def group_offsets(self) -> np.ndarray:
        """Group boundaries, balanced by total count, so a frequent token gets its own group."""
        return _balanced_split_offsets(self.counts, self.groups)

    @cached_property
    def group_of(self) -> np.ndarray:
        sizes = np.diff(self.group_offsets)
        return np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )

    @cached_property
    def class_offsets(self) -> np.ndarray:
        """Class boundaries, balanced by square-root count, so frequent groups get small classes."""
        return _balanced_split_offsets(
            np.sqrt(arrays.row_sums(self.counts, self.group_offsets)), self.classes
        )

    @cached_property
    def class_sizes(self) -> np.ndarray:
        return np.diff(self.class_offsets)

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class of each group."""
        return np.repeat(np.arange(len(self.class_sizes)), self.class_sizes)

    def _leaves(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's group, the group's first token, and its leaf in the group's tree.

        A group of ``n`` tokens uses a heap layout: internal nodes 1 to ``n - 1``, then the tokens.
        """
        groups = self.group_of.take(tokens).astype(np.intp)
        start = self.group_offsets.take(groups)
        stop = self.group_offsets[1:].take(groups)
        return groups, start, (stop - start) + (tokens - start)

    def initial_weights(self, seed: int) -> Weights:
        """Return initial weights under which the network predicts the unigram distribution.

        The last column of each output weight matrix is the bias.
        """
        rng = np.random.default_rng(seed)
        offsets = self.class_offsets
        input_size = 2 * self.reach * self.embedding_size
        group_counts = arrays.row_sums(self.counts, self.group_offsets)
        leaf_idx, nodes, branches, _ = _tree_paths(
            *self._leaves(np.arange(len(self.counts)))[1:]
        )
        subtree_counts = np.bincount(
            2 * nodes + branches, self.counts[leaf_idx], 2 * len(self.counts)
        )
        left, right = np.where(subtree_counts > 0, subtree_counts, 1).reshape(-1, 2).T

        def init_output_weights(counts: np.ndarray) -> np.ndarray:
            biases = np.log(counts).astype(np.float32)
            return np.pad(biases[:, None], [(0, 0), (self.hidden_size, 0)])

        weights = {
            "embeddings": rng.normal(
                0, 0.1, (len(self.counts) + 1, self.embedding_size)
            ),
            "hidden": rng.normal(0, input_size**-0.5, (input_size, self.hidden_size)),
            "classes": init_output_weights(arrays.row_sums(group_counts, offsets)),
            "groups": init_output_weights(group_counts),
            "forks": init_output_weights(right / left),
        }
        return {
            name: values.astype(np.float32, copy=False)
            for name, values in weights.items()
        }

    def windows(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return one row per position: the token, then its context, padded at text boundaries."""
        radius = self.reach
        width = 2 * self.reach + 1
        starts = np.arange(len(tokens))
        starts += (radius * np.arange(len(offsets) - 1)).repeat(np.diff(offsets))
        padded = np.full(
            len(tokens) + radius * len(offsets) + width, len(self.counts), np.int32
        )
        padded[radius:][starts] = tokens
        spans = _as_row_view(np.lib.stride_tricks.sliding_window_view(padded, width))[
            :, 0
        ]
        windows = spans[starts[positions]].view(np.int32).reshape(-1, width)
        for column in range(radius, 0, -1):
            windows[:, column] = windows[:, column - 1]
        windows[:, 0] = tokens[positions]
        return windows

    def log_probabilities(
        self, weights: Weights, windows: np.ndarray, gradients: Weights | None = None
    ) -> np.ndarray:
        """Return each token's log-probability given its context.

        If given, ``gradients`` is filled with the gradients of the total negative log-likelihood.
        """

        def store_gradient(
            name: str, rows: np.ndarray | slice, _: np.ndarray, gradient: np.ndarray
        ) -> None:
            gradients[name][rows] = gradient

        if gradients is not None:
            gradients.update(
                {name: np.zeros_like(values) for name, values in weights.items()}
            )
            _Batch(self, weights, windows).teach(
                np.ones(len(windows), np.float32), store_gradient
            )
        return _Batch(self, *_compact_embeddings(weights, windows)).log_probabilities()


class _Batch:
    """Forward and backward passes over a batch of windows, sorted by token and thus by class."""

    def __init__(self, network: WindowNetwork, weights: Weights, windows: np.ndarray):
        tokens, self.order = _sort_with_indices(windows[:, 0])
        self.weights, self.network = weights, network
        self.neighbours = windows.take(self.order, axis=0)[:, 1 : 2 * network.reach + 1]
        groups, self.first, self.leaves = network._leaves(tokens)
        self.classes = network.class_of.take(groups)
        self.groups = groups - network.class_offsets.take(self.classes)
        class_offsets = network.class_offsets.tolist()
        row_offsets = self.classes.searchsorted(np.arange(len(class_offsets))).tolist()
        self.runs = list(
            zip(class_offsets, class_offsets[1:], row_offsets, row_offsets[1:])
        )

    def _layers(self, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs and hidden activations of ``rows``, the latter with a bias column."""
        context = self.neighbours[rows]
        matrix = self.weights["hidden"]
        inputs = (
            self.weights["embeddings"].take(context, axis=0).reshape(len(context), -1)
        )
        hidden = np.empty((len(inputs), matrix.shape[1] + 1), np.float32)
        _blocked_matmul(inputs, matrix, hidden[:, :-1])
        hidden[:, -1] = 1
        return inputs, hidden.clip(-1, 1, out=hidden)

    def log_probabilities(self) -> np.ndarray:
        """Return token log-probabilities in input order, summing class, group and tree terms."""
        weights = self.weights
        log_probs = np.empty(len(self.order))
        class_softmax = _Softmax(weights["classes"])
        for group_start, group_stop, row_start, row_stop in self.runs:
            group_softmax = _Softmax(weights["groups"][group_start:group_stop])
            for rows in _split_range(row_start, row_stop, _CACHE_BLOCK_ROWS):
                hidden = self._layers(rows)[1]
                block_log_probs = self._turns(rows, hidden)
                block_log_probs += class_softmax.log_probabilities(
                    hidden, self.classes[rows]
                )
                block_log_probs += group_softmax.log_probabilities(
                    hidden, self.groups[rows]
                )
                log_probs[self.order[rows]] = block_log_probs
        return log_probs

    def _turns(self, rows: slice, hidden: np.ndarray) -> np.ndarray:
        """Return the log-probability of each row's leaf within its group's tree."""
        group_starts = self.first[rows]
        leaves = self.leaves[rows]
        # Tokens in the same class have similar depths, so their paths are padded to the longest.
        children = leaves[:, None] >> np.arange(
            int(leaves.max()).bit_length() - 1, dtype=np.int32
        )
        nodes = group_starts[:, None] + (children >> 1)
        margins = np.empty(children.shape, np.float32)
        if not nodes.size:
            return np.zeros(len(hidden))
        for block in _split_range(0, len(hidden), _CACHE_BLOCK_ROWS // nodes.shape[1]):
            node_weights = self.weights["forks"].take(nodes[block], axis=0)
            np.matmul(node_weights, hidden[block, :, None], out=margins[block, :, None])
        margins *= (2 * (children & 1) - 1).astype(np.float32)
        branch_log_probs = np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
        return (branch_log_probs * (children > 1)).dot(
            np.ones(branch_log_probs.shape[1])
        )

    def teach(self, sample_weights: np.ndarray, update_fn: UpdateFn) -> None:
        """Backpropagate the loss, weighted by ``sample_weights``, and call ``update_fn``.

        Gradients are evaluated at the current weights, even if ``update_fn`` modifies the rows it
        receives. Rows that are not passed to it have zero gradient.
        """
        weights = self.weights
        sample_weights = sample_weights.take(self.order)
        inputs, hidden = self._layers(_ALL_ROWS)
        hidden_grad = self._teach_classes(hidden, sample_weights, update_fn)
        hidden_grad += self._teach_groups(hidden, sample_weights, update_fn)
        self._teach_forks(hidden, sample_weights, hidden_grad, update_fn)
        hidden_grad *= np.abs(hidden, out=hidden) < 1
        transposed = weights["hidden"].T.copy()
        weight_grad = np.zeros_like(weights["hidden"])
        for rows in _split_range(0, len(hidden_grad), _MATMUL_BLOCK_ROWS):
            weight_grad += inputs[rows].T @ hidden_grad[rows, :-1]
            np.matmul(hidden_grad[rows, :-1], transposed, out=inputs[rows])
        update_fn("hidden", _ALL_ROWS, weights["hidden"], weight_grad)
        self._teach_embeddings(inputs.reshape(self.neighbours.size, -1), update_fn)

    def _teach_classes(
        self, hidden: np.ndarray, sample_weights: np.ndarray, update_fn: UpdateFn
    ) -> np.ndarray:
        """Backpropagate through the class softmax and return the gradient of ``hidden``."""
        matrix = self.weights["classes"]
        blocks = _split_range(0, len(hidden), _MATMUL_BLOCK_ROWS)
        logit_grad = _softmax_gradient(matrix, hidden, self.classes, sample_weights)
        hidden_grad = _blocked_matmul(logit_grad.T, matrix, np.empty_like(hidden))
        update_fn(
            "classes",
            _ALL_ROWS,
            matrix,
            sum(logit_grad[:, rows] @ hidden[rows] for rows in blocks),
        )
        return hidden_grad

    def _teach_groups(
        self, hidden: np.ndarray, sample_weights: np.ndarray, update_fn: UpdateFn
    ) -> np.ndarray:
        """Backpropagate through each class's group softmax and return the ``hidden`` gradient."""
        matrix = self.weights["groups"]
        sizes = self.network.class_sizes.take(self.classes)
        logits = np.empty(sizes.sum(), np.float32)
        blocks = []
        offset = 0
        weight_grad = np.empty_like(matrix)
        hidden_grad = np.empty_like(hidden)
        for group_start, group_stop, row_start, row_stop in self.runs:
            block = logits[
                offset : (
                    offset := offset
                    + (row_stop - row_start) * (group_stop - group_start)
                )
            ]
            block = block.reshape(row_stop - row_start, group_stop - group_start)
            rows = hidden[row_start:row_stop]
            output_weights = matrix[group_start:group_stop]
            rows.dot(output_weights.T, block)
            blocks.append(
                (
                    block,
                    rows,
                    output_weights,
                    weight_grad[group_start:group_stop],
                    hidden_grad[row_start:row_stop],
                )
            )
        _segment_softmax_gradient_inplace(logits, sizes, self.groups, sample_weights)
        for (
            logit_grad,
            rows,
            output_weights,
            block_weight_grad,
            block_hidden_grad,
        ) in blocks:
            logit_grad.T.dot(rows, block_weight_grad)
            logit_grad.dot(output_weights, block_hidden_grad)
        update_fn("groups", _ALL_ROWS, matrix, weight_grad)
        return hidden_grad

    def _teach_forks(
        self,
        hidden: np.ndarray,
        sample_weights: np.ndarray,
        hidden_grad: np.ndarray,
        update_fn: UpdateFn,
    ) -> None:
        """Backpropagate through the nodes on each token's path, adding to ``hidden_grad``."""
        leaf_idx, nodes, branches, level_sizes = _tree_paths(self.first, self.leaves)
        unique_nodes, first_idx, dup_idx, dup_to_unique = _find_unique_rows(nodes)
        order = np.concatenate([first_idx, dup_idx])
        rows = leaf_idx.take(order)
        signs = _SIGNS.take(branches.take(order))
        grad_scales = -signs * sample_weights.take(rows)
        width = hidden_grad.shape[1]
        hidden_grad_terms = np.empty((len(order), width), np.float32)

        def backprop_nodes(
            node_ids: np.ndarray, block: slice
        ) -> tuple[np.ndarray, np.ndarray]:
            values = self.weights["forks"].take(node_ids, axis=0)
            gradient = hidden.take(rows[block], axis=0)
            margins = np.minimum(
                signs[block] * np.einsum("ij,ij->i", values, gradient), _MAX_SAFE_LOGIT
            )
            logit_grad = (
                (grad_scales[block] / (1 + np.exp(margins)))
                .repeat(width)
                .reshape(-1, width)
            )
            gradient *= logit_grad
            np.multiply(logit_grad, values, out=hidden_grad_terms[block])
            return values, gradient

        # Process duplicates first, so that each node's gradient is complete before its update.
        _, dup_grad = backprop_nodes(
            nodes.take(dup_idx), slice(len(unique_nodes), None)
        )
        for block in _split_range(0, len(unique_nodes), _CACHE_BLOCK_ROWS):
            values, gradient = backprop_nodes(unique_nodes[block], block)
            block_dups = slice(*dup_to_unique.searchsorted((block.start, block.stop)))
            _scatter_add_rows(
                gradient, dup_to_unique[block_dups] - block.start, dup_grad[block_dups]
            )
            update_fn("forks", unique_nodes[block], values, gradient)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        sums, start = (
            hidden_grad.take(
                tree_rows := leaf_idx[: level_sizes.max(initial=0)], axis=0
            ),
            0,
        )
        for count in level_sizes.tolist():
            sums[:count] += hidden_grad_terms.take(
                inverse_order[start : (start := start + count)], axis=0
            )
        _put_rows(hidden_grad, tree_rows, sums)

    def _teach_embeddings(self, context_grad: np.ndarray, update_fn: UpdateFn) -> None:
        unique_tokens, first_idx, dup_idx, dup_to_unique = _find_unique_rows(
            self.neighbours.ravel()
        )
        for block in _split_range(0, len(unique_tokens), 2 * _CACHE_BLOCK_ROWS):
            gradient = context_grad.take(first_idx[block], axis=0)
            block_dups = slice(*dup_to_unique.searchsorted((block.start, block.stop)))
            _scatter_add_rows(
                gradient,
                dup_to_unique[block_dups] - block.start,
                context_grad.take(dup_idx[block_dups], axis=0),
            )
            values = self.weights["embeddings"].take(unique_tokens[block], axis=0)
            update_fn("embeddings", unique_tokens[block], values, gradient)


class Adagrad:
    """Adagrad optimizer that trains a copy of the weights on mini-batches of windows."""

    def __init__(self, network: WindowNetwork, weights: Weights, learning_rate: float):
        self._network, self._rate = network, learning_rate
        self.weights = {name: aligned_copy(values) for name, values in weights.items()}
        self._squares = {
            name: aligned_copy(np.broadcast_to(1, values.shape))
            for name, values in weights.items()
        }

    def step(self, windows: np.ndarray) -> None:
        """Run one training step.

        An optional extra column holds each window's duplicate count ``n``, giving it weight 1/n.
        """
        sample_weights = np.ones(len(windows), np.float32)
        if windows.shape[1] > 2 * self._network.reach + 1:
            sample_weights /= windows[:, -1].astype(np.float32)
        _Batch(self._network, self.weights, windows).teach(sample_weights, self._move)

    def _move(
        self,
        name: str,
        rows: np.ndarray | slice,
        values: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        in_place = isinstance(rows, slice)
        sum_squares = (
            self._squares[name][rows]
            if in_place
            else self._squares[name].take(rows, axis=0)
        )
        scratch = np.square(gradient)
        sum_squares += scratch
        gradient /= np.sqrt(sum_squares, out=scratch)
        gradient *= self._rate
        values -= gradient
        if not in_place:
            _put_rows(self._squares[name], rows, sum_squares)
            _put_rows(self.weights[name], rows, values)

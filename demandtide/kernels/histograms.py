"""Executor-side kernels for distributed histogram-based boosting, which grows one tree per class.

A block of binned samples is ``(block_id, bins, labels, margins)``, with one ``bins`` row per feature and one
``margins`` row per class. A route encodes a tree as ``(depth, feature, threshold, left_child)``, the last three
indexed by node. Samples in a bin above the threshold go to ``left_child + 1``, and a leaf points to itself.
"""

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "bins binary, labels binary"


def binned(edges, batches):
    """Yield one ``BLOCK_SCHEMA`` row per batch of ``features`` and ``label``, binning each feature value to a byte."""
    for batch in filter(len, batches):
        columns = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8
        )
        labels = batch["label"].to_numpy().astype(np.int32)
        yield pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})


def first_block(n_classes, numbered_row):
    """Deserialize an indexed ``BLOCK_SCHEMA`` row into a block with zero margins."""
    (bins, labels), block_id = numbered_row
    labels = np.frombuffer(labels, np.int32)
    return (
        block_id,
        np.frombuffer(bins, np.uint8).reshape(-1, len(labels)),
        labels,
        np.zeros((n_classes, len(labels))),
    )


def advanced(routes, steps, block):
    """Return the block with each class's tree output added to its margins. ``steps`` holds the per-node outputs."""
    block_id, bins, labels, margins = block
    return (
        block_id,
        bins,
        labels,
        margins
        + [step[_route_to_nodes(route, bins)] for route, step in zip(routes, steps)],
    )


def residual_sums(wanted, n_bins, round_no, share, seed, blocks):
    """Aggregate all blocks into one array of residual count, sum and sum of squares by feature, node and bin.

    ``wanted`` lists the ``(label, route, nodes)`` to build histograms for. The first round fits labels encoded as
    1 and -1, and later rounds fit the negative log-loss gradient. Each round draws a new subsample at rate ``share``.
    """
    histograms = None
    for block_id, bins, labels, margins in blocks:
        if share < 1:
            is_sampled = (
                np.random.default_rng([seed % 2**64, round_no, block_id]).random(
                    len(labels)
                )
                < share
            )
            bins, labels, margins = (
                array.compress(is_sampled, axis=-1) for array in (bins, labels, margins)
            )
        if histograms is None:
            histograms = [
                np.zeros((3, len(bins), len(nodes) * n_bins)) for *_, nodes in wanted
            ]
        for hist, (label, route, nodes) in zip(histograms, wanted):
            sign = 2.0 * (labels == label) - 1
            residual = (
                4 * sign / (1 + np.exp(2 * sign * margins[label])) if round_no else sign
            )
            terms = (None, residual, residual * residual)
            n_cells = hist.shape[-1]
            # Samples in all other nodes go to overflow cells at the end, which are discarded.
            node_offsets = np.full(len(route[1]), n_cells)
            node_offsets[nodes] = np.arange(0, n_cells, n_bins)
            sample_offsets = node_offsets[_route_to_nodes(route, bins)]
            for feature, column in enumerate(bins):
                cell = sample_offsets + column
                for moment, term in zip(hist, terms):
                    moment[feature] += np.bincount(cell, term, n_cells)[:n_cells]
    if histograms is not None:
        yield np.concatenate(
            [hist.reshape(*hist.shape[:2], -1, n_bins) for hist in histograms], axis=2
        )


def _route_to_nodes(route, bins):
    depth, feature, threshold, left_child = route
    n_samples = bins.shape[1]
    flat_bins = bins.ravel()
    sample_idx = np.arange(n_samples)
    offsets = feature * n_samples
    node = left_child[0] + (bins[feature[0]] > threshold[0])
    for _ in range(depth - 1):
        node = left_child[node] + (
            flat_bins[offsets[node] + sample_idx] > threshold[node]
        )
    return node

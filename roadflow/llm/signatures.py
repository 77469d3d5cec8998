"""Vectorized word shingling, SuperMinHash signatures and exact set intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadflow.llm.batches import lengths_to_offsets, flatten_bytes, get_parent_indices

_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
_MATRIX_CELLS = 1 << 22


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix, with its published constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.append(
        np.insert(data, offsets[:-1], ord(" ")), np.full(8, ord(" "), np.uint8)
    )
    in_word = (data != ord(" ")) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    # Read each word in 8-byte chunks and hash each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    word_idx = get_parent_indices(chunk_counts)
    chunk_starts = starts[word_idx] + 8 * (
        np.arange(len(word_idx)) - chunk_offsets[word_idx]
    )
    remaining_bytes = (ends[word_idx] - chunk_starts).astype(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(_mix64(chunks ^ _mix64(remaining_bytes)))
    )
    return np.diff(prefix_sums[chunk_offsets]), word_counts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, with per-text offsets.

    Words are delimited by ASCII whitespace. A text with fewer than `width` words yields one shingle,
    or none if it has no words.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    word_offsets = lengths_to_offsets(word_counts)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles = _mix64(shingles + padded[shift : shift + len(shingles)])

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = word_offsets[:-1] + width * np.arange(len(word_counts))
    hashes = np.concatenate(
        [np.sort(shingles[start : start + size]) for start, size in zip(starts, sizes)]
    )
    offsets = lengths_to_offsets(sizes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][sizes > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def super_minhash(hashes: np.ndarray, offsets: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of `n_slots` values for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.
    Each element seeds its own permutation of the slots and generates the candidate `rank + fraction`
    for the slot at each rank; a slot keeps its minimum. Because an element samples slots without
    replacement, variance is lower than with independent hashes. A set terminates early once all its
    slots are filled, since later ranks only yield larger values (Ertl, "SuperMinHash", 2017).
    """
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT, np.uint64)
    set_idx = get_parent_indices(np.diff(offsets))
    permutations = row_idx = None
    for rank in range(n_slots):
        rand = _mix64(hashes + np.uint64((rank + 1) * _SPLITMIX_GAMMA % 2**64))
        swap_idx = rank + (
            (rand >> _FRACTION_BITS) * (n_slots - rank) >> (64 - _FRACTION_BITS)
        ).astype(np.int64)
        slot = permutations[row_idx, swap_idx] if rank else swap_idx
        candidate = (rand & ((1 << _FRACTION_BITS) - 1)) | (rank << _FRACTION_BITS)
        np.minimum.at(signatures.ravel(), set_idx * n_slots + slot, candidate)

        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_idx]
        hashes = hashes[is_active]
        set_idx = set_idx[is_active]
        swap_idx = swap_idx[is_active]
        if not len(hashes):
            break
        if rank:
            row_idx = row_idx[is_active]
        else:
            # Only small sets stay active after the first rank, so only their permutations are allocated.
            row_idx = np.arange(len(hashes))
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), (len(row_idx), 1)
            )
        permutations[row_idx, swap_idx] = permutations[row_idx, rank]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band to a 64-bit key."""
    keys = _mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for values in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = _mix64(keys ^ values)
    return keys.view(np.int64)


def compute_intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of different sets using incidence matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(hashes)
    adjacent_equal = np.diff(hashes[order]) == 0
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    shared = equals_prev | equals_next
    rows = get_parent_indices(np.diff(offsets))[order][shared]
    columns = np.cumsum(~equals_prev[shared]) - 1

    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    block_width = max(1, _MATRIX_CELLS // n_sets)
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        incidence = np.zeros((n_sets, columns[block][-1] - block_start + 1), np.float32)
        incidence[rows[block], columns[block] - block_start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes

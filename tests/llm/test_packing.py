import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tallymill.llm import plans
from tallymill.llm.packing import plan_best_fit_moves, pack_documents
from tallymill.llm.tokens import Encoder, tokenizer_path
from tests.frames import read_rows
from tests.llm.corpus import WORD_BPE, reference_token_ids, make_edge_case_rows


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence lengths from best-fit decreasing packing, placing one piece at a time."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [i for i, load in enumerate(loads) if load + length <= capacity]
        if candidates:
            loads[max(candidates, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from `(sequence_id, offset, length)` placements, asserting there are no gaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


@pytest.mark.parametrize("capacity", [1, 7, 16, 100, 4096])
def test_planned_moves_match_reference_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        length_choices = [rng.randint(1, capacity) for _ in range(rng.randint(1, 30))]
        lengths = sorted(
            rng.choices(length_choices, k=rng.randint(1, 200)), reverse=True
        )
        moves, placements = (
            plan_best_fit_moves(Counter(lengths), capacity).T.tolist(),
            [],
        )
        for rank, length in enumerate(lengths):
            first_rank, first_sequence, pieces_per_sequence, offset = max(
                move for move in moves if move[0] <= rank
            )
            sequence_delta, slot = divmod(rank - first_rank, pieces_per_sequence)
            placements.append(
                (first_sequence + sequence_delta, offset + slot * length, length)
            )
        assert get_sequence_lengths(placements) == reference_best_fit(lengths, capacity)


def test_corpus_packing_matches_global_best_fit(spark, data_dir, as_if_large):
    docs = read_rows(data_dir, "documents")
    pieces = plans.packed_pieces(spark, data_dir).collect()
    expected = [
        (
            doc["doc_id"],
            start // 4096,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
        )
        for doc, ids in zip(
            docs, reference_token_ids(WORD_BPE, [doc["text"] for doc in docs], 1)
        )
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = get_sequence_lengths(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert sequence_lengths == reference_best_fit(
        [piece.length for piece in pieces], 4096
    )


def test_sequences_preserve_all_pieces_of_edge_case_rows(odd_docs, no_docs):
    encoder = Encoder(tokenizer_path(WORD_BPE), 1)
    actual = Counter()
    for sequence in pack_documents(odd_docs, encoder, 100).sequences().collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(sequence.lengths) <= 100
        for doc_id, length, end in zip(
            sequence.doc_ids, sequence.lengths, accumulate(sequence.lengths)
        ):
            actual[doc_id, tuple(ids[end - length : end])] += 1
    expected = zip(
        make_edge_case_rows(),
        reference_token_ids(WORD_BPE, [row[1] for row in make_edge_case_rows()], 1),
    )
    assert actual == Counter(
        (row[0], tuple(tokens[start : start + 100]))
        for row, tokens in expected
        for start in range(0, len(tokens), 100)
    )
    assert pack_documents(no_docs, encoder).sequences().isEmpty()

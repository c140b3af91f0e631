import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tillroll.llm.packing import best_fit, fill_sequences, pack_documents

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"
LABEL_STRATEGY = st.none() | st.integers(0, 5)


def reference_best_fit(items, capacity):
    """Compute best-fit bin assignments by brute force, scanning every bin for each item."""
    bins, assignments = [], []
    for item in items:
        free_space = {
            bin_id: capacity - sum(size for size, _, _ in bin_items)
            for bin_id, bin_items in enumerate(bins)
            if not any(
                item[label] is not None and item[label] == other[label]
                for other in bin_items
                for label in (1, 2)
            )
        }
        assignments.append(
            min(
                (bin_id for bin_id in free_space if free_space[bin_id] >= item[0]),
                key=free_space.get,
                default=len(bins),
            )
        )
        bins += [[]] * (assignments[-1] == len(bins))
        bins[assignments[-1]].append(item)
    return assignments


def validate_bins(pieces, capacity):
    """Assert that no bin has gaps, overflow or label conflicts, and return the pieces grouped by bin."""
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert piece.bin_offset == sum(other.n_tokens for other in bins[piece.bin_id])
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        assert {piece.bin_tokens for piece in bin_pieces} == {
            sum(piece.n_tokens for piece in bin_pieces)
        }
        assert bin_pieces[0].bin_tokens <= capacity
        for column in ("source", "cluster_id"):
            labels = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(labels) == len(set(labels))
    return bins


@given(
    st.lists(
        st.tuples(st.integers(0, 10), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=60,
    )
)
def test_best_fit_selects_tightest_compatible_bin(items):
    assert [
        assigned_bin.number
        for assigned_bin, _ in best_fit(*zip(*items, strict=True), 10)
    ] == reference_best_fit(items, 10)


def test_packing_skips_tighter_bins_with_conflicts(spark):
    # The first document's three pieces are the largest group, so the others are placed in order of length.
    rows = [
        (0, 30, "z", 0),
        (1, 8, "a", 1),
        (2, 7, "b", 2),
        (3, 6, "c", 3),
        (4, 5, "d", 4),
        (5, 2, "a", 2),
    ]
    packed_df = pack_documents(make_dataframe(spark, rows, LENGTHS_SCHEMA), capacity=10)
    expected = [(1, 3, 0, 8), (2, 4, 0, 7), (3, 5, 0, 8), (4, 6, 0, 5), (5, 5, 6, 8)]
    assert_rows(
        packed_df.where("doc_id > 0").select(
            "doc_id", "bin_id", "bin_offset", "bin_tokens"
        ),
        expected,
    )


def test_fill_sequences_builds_token_sequences_from_plan(spark):
    encoded_df = make_dataframe(
        spark,
        [(1, [1, 2, 3, 4, 5, 6, 7]), (2, [8]), (3, [9, 10])],
        "doc_id long, ids array<int>",
    )
    lengths_df = encoded_df.selectExpr(
        "doc_id", "size(ids) AS n_tokens", "doc_id AS source", "doc_id AS cluster_id"
    )
    sequences_df = fill_sequences(
        pack_documents(lengths_df, capacity=4), with_conflicting_columns(encoded_df)
    )
    assert_rows(
        sequences_df,
        [(0, [1, 2, 3, 4], [0]), (1, [5, 6, 7, 8], [0, 3]), (2, [9, 10], [0])],
    )


def test_all_null_column_disables_its_constraint(spark):
    lengths_df = spark.range(3).selectExpr(
        "id AS doc_id", "1 AS n_tokens", "NULL AS source", "NULL AS cluster_id"
    )
    assert_rows(
        pack_documents(lengths_df).select("doc_id", "bin_id", "bin_offset"),
        [(0, 0, 0), (1, 0, 1), (2, 0, 2)],
    )


def test_all_edge_case_rows_are_packed(spark):
    rows = [
        (1, 25, "a", 1),
        (2, 10, "a", 2),
        (3, 0, None, None),
        (4, None, None, None),
        (None, -1, "a", None),
    ]
    rows += [(5, 3, "b", 5)] * 2
    packed_df = pack_documents(
        with_conflicting_columns(make_dataframe(spark, rows, LENGTHS_SCHEMA)),
        capacity=10,
    )
    expected = [
        (1, 0, 0, 10),
        (1, 1, 10, 10),
        (1, 2, 20, 5),
        (2, 0, 0, 10),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]
    assert_rows(
        packed_df.select(packed_df.columns[:4]),
        [*expected, (None, 0, 0, 0), (5, 0, 0, 3), (5, 0, 0, 3)],
    )
    validate_bins(packed_df.collect(), 10)


def test_skewed_groups_are_packed_tightly_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            rng.randint(1, 150),
            "hot" if i % 3 == 0 else str(i % 17),
            0 if i % 4 == 0 else i,
        )
        for i in range(6000)
    ]
    lengths_df = make_dataframe(spark, rows, LENGTHS_SCHEMA)
    pieces = pack_documents(lengths_df, 100, shard_pieces=1000).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    assert token_counts == {doc_id: n_tokens for doc_id, n_tokens, _, _ in rows}
    assert token_counts.total() / (100 * len(validate_bins(pieces, 100))) > 0.96
    assert_rows(
        pack_documents(lengths_df.repartition(5), 100, shard_pieces=1000), pieces
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    pieces = pack_documents(
        make_dataframe(spark, [(1, 5, "a", 1)] * 999, LENGTHS_SCHEMA),
        10,
        shard_pieces=100,
    ).collect()
    assert len(validate_bins(pieces, 10)) == 999
    assert max(Counter(piece.bin_id % 10 for piece in pieces).values()) < 150

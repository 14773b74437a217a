from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.corpora import words
from tickloom.llm import parcels
from tickloom.llm.decontamination import lcs_length
from tickloom.llm.elias_fano import EliasFano, PackedInts
from tickloom.llm.ordering import with_exclusive_prefix_sum
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.tokens import LengthTable
from tickloom.llm.trie import Level, open_levels, write_levels
from tickloom.llm.words import hash_words, split_words
from tickloom.runtime import session_settings

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.text("ab \t\n\x0b\x00\x1c\xa0é", max_size=40)))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    column = pa.array(["sliced off", *texts])[1:]
    tokens, offsets = split_words(column)
    assert [
        tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [words(text) for text in texts]
    hashes = hash_words(column)[0].tolist()
    assert (
        len(set(zip(hashes, tokens.to_pylist())))
        == len(set(hashes))
        == len(set(tokens.to_pylist()))
    )


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(7)),
        min_size=1,
    )
)
def test_pack_unpack_round_trip(records):
    columns = np.array(records, dtype=np.int64).T
    assert np.array_equal(parcels.unpack(parcels.pack(list(columns))), columns)


@no_deadline
@given(
    st.lists(st.integers(0, 2**50) | st.integers(0, 40), min_size=1),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_supports_random_access_and_successor_queries(values, extra_targets):
    values = np.sort(values)
    targets = np.concatenate(
        [values, values + 1, np.array(extra_targets, dtype=np.int64)]
    )
    sequence = EliasFano.encode(values)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(sequence.successor(targets), np.searchsorted(values, targets))
    assert np.array_equal(
        PackedInts.encode(values - 99)[np.arange(len(values))], values - 99
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    sequence = EliasFano.encode(
        np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    )
    assert 8 * (sequence.low.data.nbytes + sequence.high.data.nbytes) / 100_000 < 12.1


def test_memory_mapped_level_lookup_is_scoped_to_parent_node(tmp_path):
    level = Level.build(
        np.array([0, 2, 2, 4, 4]), np.array([0, 5, 0, 1]), np.array([-3, 4, 0, -70])
    )
    write_levels([level], (tmp_path / "shard").as_uri())
    (mapped_level,) = open_levels((tmp_path / "shard").as_uri())
    hits, nodes = mapped_level.find(
        np.array([0, 0, 0, 1, 2, 2, 3]), np.array([0, 5, 6, 0, 1, 5, 0])
    )
    assert (hits.tolist(), mapped_level.values[nodes].tolist()) == (
        [0, 1, 4],
        [-3, 4, -70],
    )
    assert not mapped_level.keys.low.data.flags.writeable


@no_deadline
@given(
    st.dictionaries(st.integers(0, 2**64 - 1), st.integers(1, 64)),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_length_table_lookup_matches_dict(entries, extra_keys):
    table = LengthTable.build(
        np.array(list(entries), np.uint64), np.array(list(entries.values()), np.int64)
    )
    lookup_keys = [*entries, *extra_keys]
    assert table.lookup(np.array(lookup_keys, np.uint64)).tolist() == [
        entries.get(key, 0) for key in lookup_keys
    ]


@no_deadline
@given(
    st.lists(st.integers(0, 4), max_size=90), st.lists(st.integers(0, 4), max_size=90)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for term in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if term == candidate else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


@pytest.mark.parametrize("buckets", [3, 50])
def test_sum_by_key_handles_single_and_multi_round_shuffles(
    spark, monkeypatch, buckets
):
    def emit_key_values(batches):
        for batch in batches:
            yield batch["id"].to_numpy() % 101 - 50, batch["id"].to_numpy()

    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    expected = Counter()
    for value in range(3000):
        expected[value % 101 - 50] += value
    totals_df = parcels.sum_by_key(spark.range(3000), emit_key_values, buckets)
    assert sorted(map(tuple, totals_df.collect())) == sorted(expected.items())


def test_tree_aggregate_merges_in_partition_order(spark, monkeypatch):
    def collect_ids(batches):
        return [row_id for batch in batches for row_id in batch["id"].to_pylist()]

    monkeypatch.setattr(parcels, "_MERGE_FAN_IN", 3)
    assert parcels.tree_aggregate(
        spark.range(40, numPartitions=11), collect_ids, list.__add__
    ) == list(range(40))


def test_prefix_sum_spans_partitions_and_scratch_space_is_cleaned_up(spark):
    df = spark.range(600).withColumn("group", when(col("id") % 3 == 0, "thirds"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with ScratchSpace(spark, "test") as scratch:
            results = with_exclusive_prefix_sum(
                df, "before", col("id"), ["id"], scratch, by=["group"]
            ).collect()
    assert len(results) == 600
    assert all(
        row.before == sum(n for n in range(row.id) if (n % 3 == 0) == (row.id % 3 == 0))
        for row in results
    )
    assert not Path(scratch.folder.removeprefix("file:")).exists()

"""Similar sets must meet under some key, with few keys and one shuffle of them."""

import numpy as np
import pyarrow as pa
import pytest

from slabstat.llm.jaccard_join import _candidates, _keys, _of_different_members, _of_several, count_points, in_equal_groups, odd_counts


def keys_of(sets, percent):
    """Keys of each set of numbers, whose common order is that of the numbers."""
    hashes = np.array([h for members in sets for h in sorted(members)], dtype=np.uint64)
    keys, owners = _keys(hashes, np.cumsum([0, *map(len, sets)]), percent)
    return [set(keys[owners == i].tolist()) for i in range(len(sets))]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    similar = 0
    for _ in range(3000):
        one = set(rng.choice(400, rng.integers(1, 80), replace=False).tolist())
        kept = rng.permutation(sorted(one))[: rng.integers(len(one) * percent // 100, len(one) + 1)]
        # Removed and added members come first, where they hide most of what is shared.
        other = set(kept.tolist()) | set(range(rng.integers(0, 1 + len(one) // 4)))
        if other and 100 * len(one & other) >= percent * len(one | other):
            similar += 1
            first, second = keys_of([one, other], percent)
            assert first & second, (one, other)
    assert similar > 300


def test_next_class_of_sizes_takes_few_keys():
    # Sets of 60 join the class from 65 on.  They must share 56 of their members with one of 65, so 5 keys do.
    (keys,) = keys_of([set(range(60))], 80)
    assert len(keys) == 13 + 5


def test_groups_of_several_are_found_in_one_shuffle(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 7), (2, -3), (2, 7), (None, 4)], "key long, mark long")
    several = _of_several(rows, "key", "mark", "low")
    plan = several._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert sorted(map(tuple, several.collect())) == [(2, -3, -3), (2, 7, -3), (2, 7, -3)]


def test_groups_with_the_same_members_are_kept_once(spark):
    rows = spark.createDataFrame([(1, 5), (1, 7), (2, 7), (2, 5), (3, 5), (3, 7), (3, 9), (4, 7), (4, 9)], "key long, mark long")
    assert sorted(map(tuple, _of_different_members(rows).collect())) == [(1, 5), (1, 7), (3, 5), (3, 7), (3, 9), (4, 7), (4, 9)]


def flat(sets):
    return np.concatenate([np.array(sorted(s), dtype=np.uint64) for s in sets]), np.cumsum([0, *map(len, sets)])


def test_odd_counts_never_differ_more_than_their_sets():
    rng = np.random.default_rng(1)
    sets = [set(rng.choice(3000, size, replace=False).tolist()) for size in (1, 30, 70, 400, 900, 1000)]
    sets += [set(sorted(s)[len(s) // 9 :]) for s in sets]
    odd = in_equal_groups(odd_counts(*flat(sets))[3:6] + odd_counts(*flat(sets))[9:])
    sets = sets[3:6] + sets[9:]
    for i, one in enumerate(sets):
        for j, other in enumerate(sets):
            assert np.bitwise_count(odd[i] ^ odd[j]).sum() <= len(one ^ other)
    assert np.bitwise_count(odd[0] ^ odd[1]).sum() > 200


def test_a_group_needs_few_pairs_to_connect_its_parts():
    sets = [set(range(100)) - {i} for i in range(60)] + [set(range(500, 600))]
    hashes, cuts = flat(sets)
    rows = [
        {"key": 1, "id": i, "part": i, "n_shingles": len(s), "point": point, "odd": odd}
        for i, (s, point, odd) in enumerate(zip(sets, count_points(hashes, cuts).tolist(), odd_counts(hashes, cuts)))
    ]
    found = {}
    for spanning in (True, False):
        (batch,) = _candidates(iter([pa.RecordBatch.from_pylist(rows)]), 80, spanning)
        found[spanning] = {tuple(pair.values()) for pair in batch.to_pylist()}
    assert len(found[True]) == 59 and len(found[False]) == 60 * 59 // 2
    assert {i for pair in found[True] for i in pair} == set(range(60))

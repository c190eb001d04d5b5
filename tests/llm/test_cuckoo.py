import numpy as np

from souqflow.llm.cuckoo import CuckooFilter


def test_holds_all_keys_few_others_and_forgets_deleted_ones():
    rng = np.random.default_rng(1)
    keys, others = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    made = CuckooFilter.load(CuckooFilter.build(keys).dump())
    assert made.may_hold(keys).all()
    assert made.may_hold(others).mean() < 0.001
    assert all(map(made.delete, keys[:10_000].tolist()))
    assert made.may_hold(keys[10_000:]).all()
    assert made.may_hold(keys[:10_000]).mean() < 0.001


def test_empty_filter():
    assert not CuckooFilter.build(np.zeros(0, np.uint64)).may_hold(np.arange(9, dtype=np.uint64)).any()

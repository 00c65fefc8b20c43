"""Keys that share a group in streaming state: one call serves them all, and their histories stay apart."""

import pandas as pd
import pytest

from paytrail.streaming.count_trigger import CountTrigger, GrowingLists


class _Map(dict):
    def exists(self):
        return bool(self)

    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.__delitem__


class _Handle(dict):
    def getMapState(self, name, key, value):
        return self.setdefault(name, _Map())


def _entries(first, accounts):
    return pd.DataFrame([
        {"accountNumber": account, "IFSC_Code": None, "profileType": "Payer", "settlementAmount": float(n), "txnId": f"t{n}",
         "ts_us": n, "arrival_us": n, "topic_partition": 0, "topic_offset": n} for n, account in enumerate(accounts, first)])


def test_one_call_serves_many_keys():
    trigger = CountTrigger(2)
    trigger.init(_Handle())
    found = []
    for first, accounts in ((0, "abca"), (4, "ba"), (6, "aac")):
        found.append({row.accountNumber: (row.fire_n, row.txn_ids)
                      for frame in trigger.handleInputRows((7,), iter([_entries(first, accounts)]), None) for row in frame.itertuples()})
    assert found == [{"a": ([2], ["t0", "t3"])}, {"b": ([2], ["t1", "t4"])},
                     {"a": ([4], ["t0", "t3", "t5", "t6"]), "c": ([2], ["t2", "t8"])}]


@pytest.mark.parametrize("steps", [[1] * 100, [5, 1, 1, 7, 2, 40, 3], [64, 1, 1, 1]])
def test_pieces_stay_few_and_whole(steps):
    handle, want = _Handle(), []
    lists = GrowingLists(handle, "name string", "numbers array<int>")
    for step in steps:
        sizes = lists.sizes(("x",))
        tail = lists.read(("x",), sizes, lists.kept(sizes, step))
        new = list(range(len(want), len(want) + step))
        want += new
        tail[0].extend(new)
        lists.store(("x",), sizes, step, tail)
        assert lists.read(("x",), lists.sizes(("x",))) == [want]
        assert len(handle["pieces"]) == len(lists.sizes(("x",))) <= len(want).bit_length()
